"""Test that hot keys are split across tasks and that results don't depend on partitioning."""

import re
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.functions.geodesy import (
    ECEF_COLUMNS,
    distance_to_chord_m,
    add_ecef_coordinates,
)
from lotwise.functions.grid import Grid
from lotwise.operators import joins, spacetime
from lotwise.operators.features import enrich
from lotwise.plans import load_expected_sql
from lotwise.plans.catalog import QUERIES
from lotwise.sources.inputs import load_feature_inputs
from lotwise.sources.store import Store
from tests.compare import assert_same_rows, connect_duckdb

# Simulate large tables: disable automatic broadcast joins and lower the AQE skew threshold to 2 kB.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


def get_largest_task_share(df) -> float:
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


def test_lookup_splits_hot_key_unlike_plain_join(spark, configure):
    configure(LARGE_TABLE_CONF)
    fact_df = make_skewed_df(spark)
    dimension_df = spark.range(3000).groupBy(F.expr("id % 1000 AS key")).count()

    assert get_largest_task_share(fact_df.join(dimension_df, "key")) > 1 / 3
    assert get_largest_task_share(joins.lookup(fact_df, dimension_df, ["key"])) < 1 / 8


def test_lookup_rejects_join_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        joins.lookup(spark.range(1), spark.sql("SELECT 0 AS id"), ["id"])


@pytest.mark.parametrize("name", ["join_tariff", "utilisation_label", "feature_matrix"])
def test_hot_site_code_triggers_skew_join(spark, configure, odd_dir, name):
    configure(LARGE_TABLE_CONF | {"spark.sql.files.maxPartitionBytes": "4k"})
    result_df = QUERIES[name](spark, odd_dir)
    result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true) [xxhash64(carpark_no" in plan


def test_salting_distributes_hot_key_and_preserves_matches(spark):
    fact_df = make_skewed_df(spark)
    salter = joins.HotKeySalter(fact_df, "key", rows_per_task=500)
    salted_df = salter.scatter(fact_df.selectExpr("*", "key AS own"), "id")
    replicated_df = salter.replicate(
        spark.range(1000).selectExpr("id AS key", "id AS partner")
    )

    assert salted_df.groupBy("key").count().agg(F.max("count")).first()[0] < 600
    assert replicated_df.count() == 999 + 41
    match_counts_df = salted_df.join(replicated_df, "key").selectExpr(
        "count(*)", "count_if(own = partner)"
    )
    assert match_counts_df.first() == (60_000, 60_000)


def test_skewed_keys_are_bounded_by_share_of_total_load(spark, monkeypatch):
    monkeypatch.setattr(joins, "_LEAST_SHARE", 0.1)
    key_loads_df = spark.range(100).selectExpr("id", "if(id = 0, 1010, 10) AS load")
    assert joins.find_skewed_keys(key_loads_df, per_task=5) == {0: 6}


@pytest.mark.parametrize(
    "name",
    [
        "feature_matrix",
        "point_in_time_features",
        "full_spells",
        "nearest_free_site",
        "stream_incident_alerts",
    ],
)
def test_results_are_unchanged_by_salting_and_skew_splitting(
    spark, configure, monkeypatch, odd_dir, name
):
    configure(LARGE_TABLE_CONF)
    monkeypatch.setattr(joins.HotKeySalter.__init__, "__defaults__", (3,))
    monkeypatch.setattr(spacetime, "PAIRS_PER_SLOT", 3 * joins.PAIRS_PER_ROW)
    monkeypatch.setattr(spacetime, "SPOTS_PER_TASK", 2)
    expected = connect_duckdb(odd_dir).sql(load_expected_sql(name)).to_arrow_table()
    assert_same_rows(QUERIES[name](spark, odd_dir), expected)


def make_clustered_points(
    spark, n: int, degrees: float, latitude: float, time_sql: str
):
    """Return `n` pseudo-random points in a square, with `time_sql` appended to a base timestamp."""
    return spark.range(0, n, 1, 4).selectExpr(
        "id AS row_ord",
        f"{latitude}D + {degrees}D * pmod(xxhash64(id, 1), 10000) / 10000 AS latitude",
        f"103.8D + {degrees}D * pmod(xxhash64(id, 2), 10000) / 10000 AS longitude",
        f"TIMESTAMP_NTZ '2025-03-05 11:00' {time_sql}",
    )


@pytest.mark.parametrize(
    "degrees", [0.0, 0.002], ids=["one position", "distinct positions"]
)
def test_hot_slot_has_bounded_candidate_pairs_per_task(spark, degrees):
    observations_df = make_clustered_points(
        spark, 20_000, degrees, 1.3, "AS observed_at"
    )
    incidents_df = make_clustered_points(
        spark, 4_000, 0.004, 1.3195, "- id * INTERVAL 1 SECOND AS incident_time"
    )
    events_df = spacetime.with_active_span(
        incidents_df, "incident_time", timedelta(hours=3)
    )
    slot_index = spacetime.SlotIndex(observations_df, 2_000, [events_df])
    indexed_df = slot_index.place(observations_df)

    event_cells_df = Grid.for_radius(2_000).cover(
        add_ecef_coordinates(events_df), 2_000
    )
    slot_count_dfs = (
        df.groupBy("slot").count()
        for df in (indexed_df, slot_index.spread(event_cells_df, True))
    )
    observations_per_slot, events_per_slot = (
        dict(counts_df.collect()) for counts_df in slot_count_dfs
    )
    pair_counts = [
        n * events_per_slot.get(slot, 0) for slot, n in observations_per_slot.items()
    ]
    assert max(observations_per_slot.values()) < 1.2 * spacetime.SPOTS_PER_TASK
    assert (
        max(pair_counts) < spacetime.PAIRS_PER_SLOT
        and sum(pair_counts) < 20_000 * 4_000 / 25
    )

    flags_pdf = (
        slot_index.any_near(indexed_df, events_df, "flag")
        .where("row_ord % 20 = 0")
        .toPandas()
    )
    incident_points = (
        add_ecef_coordinates(incidents_df).toPandas()[list(ECEF_COLUMNS)].to_numpy()
    )
    nearest_distances = [
        np.linalg.norm(incident_points - point, axis=1).min()
        for point in flags_pdf[list(ECEF_COLUMNS)].to_numpy()
    ]
    assert flags_pdf["flag"].tolist() == [
        distance_m <= distance_to_chord_m(2_000) for distance_m in nearest_distances
    ]


def test_context_joins_shuffle_and_sort_observations_once(spark, data_dir):
    enriched_df = enrich(load_feature_inputs(Store(spark, data_dir)))
    plan = enriched_df._jdf.queryExecution().executedPlan().toString()
    expected_sort_count = (
        4  # One for the observations and one for each of the three context tables.
    )
    assert len(re.findall(r"Sort \[slot#", plan)) == expected_sort_count
    assert not re.search(r"ReadSchema: [^\n]*description", plan)
