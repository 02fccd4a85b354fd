"""Scalability tests for per-task data size and shuffle behaviour as tables grow."""

import pytest

from lotwise.jobs import training
from lotwise.model.moments import summarise_days
from lotwise.operators import features, joins, occupancy, ordering, spacetime
from lotwise.operators.features import (
    FEATURES,
    ID_COLUMNS,
    LABEL,
    enrich,
    mean_rate,
    prepare_model_rows,
)
from lotwise.operators.tariffs import price_lists
from lotwise.plans import load_expected_sql
from lotwise.plans.catalog import QUERIES
from lotwise.plans.models import OVERLAPPING_DAYS, UPDATE_DATE
from lotwise.sources.inputs import load_feature_inputs
from lotwise.sources.store import Store
from tests.builders import make_df, write_tables
from tests.compare import assert_same_rows, connect_duckdb
from tests.test_skew import LARGE_TABLE_CONF


def make_daily_counts(spark, n_sites: int, n_days: int = 30):
    """Build per-site counts that change daily but stay constant from the 10th to the 19th."""
    day_expr = f"int(id / {n_sites})"
    return spark.range(0, n_sites * n_days, 1, 1).selectExpr(
        "id AS row_ord",
        f"string(id % {n_sites}) AS carpark_no",
        "'C' AS lot_type",
        f"bigint(if({day_expr} BETWEEN 9 AND 18, 99, {day_expr})) AS lots_available",
        "1.3D AS latitude",
        "103.8D AS longitude",
        f"TIMESTAMP_NTZ '2025-03-01 12:00' + {day_expr} * INTERVAL 1 DAY AS observed_at",
        "TIMESTAMP_NTZ '2025-04-01 12:00' AS ingested_at",
    )


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_stuck_counter_detection_scales_partitions_and_avoids_per_run_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_SORT", 300)
    for n_partitions in (spark.sparkContext.defaultParallelism * n for n in (2, 4)):
        stuck_df = occupancy.find_stuck_counters(
            make_daily_counts(spark, 10 * n_partitions)
        )
        plan_lines = get_final_plan(stuck_df).splitlines()
        shuffles = [line for line in plan_lines if "Exchange" in line]
        assert shuffles and all(f", {n_partitions})" in line for line in shuffles)
        assert all(
            "max(lots_available" in line for line in plan_lines if "Aggregate" in line
        )
        actual = [
            (row.first_at.day, row.last_at.day, row.n_snapshots)
            for row in stuck_df.collect()
        ]
        assert actual == [(10, 19, 10)] * 10 * n_partitions


def test_rate_imputation_avoids_sort_and_reuses_price_lists(
    spark, monkeypatch, odd_dir
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    imputed_df = QUERIES["impute_rate"](spark, odd_dir)
    plan = get_final_plan(imputed_df)
    assert (
        "ShuffledHashJoin" in plan and "Sort" not in plan and "start_time" not in plan
    )
    assert_same_rows(
        imputed_df,
        connect_duckdb(odd_dir).sql(load_expected_sql("impute_rate")).to_arrow_table(),
    )


def test_large_dimension_falls_back_to_sort_merge_join(spark, configure, monkeypatch):
    configure(LARGE_TABLE_CONF)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "HASHED_ROWS_PER_TASK", 10)
    joined_df = joins.lookup(
        spark.range(200), joins.prepare_lookup_table(spark.range(100)), ["id"]
    )
    assert "SortMergeJoin" in get_final_plan(joined_df)


def test_skewed_site_joins_large_price_lists_with_skew_join_and_no_sort(
    spark, configure, monkeypatch, odd_dir
):
    configure(LARGE_TABLE_CONF | {"spark.sql.files.maxPartitionBytes": "4k"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    priced_df = QUERIES["join_tariff"](spark, odd_dir)
    plan = get_final_plan(priced_df)
    assert (
        "ShuffledHashJoin(skew=true) [xxhash64(carpark_no" in plan
        and "Sort" not in plan
    )
    assert_same_rows(
        priced_df,
        connect_duckdb(odd_dir).sql(load_expected_sql("join_tariff")).to_arrow_table(),
    )


def count_observation_shuffles(df) -> int:
    """Count the shuffles above the plan's first file scan, which reads the observations."""
    before_scan, _, after_scan = get_final_plan(df).partition("FileScan")
    assert "lots_available" in after_scan.splitlines()[0]
    return before_scan.count("Exchange")


@pytest.mark.parametrize(
    ("limits", "shuffles"),
    [
        ({}, 1),
        ({"SPOTS_PER_ZONE": 5}, 2),
        ({"PAIRS_PER_SLOT": 300, "SPOTS_PER_TASK": 2}, 2),
    ],
    ids=["even", "full zones", "crowded slots"],
)
def test_enrich_shuffles_observations_once_or_twice_when_skewed(
    spark, configure, monkeypatch, odd_dir, limits, shuffles
):
    configure(LARGE_TABLE_CONF)
    for name, value in limits.items():
        monkeypatch.setattr(spacetime, name, value)
    enriched_df = enrich(load_feature_inputs(Store(spark, odd_dir)))
    assert count_observation_shuffles(enriched_df) == shuffles
    matrix_df = prepare_model_rows(enriched_df, mean_rate(enriched_df)).select(
        *ID_COLUMNS, *FEATURES, LABEL
    )
    expected = (
        connect_duckdb(odd_dir)
        .sql(load_expected_sql("feature_matrix"))
        .to_arrow_table()
    )
    assert_same_rows(matrix_df, expected)


def test_model_update_shuffles_observations_once(
    spark, configure, monkeypatch, odd_dir, trained
):
    configure(LARGE_TABLE_CONF)
    shuffle_counts = []

    def spy_summarise_days(enriched_df):
        shuffle_counts.append(count_observation_shuffles(enriched_df))
        return summarise_days(enriched_df)

    monkeypatch.setattr(training, "summarise_days", spy_summarise_days)
    update = training.update(
        Store(spark, odd_dir), UPDATE_DATE, trained, **OVERLAPPING_DAYS
    )
    assert (update.status, shuffle_counts) == ("updated", [1])


def test_retraining_caches_price_lists_and_scans_history_once_per_update(
    spark, monkeypatch, odd_dir
):
    price_list_dfs = []
    is_cached = []
    reads_history = []

    def spy_price_lists(tariffs):
        price_list_dfs.append(price_lists(tariffs))
        is_cached.append(price_list_dfs[-1].storageLevel.useDisk)
        return price_list_dfs[-1]

    def spy_enrich(tables):
        reads_history.append(
            any(odd_dir in path for path in tables["availability"].inputFiles())
        )
        return enrich(tables)

    monkeypatch.setattr(features, "price_lists", spy_price_lists)
    monkeypatch.setattr(training, "enrich", spy_enrich)
    assert QUERIES["relearn_periods"](spark, odd_dir).count() == 30
    assert is_cached == [True] * 4
    assert reads_history == [True, False, False, False]
    assert not price_list_dfs[0].storageLevel.useDisk


def test_cached_price_lists_are_not_stale_after_new_load(spark, tmp_path):
    store = Store(
        spark, tmp_path / "store", write_tables(tmp_path / "history", tariffs=[{}])
    )

    def get_site_ids() -> list[str]:
        price_lists_df = price_lists(load_feature_inputs(store)["tariffs"])
        return sorted(row.carpark_no for row in price_lists_df.collect())

    store.write("tariffs", make_df(spark, "tariffs", [{"carpark_no": "B"}]))
    with training.shared_price_lists(store):
        assert get_site_ids() == ["A", "B"]
        store.write("tariffs", make_df(spark, "tariffs", [{"carpark_no": "C"}]))
        assert get_site_ids() == ["A", "B", "C"]
