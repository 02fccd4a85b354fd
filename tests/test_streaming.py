"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lotwise.errors import MissingModelError
from lotwise.jobs import training
from lotwise.jobs.ingest import QUARANTINE_TABLE
from lotwise.model.registry import ModelRegistry
from lotwise.periods import WEEK, Period
from lotwise.plans import load_expected_sql, streams
from lotwise.plans.models import UPDATE_DATE
from lotwise.sources.store import Store
from lotwise.streaming import live
from lotwise.streaming.alerts import read_alerts, start_alerts
from lotwise.streaming.ingest import start_ingest
from lotwise.streaming.models import read_scores, start_learning, start_scoring
from lotwise.streaming.runner import Pace
from tests.builders import (
    make_delivery,
    make_df,
    make_edge_case_tables,
    write_landing,
    write_tables,
)
from tests.compare import assert_same_rows, connect_duckdb
from tests.plain_model import (
    TRAINING_PERIOD,
    HOLDOUT_PERIOD,
    ReferenceModel,
    assert_terms_match,
    build_feature_matrix,
)


def drop_last_checkpoint_commit(base_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in base_dir.rglob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_stream_with_restart(
    spark, base_dir: Path, source_tables: list[str], start_stream
) -> Store:
    """Stream half of the edge-case rows, simulate a crash, then append the rest and restart."""
    tables = make_edge_case_tables()
    initial_tables = {
        name: rows[::2] if name in source_tables else rows
        for name, rows in tables.items()
    }
    store = Store(spark, write_tables(base_dir / "store", **initial_tables))
    start_stream(store).awaitTermination()
    drop_last_checkpoint_commit(base_dir)
    for name in source_tables:
        store.write(name, make_df(spark, name, tables[name][1::2]).coalesce(1))
    start_stream(store).awaitTermination()
    return store


@pytest.mark.parametrize(
    ("table", "sql"),
    [
        (live.HOURLY_TREND, "stream_regional_trend"),
        (live.LATEST_AVAILABILITY, "stream_latest_availability"),
        (live.DISTINCT_INCIDENTS, "stream_distinct_incidents"),
        (live.CURRENT_BANDS, "upsert_current_tariffs"),
    ],
)
def test_live_tables_match_batch_results_after_restart(
    spark, tmp_path, odd_dir, table, sql
):
    store = run_stream_with_restart(spark, tmp_path, [table.source], table.start)
    expected = connect_duckdb(odd_dir).sql(load_expected_sql(sql)).to_arrow_table()
    assert_same_rows(table.read(store).select(expected.column_names), expected)


def test_file_backlog_is_streamed_in_bounded_micro_batches(spark, tmp_path, odd_dir):
    incidents_df = Store(spark, odd_dir).read("incidents")
    incidents_df.repartition(3).write.parquet(str(tmp_path / "incidents.parquet"))
    store = Store(spark, tmp_path)
    table = live.DISTINCT_INCIDENTS
    assert table.read(store).isEmpty() and read_scores(store).isEmpty()

    table.start(store, Pace(max_files=1)).awaitTermination()

    expected = (
        connect_duckdb(odd_dir)
        .sql(load_expected_sql("stream_distinct_incidents"))
        .to_arrow_table()
    )
    assert_same_rows(table.read(store), expected)
    assert len(store.batches(table.name)) == 3


def test_alerts_are_independent_of_arrival_order(spark, tmp_path, odd_dir):
    store = run_stream_with_restart(
        spark, tmp_path, ["availability", "incidents"], start_alerts
    )
    expected = (
        connect_duckdb(odd_dir)
        .sql(load_expected_sql("stream_incident_alerts"))
        .to_arrow_table()
    )
    assert_same_rows(read_alerts(store), expected)


def test_scores_are_independent_of_micro_batch_boundaries(
    spark, tmp_path, odd_dir, trained
):
    start_stream = partial(start_scoring, registry=trained)
    store = run_stream_with_restart(spark, tmp_path, ["availability"], start_stream)

    model = ReferenceModel(build_feature_matrix(odd_dir, TRAINING_PERIOD))
    features = build_feature_matrix(odd_dir)
    features.loc[features["imputed"], "parking_rate"] = model.centre[-1]
    scores = read_scores(store).toPandas().sort_values("row_ord")
    assert scores["row_ord"].tolist() == features["row_ord"].tolist()
    np.testing.assert_allclose(scores["prediction"], model.predict(features))
    assert trained.versions() == [1]
    assert_same_rows(streams.stream_scoring(spark, odd_dir), read_scores(store))


def test_streaming_training_matches_weekly_batch_updates(
    spark, tmp_path, odd_dir, trained
):
    training.update(Store(spark, odd_dir), UPDATE_DATE + 2 * WEEK, trained)
    start_stream = partial(start_learning, registry=trained)
    store = run_stream_with_restart(spark, tmp_path, ["availability"], start_stream)

    training_features = build_feature_matrix(odd_dir, TRAINING_PERIOD)
    week_starts = [TRAINING_PERIOD.end + i * WEEK for i in range(4)]
    weekly_features = [
        build_feature_matrix(odd_dir, Period(start, start + WEEK))
        for start in week_starts
    ]
    expected = ReferenceModel(
        pd.concat([training_features, *weekly_features]), scaled_by=training_features
    )
    assert_terms_match(training.model_terms(spark, trained.load()), expected)

    start_learning(store, trained).awaitTermination()
    assert training.update(store, UPDATE_DATE, trained).status == "skipped"
    assert trained.versions() == [1, 2, 3, 4]

    terms_df = streams.stream_model_update(spark, odd_dir)
    assert_terms_match(terms_df, expected)
    assert terms_df.first().n_periods == len(weekly_features)


def test_backfill_between_stream_runs_loses_no_rows(spark, tmp_path, odd_dir, trained):
    tables = make_edge_case_tables()
    timestamped_rows = [row for row in tables.pop("availability") if row["observed_at"]]
    historical_rows = [
        row for row in timestamped_rows if row["observed_at"] < HOLDOUT_PERIOD.start
    ]
    holdout_rows = [
        row
        for row in timestamped_rows
        if HOLDOUT_PERIOD.start <= row["observed_at"] < HOLDOUT_PERIOD.end
    ]
    store = Store(
        spark,
        write_tables(
            tmp_path / "store",
            availability=historical_rows + holdout_rows[:3],
            **tables,
        ),
    )

    start_learning(store, trained).awaitTermination()
    store.write(
        "availability", make_df(spark, "availability", holdout_rows[3:100]).coalesce(1)
    )
    assert training.update(store, UPDATE_DATE, trained).status == "updated"
    store.write(
        "availability", make_df(spark, "availability", holdout_rows[100:]).coalesce(1)
    )
    start_learning(store, trained).awaitTermination()

    training_features = build_feature_matrix(odd_dir, TRAINING_PERIOD)
    expected = ReferenceModel(
        pd.concat([training_features, build_feature_matrix(odd_dir, HOLDOUT_PERIOD)]),
        scaled_by=training_features,
    )
    assert_terms_match(training.model_terms(spark, trained.load()), expected)


@pytest.mark.parametrize("start", [start_scoring, start_learning])
def test_model_streams_require_trained_model(spark, tmp_path, store, start):
    with pytest.raises(MissingModelError):
        start(store, ModelRegistry(spark, tmp_path / "none"))


def test_ingest_deduplicates_redelivered_documents(spark, tmp_path, store):
    # The malformed payload is synthetic test data.
    malformed = make_delivery(9, "incidents", "<html>")
    first, second = (
        make_delivery(i, "incidents", {"value": [{"Type": f"t{i}"}] * 2})
        for i in (1, 2)
    )
    landing_dir = tmp_path / "landing"

    write_landing(landing_dir / "a.parquet", [first, first, malformed])
    start_ingest(str(landing_dir), store, Pace()).awaitTermination()
    drop_last_checkpoint_commit(tmp_path)
    write_landing(landing_dir / "b.parquet", [second, first, malformed])
    query = start_ingest(
        str(landing_dir), store, Pace(every=timedelta(milliseconds=100))
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()

    stored_rows = store.read("incidents").orderBy("row_ord").collect()
    assert [row.incident_type for row in stored_rows] == ["t1", "t1", "t2", "t2"]
    assert [row.poll_id for row in store.read(QUARANTINE_TABLE).collect()] == [9]
