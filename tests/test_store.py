"""Test table storage, keyed upserts, scratch storage and date periods."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, PySparkException

from lotwise.errors import LotwiseError, MissingTableError, SchemaConflictError
from lotwise.jobs.adhoc import run_sql
from lotwise.jobs.current_tariffs import read_current_tariffs, upsert_tariffs
from lotwise.operators.ordering import last_rows
from lotwise.parallel import run_concurrently
from lotwise.periods import (
    Period,
    holdout_period,
    training_period,
    resolve_update_period,
)
from lotwise.sources.keyed import KeyedTable
from lotwise.sources.scratch import create_scratch_folder, materialise, working_tables
from lotwise.sources.store import Store
from tests.builders import NOON, make_df, write_tables


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_append_adds_columns_without_rewriting_existing_files(spark, store):
    store.write("t", spark.sql("SELECT 1 AS a"))
    old_files = set(store.read("t").inputFiles())
    store.write("t", spark.sql("SELECT 'x' AS b, 2 AS a"))

    assert collect_sorted_rows(store.read("t")) == [(1, None), (2, "x")]
    assert old_files < set(store.read("t").inputFiles())


def test_append_rejects_column_type_change(spark, store):
    store.write("t", spark.sql("SELECT 1 AS a"))
    with pytest.raises(SchemaConflictError):
        store.write("t", spark.sql("SELECT 'x' AS A"))


def test_overwrite_keeps_previous_snapshot_readable(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path, holidays=[{}, {}]))
    store.write("holidays", make_df(spark, "holidays", [{}]))
    snapshot_df = store.read("holidays")
    store.write("holidays", make_df(spark, "holidays", []), overwrite=True)

    assert (snapshot_df.count(), store.read("holidays").count()) == (3, 0)


def test_failed_write_leaves_table_unchanged(spark, store):
    store.write("t", spark.range(2))
    failing_df = spark.range(0, 80, 1, 8).selectExpr(
        "if(id < 79, id, raise_error('stop')) AS id"
    )
    with pytest.raises(PySparkException):
        store.write("t", failing_df)

    assert collect_sorted_rows(store.read("t")) == [(0,), (1,)]
    assert len((store.root / "t").names()) == 1


def test_uncommitted_files_are_ignored(spark, store):
    store.write("t", spark.range(1))
    spark.range(5).write.parquet(str(store.root / "t" / "_pending-killed" / "rows"))
    store.write("t", spark.range(1))
    assert store.read("t").count() == 2


def test_labelled_write_is_idempotent(spark, store):
    assert [store.write("t", spark.range(3), label="monday") for _ in range(2)] == [
        3,
        0,
    ]
    with pytest.raises(ValueError):
        store.write("t", spark.range(3), label="../elsewhere")


def test_period_read_prunes_day_partitions(spark, store):
    times = [None, *(NOON + timedelta(hours=10 * step) for step in range(8))]
    store.write(
        "availability",
        make_df(spark, "availability", [{"observed_at": t} for t in times]),
    )
    # Deliberately corrupt a file in a partition outside the period.
    next(Path(str(store.root)).rglob("event_day=2025-03-08/*.parquet")).write_text(
        "damaged"
    )

    df = store.read("availability", Period(times[2], times[4]))

    assert collect_sorted_rows(df.select("observed_at")) == [(times[2],), (times[3],)]


def test_missing_table_error_lists_table_names(store):
    with pytest.raises(MissingTableError, match="rainfall, holidays"):
        store.require(["rainfall", "holidays"])
    with pytest.raises(MissingTableError, match="rainfall"):
        store.read("rainfall")


def test_keyed_table_reads_are_consistent_across_compaction(spark, store):
    table = KeyedTable(
        store, "t", partial(last_rows, keys=["k"], order=["v"]), max_batches=2
    )
    snapshots = []
    for key, value in [("a", 2), ("a", 1), ("b", 1), ("a", 3)]:
        table.upsert(spark.sql(f"SELECT '{key}' AS k, {value} AS v"))
        snapshots.append(
            (collect_sorted_rows(table.read()), len(store.live_batches("t")))
        )

    assert snapshots == [
        ([("a", 2)], 1),
        ([("a", 2)], 2),
        ([("a", 2), ("b", 1)], 1),
        ([("a", 3), ("b", 1)], 2),
    ]


def test_repeated_upserts_retain_two_versions_and_skip_replayed_labels(spark, store):
    table = KeyedTable(store, "t", lambda df: df.groupBy("k").sum("v").toDF("k", "v"))
    for label in [*range(20), 0]:
        table.upsert(spark.sql("SELECT 'a' AS k, 1L AS v"), label=f"run_{label}")

    assert collect_sorted_rows(table.read()) == [("a", 20)]
    assert len({file.parent for file in Path(str(store.root)).rglob("*.parquet")}) == 2


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables():
        (df,) = run_concurrently(spark, [partial(materialise, spark.range(0, 3, 1, 1))])
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()


def test_late_or_duplicate_poll_does_not_overwrite_newer_tariff(spark, store):
    newer = [
        {"weekday_rate": None, "row_ord": 1, "ingested_at": NOON + timedelta(days=1)}
    ]
    older = [
        {"row_ord": 2},
        {"carpark_no": "B", "row_ord": 3},
        {"veh_cat": None, "row_ord": 4},
    ]
    for poll in (newer, older, older):
        upsert_tariffs(make_df(spark, "tariffs", poll), store)

    rates_df = read_current_tariffs(store).select("carpark_no", "weekday_rate")
    assert collect_sorted_rows(rates_df) == [("A", None), ("B", 0.6)]


def test_run_sql_binds_parameters_and_exposes_all_tables(spark, tmp_path):
    store = Store(
        spark, write_tables(tmp_path, availability=[{"carpark_no": "it's"}, {}])
    )
    store.write("extra", spark.range(2))
    statement = """SELECT count(*), (SELECT count(*) FROM extra) FROM availability
                   WHERE carpark_no = :code AND observed_at = :time"""

    assert collect_sorted_rows(
        run_sql(store, statement, {"code": "it's", "time": NOON})
    ) == [(1, 2)]
    with pytest.raises(AnalysisException):
        run_sql(store, "SELECT no_such_column FROM availability")


def test_materialise_writes_to_checkpoint_dir(spark):
    (file,) = materialise(spark.range(0, 3, 1, 1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(LotwiseError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "step")


def test_holdout_period_starts_at_training_period_end():
    day = date(2025, 4, 25)
    assert training_period(day) == Period(datetime(2025, 1, 1), datetime(2025, 4, 22))
    assert holdout_period(day) == Period(datetime(2025, 4, 22), datetime(2025, 4, 25))


def test_update_period_override_requires_both_dates():
    day = date(2025, 4, 29)
    first_day = date(2025, 5, 1)
    last_day = date(2025, 5, 2)
    week = Period(datetime(2025, 4, 22), datetime(2025, 4, 29))
    assert (
        resolve_update_period(day)
        == resolve_update_period(day, first_day)
        == resolve_update_period(day, None, last_day)
        == week
    )
    assert resolve_update_period(day, first_day, last_day) == Period(
        datetime(2025, 5, 1), datetime(2025, 5, 3)
    )
    with pytest.raises(ValueError):
        resolve_update_period(day, last_day, first_day)
