"""Order-dependent operators that avoid sorting all rows of a key in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.functions.times import week_start
from lotwise.sources.schemas import LOAD_ORDER

ROWS_PER_SORT = 500_000


def get_first_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row per key in load order.

    Uses an aggregate so that hot keys are reduced before the shuffle.
    """
    return _select_row_per_key("min_by", rows, keys, LOAD_ORDER)


def last_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the last row per key by `order`, with all of its columns."""
    return _select_row_per_key("max_by", rows, keys, order)


def _select_row_per_key(
    agg_func: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_columns = ", ".join(column for column in rows.columns if column not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({value_columns}), struct({', '.join(order)})) AS picked"
    )
    columns = [
        column if column in keys else f"picked.{column}" for column in rows.columns
    ]
    return rows.groupBy(*keys).agg(selected_row).selectExpr(*columns)


def as_sightings(rows: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Convert stored rows to the `merge_sightings` schema, each seen once at its ingestion time."""
    sighting_exprs = (
        "ingested_at AS first_seen",
        "ingested_at AS last_seen",
        f"1L AS {count}",
    )
    return rows.selectExpr("row_ord", *keys, *sighting_exprs)


def merge_sightings(sightings: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Deduplicate by key, keeping the earliest `row_ord`, first and last seen times, and count."""
    merged = sightings.groupBy(*keys).agg(
        F.expr("min(struct(first_seen, row_ord)) AS earliest"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr(f"sum({count}) AS {count}"),
    )
    return merged.selectExpr(
        "earliest.row_ord", *keys, "earliest.first_seen", "last_seen", count
    )


def get_top_n(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order`, with a 1-based rank in `place`.

    Each task emits at most `limit` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(rank.alias("place"), "*")


def rank_distinct_times(rows: DataFrame, time: str, name: str) -> DataFrame:
    """Return the distinct values of `time`, with a 1-based rank in column `name`.

    Days are ranked in parallel. Only the per-day counts pass through a single task.
    """
    times = (
        rows.select(time)
        .dropna()
        .distinct()
        .withColumn("day", F.col(time).cast("date"))
    )
    offset = F.expr("sum(count) OVER (ORDER BY day) - count AS earlier")
    day_offsets = times.groupBy("day").count().select("day", offset)
    return times.join(F.broadcast(day_offsets), "day").selectExpr(
        time,
        f"earlier + row_number() OVER (PARTITION BY day ORDER BY {time}) AS {name}",
    )


def estimate_sort_tasks(rows: DataFrame) -> int:
    """Estimate the tasks needed to sort `rows` in memory, at up to about `ROWS_PER_SORT` each.

    Spark sizes tasks by compressed bytes, which puts many millions of narrow rows in each task.
    """
    return estimate_tasks_for_rows(rows.sparkSession, rows.count())


def estimate_tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Like `estimate_sort_tasks`, for a known row count. Returns at least one task per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_SORT))


def find_state_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    state: str,
    num_partitions: int,
    run_filter: str = "true",
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with the same `state` (gaps and islands).

    Each run has `first_at`, `last_at`, `n_rows` and `next_at`, the start of the next run. Times
    must be unique within a key. Runs are first computed per week in `num_partitions` partitions;
    only the first and last run of each week are then merged across weeks. A run that fails the
    SQL predicate `run_filter` is dropped as soon as it is complete.
    """
    partial_runs = rows.selectExpr(
        *keys,
        state,
        f"{time} AS first_at",
        f"{time} AS last_at",
        "1L AS n_rows",
        "cast(NULL AS timestamp_ntz) AS next_at",
    )
    week_keys = [*keys, "week"]
    weekly = _merge_partial_runs(
        partial_runs.withColumn("week", week_start("first_at")),
        week_keys,
        state,
        num_partitions,
    )
    regrouped = weekly.withColumn(
        "week", F.expr("if(is_first OR next_at IS NULL, NULL, week)")
    )
    merged = _merge_partial_runs(
        regrouped.filter(f"week IS NULL OR ({run_filter})"),
        week_keys,
        state,
        num_partitions,
    )
    return merged.filter(run_filter).drop("week", "is_first")


def _merge_partial_runs(
    pieces: DataFrame, keys: Sequence[str], state: str, num_partitions: int
) -> DataFrame:
    """Merge each partial run into the previous one, unless that has ended or the state changes.

    Each run is derived from the running totals at its end and at the end of the previous run, so
    only one sort is needed.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY first_at"
    window = f"OVER ({window_spec})"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        pieces.repartition(num_partitions, *keys)
        .selectExpr(
            "*",
            f"lead(first_at) {window} AS following",
            f"lead({state}) {window} AS following_state",
            f"min(first_at) {running_window} AS earliest",
            f"sum(n_rows) {running_window} AS n_so_far",
        )
        .filter(
            f"next_at IS NOT NULL OR following IS NULL OR NOT following_state <=> {state}"
        )
        .selectExpr(
            "*",
            f"lag(following) {window} AS began_at",
            f"lag(n_so_far, 1, 0) {window} AS n_before",
        )
        .selectExpr(
            *keys,
            state,
            "coalesce(began_at, earliest) AS first_at",
            "last_at",
            "n_so_far - n_before AS n_rows",
            "coalesce(next_at, following) AS next_at",
            "n_before = 0 AS is_first",
        )
    )
