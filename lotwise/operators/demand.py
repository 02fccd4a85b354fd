"""Site utilisation over time and its response to price changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.times import interval_sql, time_bucket_sql
from lotwise.operators.features import LABEL
from lotwise.operators.joins import lookup
from lotwise.operators.tariffs import PRICE_TOLERANCE
from lotwise.periods import DAY
from lotwise.sources.scratch import materialise


def compute_daily_occupancy(labelled: DataFrame) -> DataFrame:
    """Compute time-weighted utilisation and occupied lot-hours per site and day.

    Each snapshot is carried forward until the next one, for at most a day, so bursts of polls are
    not overweighted. A snapshot therefore affects only its own day and the next, which allows the
    window to be partitioned by day.
    """
    next_time_sql = "lead(observed_at) OVER (PARTITION BY carpark_no, obs_date ORDER BY observed_at)"
    day_start_sql = "cast(obs_date AS timestamp_ntz)"
    valid_until_sql = f"least({next_time_sql}, least(observed_at, {day_start_sql}) + {interval_sql(DAY)})"
    duration_sql = f"cast({valid_until_sql} - greatest(observed_at, {day_start_sql}) AS decimal(12, 6))"
    return (
        _aggregate_snapshots(labelled)
        .withColumn(
            "obs_date",
            F.expr("explode(array(date(observed_at), date(observed_at) + 1))"),
        )
        .withColumn("seconds", F.expr(duration_sql))
        .filter("seconds > 0")
        .groupBy("carpark_no", "obs_date")
        .agg(
            F.expr("double(sum(seconds)) / 3600 AS covered_hours"),
            F.expr("sum(level * seconds) / sum(double(seconds)) AS mean_utilisation"),
            F.expr("max(level) AS peak_utilisation"),
            F.expr("sum(level * seconds * total_lots) / 3600 AS lot_hours"),
        )
    )


def compute_price_change_effects(
    labelled: DataFrame,
    price_changes: DataFrame,
    window: timedelta = timedelta(days=14),
) -> DataFrame:
    """Compare a site's mean utilisation in the `window` before and after each price change.

    `price_changes` is the output of `detect_price_changes`.
    """
    price_changes = materialise(price_changes)
    keys = ["carpark_no", "changed_at"]
    bucket_sql = time_bucket_sql("changed_at", window)
    change_buckets = price_changes.selectExpr(
        *keys, f"explode(sequence({bucket_sql} - 1, {bucket_sql} + 1)) AS bucket"
    )
    snapshots = _aggregate_snapshots(labelled).withColumn(
        "bucket", F.expr(time_bucket_sql("observed_at", window))
    )
    offset_sql = "observed_at - changed_at"
    limit_sql = interval_sql(window)
    in_window = F.expr(f"{offset_sql} >= -{limit_sql} AND {offset_sql} < {limit_sql}")
    period_conditions = {
        "before": "observed_at < changed_at",
        "after": "observed_at >= changed_at",
    }
    count_exprs = {
        period: f"sum(if({condition}, n, 0))"
        for period, condition in period_conditions.items()
    }
    mean_exprs = {
        period: f"try_divide(sum(if({condition}, n * level, 0)), {count_exprs[period]})"
        for period, condition in period_conditions.items()
    }
    effects = (
        lookup(snapshots, change_buckets, ["carpark_no", "bucket"], condition=in_window)
        .groupBy(keys)
        .agg(
            *(F.expr(f"{sql} AS n_{period}") for period, sql in count_exprs.items()),
            *(F.expr(f"{sql} AS mean_{period}") for period, sql in mean_exprs.items()),
        )
    )
    change_sql = f"if(abs(mean_after - mean_before) <= {PRICE_TOLERANCE}, 0, mean_after - mean_before)"
    joined = price_changes.join(effects, keys, "left").fillna(
        0, ["n_before", "n_after"]
    )
    return joined.withColumn("utilisation_change", F.expr(change_sql))


def _aggregate_snapshots(labelled: DataFrame) -> DataFrame:
    """Compute the observation count `n` and mean utilisation `level` per site and timestamp."""
    return labelled.groupBy("carpark_no", "observed_at").agg(
        F.expr("count(*) AS n"),
        F.expr(f"avg({LABEL}) AS level"),
        F.expr("max(total_lots) AS total_lots"),
    )
