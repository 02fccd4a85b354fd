"""Approximate aggregations using mergeable sketches, which need one scan and a minimal shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.regions import report_region
from lotwise.functions.times import week_start
from lotwise.operators.features import LABEL

# Pre-merge sketches in this many tasks, so that no task receives one from every input split.
_MERGE_TASKS = 256


def estimate_utilisation_quantiles(
    labelled: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p10, p50 and p90 utilisation for each region and hour of the day."""
    group_keys = (
        report_region().alias("region"),
        F.hour("observed_at").alias("hour_of_day"),
    )
    quantiles = F.percentile_approx(LABEL, [0.1, 0.5, 0.9], math.ceil(1 / rank_error))
    return (
        labelled.groupBy(*group_keys)
        .agg(F.expr("count(*) AS n_rows"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")
    )


def estimate_distinct_sites(availability: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimate the number of distinct sites that reported in each day, week and month.

    Builds one theta sketch per day and unions them for longer periods. The standard error is
    2^(-lg_entries / 2), and the estimate depends only on the set of site codes.
    """
    # Hash the site codes first because the sketch ignores empty strings.
    daily_sketches = (
        availability.filter("observed_at IS NOT NULL AND carpark_no IS NOT NULL")
        .groupBy(F.expr("date(observed_at) AS day"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.theta_sketch_agg(F.xxhash64("carpark_no"), lg_entries).alias("sites"),
        )
    )
    periods = "explode(map('day', day, 'week', week, 'month', trunc(day, 'month')))"
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sites", lg_entries))
    return (
        daily_sketches.withColumn("week", week_start("day"))
        .selectExpr("n_rows", "sites", f"{periods} AS (grain, period_start)")
        .groupBy("grain", "period_start")
        .agg(F.expr("sum(n_rows) AS n_rows"), estimate.alias("approx_sites"))
    )


def find_frequent_sites(availability: DataFrame, share: float = 0.01) -> DataFrame:
    """Find heavy-hitter sites: all with at least `share` of the rows, none with under half that."""
    # The sketch's error is at most 3.5 / max_items_tracked of the rows: here a tenth of `share`.
    max_items_tracked = math.ceil(35 / share)
    top_k = math.ceil(2 / share)
    return (
        availability.filter("carpark_no IS NOT NULL")
        .selectExpr("carpark_no", f"spark_partition_id() % {_MERGE_TASKS} AS lane")
        .groupBy("lane")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                f"approx_top_k_accumulate(carpark_no, {max_items_tracked}) AS codes"
            ),
        )
        # Group by a constant so that an empty table, with no sketches to combine, yields no rows.
        .groupBy(F.lit("all"))
        .agg(
            F.expr("sum(n_rows) AS total_rows"),
            F.expr(f"approx_top_k_combine(codes, {max_items_tracked}) AS codes"),
        )
        .selectExpr("total_rows", f"inline(approx_top_k_estimate(codes, {top_k}))")
        .filter(f"count >= {0.75 * share}D * total_rows")
        .selectExpr("item AS carpark_no", "count AS approx_rows", "total_rows")
    )
