"""Aggregations for pie charts, histograms and density curves."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.sources.small import create_local_df

DEFAULT_BINS = 30
CURVE_POINTS = 200
_MIN_DENSITY = 1e-12


def count_values(df: DataFrame, column: str) -> DataFrame:
    """Count the rows for each non-null value of a column, as `n_rows`."""
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(F.expr("count(*) AS n_rows"))
    )


def compute_value_shares(df: DataFrame, column: str) -> DataFrame:
    """Return `count_values` with each value's percentage of the total in `share_percent`."""
    value_counts = count_values(df, column)
    total = value_counts.agg(F.sum("n_rows")).scalar()
    return value_counts.withColumn("share_percent", F.col("n_rows") * 100.0 / total)


def compute_histogram(
    df: DataFrame, column: str, bins: int = DEFAULT_BINS, weight: str = "1L"
) -> DataFrame:
    """Compute an equal-width histogram over the column's range, including empty bins.

    The last bin includes the maximum. A constant column gets a range of 1 centred on its value,
    and a column with no values gives no bins. `weight` is a SQL expression for each row's
    frequency weight. The input is read twice.
    """
    values = df.selectExpr(f"double({column}) AS value", f"{weight} AS n_rows").dropna()
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    n_bins = 0 if min_value is None else bins
    if min_value == max_value:
        min_value = (min_value or 0.0) - 0.5
        max_value = (max_value or 0.0) + 0.5
    range_sql = f"{max_value - min_value}D"
    binned = values.selectExpr(
        f"least(floor({bins} * (value - {min_value}D) / {range_sql}) + 1, {bins}) AS bin",
        "n_rows",
    )
    all_bins = df.sparkSession.range(1, n_bins + 1, numPartitions=1)
    return (
        binned.unionByName(all_bins.selectExpr("id AS bin", "0L AS n_rows"))
        .groupBy("bin")
        .agg(F.expr("sum(n_rows) AS n_rows"))
        .selectExpr(
            "int(bin) AS bin",
            f"{min_value}D + (bin - 1) * {range_sql} / {bins} AS low",
            f"if(bin = {bins}, {max_value}D, {min_value}D + bin * {range_sql} / {bins}) AS high",
            "n_rows",
        )
    )


def estimate_kernel_density(
    df: DataFrame, column: str, n_points: int = CURVE_POINTS, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on a uniform grid over the column's range.

    `scaled_count` is the density scaled to match a histogram with `bins` bins. Values are counted
    first, so the kernel is evaluated for distinct values only. The result is empty if there are
    fewer than two distinct values.
    """
    values = df.selectExpr(f"double({column}) AS value").dropna()
    n, stddev, min_value, max_value = values.selectExpr(
        "count(*)", "stddev_samp(value)", "min(value)", "max(value)"
    ).first()
    if min_value == max_value:
        schema = "grid_index INT, value DOUBLE, density DOUBLE, scaled_count DOUBLE"
        return create_local_df(df.sparkSession, [], schema)
    bandwidth = stddev * n ** (-1 / 5)
    step = (max_value - min_value) / (n_points - 1)
    grid_value_sql = f"if(grid_index = {n_points - 1}, {max_value}D, {min_value}D + grid_index * {step}D)"
    kernel_sum_sql = (
        f"sum(n_rows * exp(-0.5D * pow(({grid_value_sql} - value) / {bandwidth}D, 2)))"
    )
    return (
        count_values(values, "value")
        .selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS grid_index")
        .groupBy("grid_index")
        .agg(
            F.expr(
                f"{kernel_sum_sql} / {n * bandwidth * math.sqrt(2 * math.pi)}D AS estimate"
            )
        )
        .selectExpr(
            "grid_index",
            f"{grid_value_sql} AS value",
            f"if(estimate < {_MIN_DENSITY}D, 0, estimate) AS density",
        )
        .selectExpr(
            "*", f"density * {n * (max_value - min_value) / bins}D AS scaled_count"
        )
    )
