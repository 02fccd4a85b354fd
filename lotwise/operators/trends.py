"""Lot availability trends over time and by region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import COORDINATE_COLUMNS
from lotwise.functions.regions import REPORT_REGIONS, report_region
from lotwise.functions.times import hour_start
from lotwise.operators.distributions import count_values, compute_value_shares
from lotwise.sources.schemas import LOAD_ORDER

_MEAN_LOTS_SQL = "avg(lots_available) AS mean_lots"


def with_region(df: DataFrame) -> DataFrame:
    return df.withColumn("region", report_region())


def build_timeline(availability: DataFrame) -> DataFrame:
    """Return all observations with their region, sorted by `observed_at` ascending, nulls first."""
    sorted_df = availability.orderBy("observed_at", *LOAD_ORDER)
    return with_region(
        sorted_df.select(
            "row_ord",
            "carpark_no",
            "lots_available",
            "observed_at",
            *COORDINATE_COLUMNS,
        )
    )


def regional_trend(availability: DataFrame) -> DataFrame:
    """Return the observation count and mean available lots per snapshot time and region."""
    timestamped_df = with_region(availability.filter("observed_at IS NOT NULL"))
    return timestamped_df.groupBy("observed_at", "region").agg(
        F.expr("count(*) AS n_rows"), F.expr(_MEAN_LOTS_SQL)
    )


def compute_region_trend(availability: DataFrame, region: str) -> DataFrame:
    """Return the `regional_trend` time series for one region."""
    if region not in REPORT_REGIONS:
        raise ValueError(
            f"the region must be one of {', '.join(REPORT_REGIONS)}, not {region!r}"
        )
    trend_df = regional_trend(availability).filter(F.col("region") == region)
    return trend_df.select("observed_at", "mean_lots")


def hourly_regional_trend(availability: DataFrame) -> DataFrame:
    """Compute `regional_trend` by hour. Also supports streaming DataFrames."""
    hourly_df = availability.withColumn("observed_at", hour_start("observed_at"))
    return regional_trend(hourly_df).withColumnRenamed("observed_at", "hour_start")


def snapshot_sizes(availability: DataFrame) -> DataFrame:
    """Count the observations per snapshot to reveal incomplete and duplicated polls."""
    return count_values(availability, "observed_at")


def region_share(availability: DataFrame) -> DataFrame:
    """Return each region's share of observations (not of sites)."""
    return compute_value_shares(with_region(availability), "region")
