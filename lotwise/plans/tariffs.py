"""Tariff queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.jobs.current_tariffs import read_current_tariffs, upsert_tariffs
from lotwise.operators import sites, tariffs
from lotwise.operators.features import ID_COLUMNS
from lotwise.plans import create_scratch_store, table


def hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tariff row's hourly rates, with start and end times in seconds since midnight."""
    return tariffs.with_hourly_rates(table(spark, data_dir, "tariffs")).select(
        "row_ord",
        "carpark_no",
        "start_second",
        "end_second",
        "weekday_minutes",
        "satday_minutes",
        "weekday_hourly",
        "satday_hourly",
    )


def join_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to its applicable hourly rate."""
    observations_df = table(spark, data_dir, "availability").select(*ID_COLUMNS)
    return tariffs.with_parking_rate(observations_df, table(spark, data_dir, "tariffs"))


def first_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's capacity and position from its first car tariff row with coordinates."""
    return sites.get_car_capacities(table(spark, data_dir, "tariffs"))


def distinct_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the car tariff bands, which are appended again on every poll."""
    return tariffs.deduplicate_bands(table(spark, data_dir, "tariffs"))


def upsert_current_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest poll, backfill earlier polls, and return each band's current version."""
    store = create_scratch_store(spark)
    tariffs_df = table(spark, data_dir, "tariffs")
    latest_ingested_at = tariffs_df.agg(F.max("ingested_at")).scalar()
    upsert_tariffs(tariffs_df.filter(F.col("ingested_at") == latest_ingested_at), store)
    upsert_tariffs(tariffs_df.filter(F.col("ingested_at") < latest_ingested_at), store)
    return read_current_tariffs(store)


def tariff_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps and overlaps, in minutes of the day, in each site's latest tariff bands."""
    return tariffs.compute_price_coverage(table(spark, data_dir, "tariffs"))


def tariff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each car tariff band, with validity intervals."""
    return tariffs.build_band_history(table(spark, data_dir, "tariffs"))
