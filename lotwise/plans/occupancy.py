"""Queries for site occupancy and reporting data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import demand, occupancy, sketches
from lotwise.operators.features import (
    enrich,
    get_labelled_observations,
    get_observations_with_capacity,
)
from lotwise.operators.tariffs import detect_price_changes
from lotwise.plans import table
from lotwise.sources.inputs import load_feature_inputs
from lotwise.sources.store import Store


def occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's typical utilisation by hour, for weekdays and weekends."""
    return occupancy.compute_hourly_profile(_load_labelled(Store(spark, data_dir)))


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied lot-hours and time-weighted utilisation per site and day."""
    return demand.compute_daily_occupancy(_load_labelled(Store(spark, data_dir)))


def price_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's utilisation in the two weeks before and after each price change."""
    store = Store(spark, data_dir)
    return demand.compute_price_change_effects(
        _load_labelled(store), detect_price_changes(store.read("tariffs"))
    )


def context_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare utilisation with and without rain, incidents, attractions, holidays and weekends."""
    return occupancy.compute_context_effects(
        enrich(load_feature_inputs(Store(spark, data_dir)))
    )


def full_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals during which each car park had no available lots."""
    return occupancy.full_spells(table(spark, data_dir, "availability"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the polls that each site missed between consecutive reports."""
    return occupancy.find_reporting_gaps(table(spark, data_dir, "availability"))


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more snapshots in which a site's available lot count was unchanged."""
    return occupancy.find_stuck_counters(table(spark, data_dir, "availability"))


def capacity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites whose lot counts conflict with the capacity used to compute their labels."""
    store = Store(spark, data_dir)
    with_capacity_df = get_observations_with_capacity(
        store.read("availability"), store.read("tariffs")
    )
    return occupancy.find_capacity_conflicts(with_capacity_df)


def approx_utilisation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the low, typical and peak utilisation quantiles per region and hour."""
    return sketches.estimate_utilisation_quantiles(
        _load_labelled(Store(spark, data_dir))
    )


def approx_daily_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting sites per day, week and month."""
    return sketches.estimate_distinct_sites(table(spark, data_dir, "availability"))


def approx_frequent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the site codes that account for roughly 1% or more of all observations."""
    return sketches.find_frequent_sites(table(spark, data_dir, "availability"))


def _load_labelled(store: Store) -> DataFrame:
    return get_labelled_observations(store.read("availability"), store.read("tariffs"))
