"""Dashboard report queries, available individually or as a saved bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs.reports import Dashboard, build_report_listing, write_reports
from lotwise.operators import rankings, trends
from lotwise.operators.correlations import count_joined_rows
from lotwise.plans import table
from lotwise.sources.scratch import create_scratch_folder
from lotwise.sources.store import Store


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source table for each chart and return a listing of the outputs and their paths."""
    results = write_reports(
        Store(spark, data_dir), str(create_scratch_folder(spark, "reports"))
    )
    return build_report_listing(spark, results)


def site_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed site with the maximum values used for ranking."""
    store = Store(spark, data_dir)
    return rankings.compute_site_maxima(
        store.read("availability"), store.read("tariffs")
    )


def utilisation_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum utilisation percentage of each site with a positive capacity."""
    store = Store(spark, data_dir)
    return rankings.compute_site_utilisation(
        store.read("availability"), store.read("tariffs")
    )


def top_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sites by maximum observed available lots."""
    return Dashboard(Store(spark, data_dir)).top_available()


def top_utilised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sites by minimum utilisation."""
    return Dashboard(Store(spark, data_dir)).top_utilised()


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map marker for each of the top 10 sites by availability."""
    return Dashboard(Store(spark, data_dir)).map_markers()


def mean_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean value per label for the three ranking bar charts."""
    return Dashboard(Store(spark, data_dir)).mean_by_label()


def availability_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations with their region, ordered by time."""
    return trends.build_timeline(table(spark, data_dir, "availability"))


def regional_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean available lots per region and snapshot time."""
    return Dashboard(Store(spark, data_dir)).regional_trend()


def one_region_trend(
    spark: SparkSession, data_dir: str, region: str = "Central"
) -> DataFrame:
    """Return the mean available lots per snapshot time for the given region."""
    return trends.compute_region_trend(table(spark, data_dir, "availability"), region)


def snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations in each snapshot."""
    return Dashboard(Store(spark, data_dir)).snapshot_sizes()


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of observations across the five regions."""
    return Dashboard(Store(spark, data_dir)).region_share()


def latest_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 latest rainfall readings, ordered by amount descending."""
    return Dashboard(Store(spark, data_dir)).latest_rainfall()


def latest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest incident rows."""
    return rankings.get_latest_incidents(table(spark, data_dir, "incidents"))


def incident_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of incident types across the 50 latest incident rows."""
    return Dashboard(Store(spark, data_dir)).incident_type_share()


def attraction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample of 20 attraction rows that have coordinates."""
    return rankings.get_attraction_sample(table(spark, data_dir, "attractions"))


def attraction_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 20 sampled attractions by type."""
    return Dashboard(Store(spark, data_dir)).attraction_type_counts()


def rate_capacity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the scatter plot of weekday rate against capacity."""
    return Dashboard(Store(spark, data_dir)).rate_capacity_points()


def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of weekday rates with 30 equal-width bins."""
    return Dashboard(Store(spark, data_dir)).rate_histogram()


def rate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density curve overlaid on the weekday rate histogram."""
    return Dashboard(Store(spark, data_dir)).rate_density()


def nearest_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of car park nearest-neighbour distances with 30 equal-width bins."""
    return Dashboard(Store(spark, data_dir)).nearest_histogram()


def join_rates_season_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the joined rows for each combination of site, rate, season rate and available lots."""
    store = Store(spark, data_dir)
    tariff_columns = ("carpark_no", "carpark_name", "weekday_rate", "park_capacity")
    counts_df = count_joined_rows(
        "carpark_no",
        store.read("tariffs").select(*tariff_columns),
        store.read("season_tariffs").select("carpark_no", "monthly_rate"),
        store.read("availability").select("carpark_no", "lots_available"),
    )
    return counts_df.select(*tariff_columns, "monthly_rate", "lots_available", "n_rows")


def rate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations between weekday rate, season rate, capacity and available lots."""
    return Dashboard(Store(spark, data_dir)).rate_correlations()


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations between nearby incidents, capacity, hourly rate and utilisation."""
    return Dashboard(Store(spark, data_dir)).feature_correlations()
