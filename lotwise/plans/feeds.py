"""Queries that ingest or inspect the feed documents in the landing zone."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.geodesy import COORDINATE_COLUMNS
from lotwise.jobs import ingest
from lotwise.jobs.daily import run_daily
from lotwise.operators import trends
from lotwise.periods import Period
from lotwise.plans import read_deliveries, create_scratch_store, table
from lotwise.sources import landing
from lotwise.sources.feeds import FEEDS
from lotwise.sources.scratch import create_scratch_folder

# Fields added to the tariff feed later, as a mapping of column name to source field name.
NEW_TARIFF_FIELDS = {
    "parking_system": "parkingSystem",
    "sun_ph_min": "sunPHMin",
    "remarks": "remarks",
}
# Cutoff that splits the landed polls into two loads in the standard scenario.
SECOND_LOAD_TIME = datetime(2025, 5, 24)


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed documents into an empty store and report on each of the seven tables."""
    *table_results, _ = ingest.load_feeds(
        read_deliveries(spark, data_dir), create_scratch_store(spark)
    )
    return ingest.build_load_report(spark, table_results).drop("rows_added")


def ingest_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the availability feed and return the typed car observations with coordinates."""
    return _ingest_feed(spark, data_dir, "availability").drop("ingested_at")


def ingest_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tariff feed and return the car tariff bands."""
    return _ingest_feed(spark, data_dir, "tariffs")


def ingest_season_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the season parking feed and return the monthly car tariffs."""
    return _ingest_feed(spark, data_dir, "season_tariffs")


def ingest_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rainfall feed and return the readings with station details, sorted by station."""
    key_columns = ("poll_id", "station_pos", "reading_pos")
    reading_columns = ("read_at", "reading_unit", "rainfall_amount", "ingested_at")
    rainfall_df = _ingest_feed(spark, data_dir, "rainfall")
    return rainfall_df.select(
        *key_columns,
        "station_id",
        "station_name",
        *COORDINATE_COLUMNS,
        *reading_columns,
    ).orderBy("station_id", *key_columns)


def ingest_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the attractions feed and return the flattened search results."""
    return _ingest_feed(spark, data_dir, "attractions").drop("ingested_at")


def ingest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the traffic feed and return the incidents with their timestamps and descriptions."""
    return _ingest_feed(spark, data_dir, "incidents")


def ingest_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all holiday datasets and return the dates, newest first."""
    holidays_df = _ingest_feed(spark, data_dir, "holidays")
    return holidays_df.orderBy(F.desc_nulls_last("holiday_date"), "poll_id", "pos")


def _ingest_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    store = create_scratch_store(spark)
    ingest.raise_on_error(
        ingest.load_feeds(read_deliveries(spark, data_dir), store, [feed])
    )
    declared_df = store.read(feed).drop(*ingest.get_stored_extra_fields(store, feed))
    return declared_df.selectExpr("* EXCEPT (row_ord, ingested_at)", "ingested_at")


def append_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append polls with new fields to the tariff history and read it with the merged schema."""
    store = create_scratch_store(spark)
    store.write("tariffs", table(spark, data_dir, "tariffs"))
    extra_fields = {"tariffs": NEW_TARIFF_FIELDS}
    load_results = ingest.load_feeds(
        read_deliveries(spark, data_dir), store, ["tariffs"], extra_fields
    )
    ingest.raise_on_error(load_results)
    band_columns = (
        "carpark_no",
        "veh_cat",
        "start_time",
        "end_time",
        "weekday_rate",
        "park_capacity",
    )
    return store.read("tariffs").select(
        *band_columns, "ingested_at", "region", *NEW_TARIFF_FIELDS
    )


def ingest_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two consecutive loads and return the values of the undeclared fields they stored."""
    store = create_scratch_store(spark)
    landing_df = read_deliveries(spark, data_dir)
    for batch_df in (
        landing_df.filter(Period(end=SECOND_LOAD_TIME).holds("ingested_at")),
        landing_df,
    ):
        ingest.raise_on_error(ingest.load_feeds(batch_df, store))

    def unpivot_extra_fields(table_name: str) -> DataFrame:
        extra_fields = ingest.get_stored_extra_fields(store, table_name)
        fields = F.map_from_arrays(
            F.array(*map(F.lit, extra_fields.values())), F.array(*extra_fields)
        )
        exploded_fields = F.explode(fields.cast("MAP<STRING, STRING>")).alias(
            "field", "value"
        )
        return store.read(table_name).select(
            F.lit(table_name).alias("table_name"), "poll_id", "pos", exploded_fields
        )

    field_dfs = (
        unpivot_extra_fields(name) for name, feed in FEEDS.items() if feed.known_fields
    )
    return reduce(DataFrame.union, field_dfs).filter("value IS NOT NULL")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new polls to the history, save all reports and return the refreshed regional trend."""
    store = create_scratch_store(spark, history=data_dir)
    result = run_daily(
        read_deliveries(spark, data_dir),
        store,
        str(create_scratch_folder(spark, "reports")),
    )
    ingest.raise_on_error(result.loads)
    return trends.regional_trend(store.read("availability"))


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for each landed document and quarantine those that fail."""
    return ingest.validate_feeds(
        read_deliveries(spark, data_dir), create_scratch_store(spark)
    )


def feed_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields each feed actually sends, to identify columns missing from the store."""
    return landing.build_field_inventory(
        landing.parse_documents(read_deliveries(spark, data_dir))
    )


def scan_carpark_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records and full JSON of the three car park feeds, for all vehicle classes.

    Strings are unchanged, and unquoted decimal numbers are normalised.
    """
    fields = ("sent.* EXCEPT (geometries)", "get(sent.geometries, 0) AS first_geometry")
    feeds = ("availability", "tariffs", "season_tariffs")
    raw_dfs = (_read_raw_fields(spark, data_dir, feed, *fields) for feed in feeds)
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), raw_dfs)


def scan_rainfall_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rainfall readings, including those without a station."""
    return _read_raw_fields(spark, data_dir, "rainfall", "sent.*")


def scan_attraction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw attraction search results, preserving blank and zero values."""
    fields = ("sent.* EXCEPT (location, address)", "sent.location.*", "sent.address.*")
    return _read_raw_fields(spark, data_dir, "attractions", *fields)


def scan_incident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw traffic incidents with their full messages."""
    return _read_raw_fields(spark, data_dir, "incidents", "sent.*")


def scan_holiday_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field of each holiday record, using the source field names."""
    return _read_raw_fields(
        spark, data_dir, "holidays", "explode(sent) AS (field, value)"
    )


def _read_raw_fields(
    spark: SparkSession, data_dir: str, feed: str, *fields: str
) -> DataFrame:
    """Select `fields` from a feed's raw records, along with the full JSON as `record`.

    `record` includes undeclared fields. Spark serialises an unquoted 12345678.0 as 1.2345678E7.
    """
    documents = landing.parse_documents(read_deliveries(spark, data_dir), [feed])
    return (
        FEEDS[feed]
        .as_sent(documents)
        .selectExpr("feed", "poll_id", "pos", *fields, "record")
    )
