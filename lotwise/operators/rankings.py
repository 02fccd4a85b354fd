"""Top-N rankings for the dashboard. Each uses a total order, so results are deterministic."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import COORDINATE_COLUMNS, has_coordinates
from lotwise.operators.ordering import get_top_n
from lotwise.sources.schemas import LOAD_ORDER

# Maps each ranking chart to its (label column, value column).
_BAR_CHART_COLUMNS = {
    "top_available": ("carpark_name", "available_lots"),
    "top_utilised": ("carpark_name", "utilisation_percent"),
    "latest_rainfall": ("station_name", "rainfall_amount"),
}


def get_site_details(tariffs: DataFrame) -> DataFrame:
    """Return the maximum name and maximum capacity across each site's tariff rows."""
    return tariffs.groupBy("carpark_no").agg(
        F.expr("max(carpark_name) AS carpark_name"),
        F.expr("max(park_capacity) AS capacity"),
    )


def compute_site_maxima(availability: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return the per-column maxima of lots, name, capacity and position for each observed site.

    Duplicates don't affect a maximum, so both tables are aggregated by site before the join.
    """
    observed_maxima = availability.groupBy("carpark_no").agg(
        F.expr("max(lots_available) AS available_lots"),
        F.expr("max(latitude) AS latitude"),
        F.expr("max(longitude) AS longitude"),
    )
    return observed_maxima.join(get_site_details(tariffs), "carpark_no", "left").select(
        "carpark_no", "available_lots", "carpark_name", "capacity", *COORDINATE_COLUMNS
    )


def utilisation_percent() -> Column:
    """Return `capacity` minus `available_lots` as a percentage of a positive `capacity`.

    The result may be negative. Integer arithmetic rounds it exactly to two decimal places, half
    away from zero.
    """
    capacity = "cast(capacity AS decimal(20))"
    used = f"({capacity} - available_lots)"
    hundredths = (
        f"({used} * 20000 + if({used} < 0, -1, 1) * {capacity}) DIV (2 * {capacity})"
    )
    return F.expr(f"({hundredths}) / 100D")


def compute_site_utilisation(availability: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Compute the minimum utilisation of each site with a positive capacity."""
    sites = compute_site_maxima(
        availability, tariffs.filter("park_capacity > 0")
    ).filter("capacity > 0")
    return sites.select(
        "carpark_no", "carpark_name", "available_lots", "capacity", *COORDINATE_COLUMNS
    ).withColumn("utilisation_percent", utilisation_percent())


def top_available(
    availability: DataFrame, tariffs: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the sites with the highest peak number of available lots."""
    order = (F.desc_nulls_last("available_lots"), F.asc_nulls_last("carpark_no"))
    return get_top_n(
        compute_site_maxima(availability, tariffs).drop("capacity"), order, limit
    )


def top_utilised(
    availability: DataFrame, tariffs: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the sites with the highest minimum utilisation."""
    order = (F.desc_nulls_last("utilisation_percent"), "carpark_no")
    return get_top_n(compute_site_utilisation(availability, tariffs), order, limit)


def map_markers(top_sites: DataFrame) -> DataFrame:
    """Return a marker position and label for each `top_available` row that has coordinates."""
    label = "'Available Lots: ' || available_lots AS label"
    located_sites = top_sites.filter(has_coordinates())
    return located_sites.selectExpr(
        "place", "carpark_no", "carpark_name", *COORDINATE_COLUMNS, label
    )


def latest_rainfall(rainfall: DataFrame, limit: int = 30) -> DataFrame:
    """Return the latest readings across all gauges, ranked by descending rainfall."""
    recency_order = (F.desc_nulls_last("read_at"), *LOAD_ORDER)
    latest_readings = rainfall.orderBy(*recency_order).limit(limit)
    return get_top_n(
        latest_readings, (F.desc_nulls_last("rainfall_amount"), *recency_order), limit
    ).select(
        "place",
        "row_ord",
        "station_name",
        *COORDINATE_COLUMNS,
        "rainfall_amount",
        "read_at",
    )


def get_latest_incidents(incidents: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest incident rows, without deduplicating incidents repeated across polls."""
    return get_top_n(
        incidents, (F.desc_nulls_last("incident_time"), *LOAD_ORDER), limit
    ).select(
        "place",
        "row_ord",
        "incident_type",
        *COORDINATE_COLUMNS,
        "incident_description",
        "incident_time",
    )


def get_attraction_sample(attractions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first attraction rows that have coordinates, in load order."""
    sample = attractions.filter(has_coordinates()).orderBy(*LOAD_ORDER).limit(limit)
    detail_columns = ("row_ord", "attraction_name", "attraction_type", "description")
    return sample.select(
        *detail_columns,
        *COORDINATE_COLUMNS,
        "ticketed",
        "rating",
        "nearest_mrt",
        "seen_at",
    )


def compute_bar_heights(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the bar heights of the ranking charts, averaging rows that share a label."""

    def select_chart_values(chart: str) -> DataFrame:
        label_column, value_column = _BAR_CHART_COLUMNS[chart]
        return charts[chart].selectExpr(
            f"'{chart}' AS chart",
            f"{label_column} AS label",
            f"double({value_column}) AS value",
        )

    return (
        reduce(DataFrame.unionByName, map(select_chart_values, _BAR_CHART_COLUMNS))
        .filter("label IS NOT NULL")
        .groupBy("chart", "label")
        .agg(F.expr("count(*) AS n_rows"), F.expr("avg(value) AS bar_height"))
    )
