"""Derive car park and rain gauge dimensions from rows that repeat across polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import COORDINATE_COLUMNS, has_coordinates
from lotwise.operators.cleaning import is_car_tariff
from lotwise.operators.ordering import get_first_rows
from lotwise.sources.schemas import LOAD_ORDER


def get_located_rows(tariffs: DataFrame) -> DataFrame:
    """Return the site, position and capacity of every tariff row that has coordinates."""
    return tariffs.filter(has_coordinates()).select(
        "row_ord", "carpark_no", *COORDINATE_COLUMNS, "park_capacity"
    )


def get_first_listings(tariffs: DataFrame) -> DataFrame:
    """Return each site's position and capacity from its first tariff row with coordinates."""
    valid_tariffs = tariffs.filter(has_coordinates()).filter("carpark_no IS NOT NULL")
    columns = ("carpark_no", *COORDINATE_COLUMNS, "park_capacity", *LOAD_ORDER)
    return get_first_rows(valid_tariffs.select(*columns), ["carpark_no"]).drop(
        "row_ord"
    )


def get_car_capacities(tariffs: DataFrame) -> DataFrame:
    """Return each site's first listed car capacity as `total_lots`, even if it is null or 0."""
    return get_first_listings(tariffs.filter(is_car_tariff())).selectExpr(
        "carpark_no", "park_capacity AS total_lots", *COORDINATE_COLUMNS, "ingested_at"
    )


def get_gauge_readings(rainfall: DataFrame) -> DataFrame:
    """Return the readings that have a station ID, coordinates and a timestamp."""
    return rainfall.filter(has_coordinates()).filter(
        "station_id IS NOT NULL AND read_at IS NOT NULL"
    )


def get_gauge_positions(rainfall: DataFrame) -> DataFrame:
    """Return each gauge's distinct positions, with the count and time range of their readings."""
    return (
        get_gauge_readings(rainfall)
        .groupBy("station_id", *COORDINATE_COLUMNS)
        .agg(
            F.expr("count(*) AS n_readings"),
            F.expr("min(read_at) AS first_read_at"),
            F.expr("max(read_at) AS last_read_at"),
        )
    )
