"""Spatial joins that find gauges and incidents within a radius of each site, using WGS84."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import (
    COORDINATE_COLUMNS,
    distance_to_chord_m,
    is_within_radius,
    add_ecef_coordinates,
    squared_chord,
    squared_chord_to_distance_m,
)
from lotwise.functions.grid import (
    Grid,
    bounding_box,
    min_squared_distance_to_box,
    max_squared_distance_to_box,
)
from lotwise.operators.joins import lookup, disable_broadcast
from lotwise.operators.sites import get_gauge_readings

NEARBY_RADIUS_M = 2_000.0
INCIDENT_KEY = (
    "incident_type",
    *COORDINATE_COLUMNS,
    "incident_time",
    "incident_description",
)

_TILES_PER_RADIUS = 16


def compute_gauge_distances(
    sites: DataFrame, rainfall: DataFrame, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Return site-gauge pairs within `radius_m`, with the minimum distance over gauge positions."""
    grid = Grid.for_radius(radius_m)
    gauges = (
        get_gauge_readings(rainfall)
        .select("station_id", *COORDINATE_COLUMNS)
        .distinct()
    )
    pairs = (
        grid.home(add_ecef_coordinates(sites))
        .alias("site")
        .join(
            disable_broadcast(grid.cover(add_ecef_coordinates(gauges), radius_m)).alias(
                "gauge"
            ),
            F.expr("site.cell = gauge.cell")
            & is_within_radius("site", "gauge", radius_m),
        )
    )
    distance_km = (
        squared_chord_to_distance_m(F.min(squared_chord("site", "gauge"))) / 1000
    )
    return pairs.groupBy("carpark_no", "station_id").agg(
        distance_km.alias("distance_km")
    )


def compute_incident_exposure(
    sites: DataFrame, incidents: DataFrame, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Count distinct incidents and incident days near each site, with the latest incident time.

    Incidents are pre-aggregated into small tiles. A tile entirely within a site's radius joins as
    one row, and only boundary tiles are expanded into points, so a hotspot costs no more than any
    other location. Days are stored as bitmasks, 64 per `block`.
    """
    grid = Grid.for_radius(radius_m)
    tile_grid = Grid(radius_m / _TILES_PER_RADIUS)
    max_squared_chord = distance_to_chord_m(radius_m) ** 2
    agg_exprs = (
        F.expr("sum(n_incidents) AS n_incidents"),
        F.expr("bit_or(days) AS days"),
        F.expr("max(last_time) AS last_time"),
    )
    points = (
        incidents.select(*INCIDENT_KEY)
        .filter("incident_time IS NOT NULL")
        .distinct()
        .selectExpr(
            *COORDINATE_COLUMNS,
            "shiftright(unix_date(date(incident_time)), 6) AS block",
            "1L AS n_incidents",
            "shiftleft(1L, unix_date(date(incident_time)) & 63) AS days",
            "incident_time AS last_time",
        )
        .groupBy(*COORDINATE_COLUMNS, "block")
        .agg(*agg_exprs)
    )
    points = tile_grid.home(grid.home(add_ecef_coordinates(points)), "tile").drop(
        *COORDINATE_COLUMNS
    )
    tile_key = ["cell", "tile", "block"]
    tiles = points.groupBy(*tile_key).agg(*agg_exprs, *bounding_box())

    site_cells = grid.cover(
        add_ecef_coordinates(sites.select(*COORDINATE_COLUMNS).distinct()), radius_m
    )
    intersecting_tiles = (
        disable_broadcast(site_cells)
        .alias("place")
        .join(tiles.alias("box"), "cell")
        .filter(min_squared_distance_to_box("place", "box") <= max_squared_chord)
    )
    is_inside = max_squared_distance_to_box("place", "box") <= max_squared_chord
    boundary_matches = (
        intersecting_tiles.filter(~is_inside)
        .select(*tile_key, *COORDINATE_COLUMNS, "x", "y", "z")
        .alias("place")
        .join(points.alias("point"), tile_key)
        .filter(is_within_radius("place", "point", radius_m))
    )
    exposure_columns = (
        *COORDINATE_COLUMNS,
        "block",
        "n_incidents",
        "days",
        "last_time",
    )
    exposure = (
        intersecting_tiles.filter(is_inside)
        .select(*exposure_columns)
        .unionByName(boundary_matches.select(*exposure_columns))
        .groupBy(*COORDINATE_COLUMNS, "block")
        .agg(*agg_exprs)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(agg_exprs[0], F.expr("sum(bit_count(days)) AS n_days"), agg_exprs[2])
    )
    return lookup(sites, exposure, COORDINATE_COLUMNS, "left").selectExpr(
        "carpark_no",
        "coalesce(n_incidents, 0) AS n_incidents",
        "coalesce(n_days, 0) AS n_days",
        "last_time AS last_incident_time",
    )
