"""Earth-centred, Earth-fixed (ECEF) coordinates in metres, and distance calculations.

Trigonometric functions are evaluated once per point. Comparing two points then needs only
arithmetic on their chord length, with no special handling for the poles or the antimeridian.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDINATE_COLUMNS = ("latitude", "longitude")
ECEF_COLUMNS = ("x", "y", "z")
MEAN_RADIUS_M = 6_371_008.8


@dataclass(frozen=True)
class Ellipsoid:
    semi_major_m: float
    flattening: float = 0.0


WGS84 = Ellipsoid(6_378_137.0, 1 / 298.257223563)
SPHERE = Ellipsoid(MEAN_RADIUS_M)


def has_coordinates() -> Column:
    return F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")


def has_valid_coordinates() -> Column:
    """Check that latitude is in range and longitude is not null. Feeds sometimes swap the two."""
    return F.expr("latitude BETWEEN -90 AND 90 AND longitude IS NOT NULL")


def with_cartesian(rows: DataFrame, earth: Ellipsoid) -> DataFrame:
    """Add ECEF columns `x`, `y` and `z`, computed from `latitude` and `longitude`."""
    eccentricity_sq = earth.flattening * (2 - earth.flattening)
    sin_lat = "sin(radians(latitude))"
    cos_lat = "cos(radians(latitude))"
    normal_radius = (
        f"{earth.semi_major_m}D / sqrt(1 - {eccentricity_sq}D * {sin_lat} * {sin_lat})"
    )
    return rows.selectExpr(
        "*",
        f"{normal_radius} * {cos_lat} * cos(radians(longitude)) AS x",
        f"{normal_radius} * {cos_lat} * sin(radians(longitude)) AS y",
        f"{normal_radius} * {1 - eccentricity_sq}D * {sin_lat} AS z",
    )


def add_ecef_coordinates(rows: DataFrame, keep_all: bool = False) -> DataFrame:
    """Filter to rows with valid coordinates and add their WGS84 `x`, `y` and `z`.

    With `keep_all`, invalid rows are kept with a null `z`, so they never match a distance predicate.
    """
    if keep_all:
        return with_cartesian(rows, WGS84).withColumn(
            "z", F.when(has_valid_coordinates(), F.col("z"))
        )
    return with_cartesian(rows.filter(has_valid_coordinates()), WGS84)


def squared_chord(left_alias: str, right_alias: str) -> Column:
    """Return the squared Euclidean distance (m^2) between the points of two aliased DataFrames."""
    return F.expr(_squared_chord_sql(left_alias, right_alias))


def _squared_chord_sql(left_alias: str, right_alias: str) -> str:
    deltas = [f"({left_alias}.{axis} - {right_alias}.{axis})" for axis in ECEF_COLUMNS]
    return " + ".join(f"{delta} * {delta}" for delta in deltas)


def squared_chord_to_distance_m(chord_sq: Column) -> Column:
    """Convert a squared chord length to a surface distance in metres.

    On the sphere this is the great-circle distance. On the ellipsoid it is within a millimetre of
    the geodesic distance up to 40 km.
    """
    diameter = 2 * MEAN_RADIUS_M
    half_angle_sine = F.sqrt(chord_sq) / diameter
    return (
        F.asin(F.when(half_angle_sine > 1, 1.0).otherwise(half_angle_sine)) * diameter
    )


def distance_to_chord_m(distance_m: float) -> float:
    """Convert a surface distance to a chord length in metres.

    Squaring the result gives the inverse of `squared_chord_to_distance_m`.
    """
    diameter = 2 * MEAN_RADIUS_M
    return diameter * math.sin(min(distance_m / diameter, math.pi / 2))


def is_within_radius(left_alias: str, right_alias: str, radius_m: float) -> Column:
    return F.expr(
        f"{_squared_chord_sql(left_alias, right_alias)} <= {distance_to_chord_m(radius_m) ** 2}D"
    )


def haversine_m(left_alias: str, right_alias: str) -> Column:
    """Return the great-circle distance in metres between the points of two aliased DataFrames.

    Both sides must have non-null coordinates. Differences are taken in degrees, so symmetric
    neighbours tie exactly.
    """
    return F.expr(
        f"""{2 * MEAN_RADIUS_M}D * asin(sqrt(least(1, greatest(0,
            pow(sin(radians({right_alias}.latitude - {left_alias}.latitude) / 2), 2)
            + cos(radians({left_alias}.latitude)) * cos(radians({right_alias}.latitude))
            * pow(sin(radians({right_alias}.longitude - {left_alias}.longitude) / 2), 2)))))"""
    )
