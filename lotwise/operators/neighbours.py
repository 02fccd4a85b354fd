"""Exact nearest-neighbour search by great-circle distance, robust to spatial skew."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import (
    ECEF_COLUMNS,
    COORDINATE_COLUMNS,
    SPHERE,
    squared_chord,
    squared_chord_to_distance_m,
    with_cartesian,
)
from lotwise.functions.grid import Grid, bounding_box, min_squared_distance_to_box
from lotwise.operators.box_tree import BEST_MATCH_SCHEMA, best_offers
from lotwise.operators.cleaning import filter_valid_rows
from lotwise.operators.joins import HotKeySalter, lookup, disable_broadcast
from lotwise.operators.proximity import NEARBY_RADIUS_M

# Hierarchical grid over a 2^24 m cube enclosing the Earth. Level 0 cubes are about 1 mm wide,
# each level is four times as wide as the one below, and the top level is a single cube.
_NUM_LEVELS = 18
_HALF_EXTENT_M = 2.0**23
_CUBE_SIDE_SQL = f"(shiftleft(1L, 2 * level) / {2.0**10}D)"

_IS_FULL_SQL = "lots_available <= 0"


def with_nearest_distance(sites: DataFrame) -> DataFrame:
    """Add `nearest_m`, the distance in metres to the nearest other row, or null if there is none.

    There is no distance limit. A point that is the only one in its cube, but not in the parent
    cube, has a neighbour within the parent's diagonal, which becomes its search radius. Few such
    points can be adjacent, so each cube is searched a bounded number of times and the total work
    stays linear.
    """
    locations = sites.groupBy(*COORDINATE_COLUMNS).agg(
        F.expr("count(*) > 1 AS is_shared")
    )
    points = with_cartesian(locations.select(*COORDINATE_COLUMNS), SPHERE)
    indexed_points = points.selectExpr(
        "*", f"explode(sequence(0, {_NUM_LEVELS - 1})) AS level"
    ).selectExpr(
        "*", f"xxhash64(level, {', '.join(map(_cube_index_sql, ECEF_COLUMNS))}) AS cell"
    )
    singletons = (
        indexed_points.groupBy("level", "cell")
        .agg(
            F.count("*").alias("n"),
            *(F.max(name).alias(name) for name in COORDINATE_COLUMNS),
        )
        .filter("n = 1")
        .selectExpr(*COORDINATE_COLUMNS, "level", "false AS is_shared")
    )
    queries = (
        singletons.unionByName(locations.withColumn("level", F.lit(-1)))
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.expr("max(level) + 1 AS level"), F.expr("max(is_shared) AS is_shared"))
        .transform(with_cartesian, SPHERE)
        .selectExpr("*", f"{math.sqrt(3)}D * {_CUBE_SIDE_SQL} AS reach")
        .withColumn("level", F.expr(f"least(level + 1, {_NUM_LEVELS - 1})"))
    )
    # One row per level. Keep a candidate point only at levels whose search region covers it.
    regions = F.broadcast(
        queries.groupBy("level").agg(*bounding_box(), F.expr("max(reach) far"))
    )
    in_range = min_squared_distance_to_box("point", "region") <= F.expr("far * far")
    indexed_points = indexed_points.alias("point").join(
        regions.alias("region"),
        F.expr("point.level = region.level") & in_range,
        "left_semi",
    )
    for axis in ECEF_COLUMNS:
        cube_range_sql = f"sequence({_cube_index_sql(f'{axis} - reach')}, {_cube_index_sql(f'{axis} + reach')})"
        queries = queries.selectExpr("*", f"explode({cube_range_sql}) AS cube_{axis}")
    queries = queries.selectExpr("*", "xxhash64(level, cube_x, cube_y, cube_z) AS cell")

    is_different_location = F.expr(
        "site.latitude != other.latitude OR site.longitude != other.longitude"
    )
    nearest = (
        queries.alias("site")
        .join(disable_broadcast(indexed_points).alias("other"), "cell")
        .filter(is_different_location | F.col("is_shared"))
        .groupBy("site.latitude", "site.longitude")
        .agg(
            squared_chord_to_distance_m(F.min(squared_chord("site", "other"))).alias(
                "nearest_m"
            )
        )
    )
    return lookup(sites, nearest, COORDINATE_COLUMNS, "left")


def _cube_index_sql(coordinate: str) -> str:
    return f"floor(({coordinate} + {_HALF_EXTENT_M}D) / {_CUBE_SIDE_SQL})"


def find_nearest_free_sites(
    availability: DataFrame, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Match each full car park observation to the nearest other site with free lots at that time.

    Adds `free_carpark_no`, `free_lots` and `distance_m`, all null if none is within the radius.
    Ties are broken by the lowest car park code, then by the most free lots.

    Sites are partitioned by slot (timestamp and grid cell), and hot slots are salted into tiles.
    A bounding-box tree finds each full site's best match in a slot without enumerating all pairs.
    """
    grid = Grid.for_radius(radius_m)
    sites = filter_valid_rows("availability", availability).filter(
        "carpark_no IS NOT NULL"
    )
    sites = sites.select(
        "row_ord", "carpark_no", "observed_at", "lots_available", *COORDINATE_COLUMNS
    )
    full_sites = sites.filter(_IS_FULL_SQL)
    free_sites = sites.filter(f"NOT {_IS_FULL_SQL}")
    queries = grid.cover(with_cartesian(full_sites, SPHERE), radius_m)
    combined = queries.unionByName(grid.home(with_cartesian(free_sites, SPHERE)))
    slotted = combined.withColumn("slot", F.xxhash64("observed_at", "cell")).drop(
        "cell"
    )
    best_match_sql = (
        "min(struct(distance_m, carpark_no, -lots_available AS lacking)) AS best"
    )
    matches = (
        HotKeySalter(slotted, "slot")
        .tile(slotted, "row_ord", _IS_FULL_SQL)
        .repartition("slot")
        .sortWithinPartitions("slot", "observed_at")
        .mapInArrow(partial(best_offers, radius_m=radius_m), BEST_MATCH_SCHEMA)
        .groupBy("row_ord")
        .agg(F.expr(best_match_sql))
        .selectExpr(
            "row_ord",
            "best.carpark_no AS free_carpark_no",
            "-best.lacking AS free_lots",
            "best.distance_m",
        )
    )
    return full_sites.join(matches, "row_ord", "left")
