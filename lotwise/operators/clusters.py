"""Single-linkage clustering of car parks within walking distance of each other."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import (
    ECEF_COLUMNS,
    COORDINATE_COLUMNS,
    SPHERE,
    distance_to_chord_m,
    is_within_radius,
    with_cartesian,
)
from lotwise.functions.grid import Grid, bounding_box, min_squared_distance_to_box
from lotwise.operators.joins import lookup, disable_broadcast
from lotwise.sources.scratch import materialise

WALKING_DISTANCE_M = 250.0

# A cube ID packs three 21-bit indices, enough to span the Earth at the minimum link distance.
_INDEX_BITS = 21
_MIN_LINK_DISTANCE_M = 11.0
# Tiles start at 2^8 cubes per side and grow until one covers the whole Earth.
_TILE_BITS = (8, 11, 14, 17, _INDEX_BITS)


def cluster_sites_by_distance(
    sites_df: DataFrame, link_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Return each site's `cluster_id` (the minimum `carpark_no`), cluster size and total capacity.

    Sites are bucketed into cubes small enough that all sites in a cube are linked, so the graph of
    cubes has bounded degree regardless of site density. Connected components are computed within
    progressively larger tiles, so the number of iterations doesn't depend on the graph diameter.
    """
    if link_m < _MIN_LINK_DISTANCE_M:
        raise ValueError(
            f"links must be at least {_MIN_LINK_DISTANCE_M} m, not {link_m}"
        )
    cube_grid = Grid(distance_to_chord_m(link_m) / math.sqrt(3))
    cube_id_sql = " + ".join(
        f"shiftleft({cube_grid.index(axis)} + {2 ** (_INDEX_BITS - 1)}, {_INDEX_BITS * i})"
        for i, axis in enumerate(ECEF_COLUMNS)
    )
    bucketed_df = materialise(
        with_cartesian(sites_df, SPHERE).selectExpr("*", f"{cube_id_sql} AS cube")
    )
    points_df = bucketed_df.select(
        *COORDINATE_COLUMNS, *ECEF_COLUMNS, "cube"
    ).distinct()
    roots_df = _find_component_roots(
        _find_linked_cubes(points_df, Grid(4 * cube_grid.side_m), link_m)
    )

    labelled_df = _map_to_roots(
        bucketed_df.withColumnRenamed("cube", "root"), "root", roots_df
    )
    clusters_df = labelled_df.groupBy("root").agg(
        F.expr("min(carpark_no) AS cluster_id"),
        F.expr("count(*) AS n_sites"),
        F.expr("sum(coalesce(park_capacity, 0)) AS cluster_capacity"),
    )
    return lookup(labelled_df, clusters_df, ["root"]).select(
        "carpark_no", "cluster_id", "n_sites", "cluster_capacity"
    )


def _find_linked_cubes(points_df: DataFrame, grid: Grid, link_m: float) -> DataFrame:
    """Return the edges (`a`, `b`) between cubes that have points within `link_m` of each other.

    A point is compared only with cubes whose points' bounding box is in range, and the semi join
    stops at the first match in each cube.
    """
    boxes_df = grid.home(points_df).groupBy("cell", "cube").agg(*bounding_box())
    candidates_df = (
        disable_broadcast(grid.cover(points_df, link_m))
        .alias("point")
        .join(
            boxes_df.alias("box"),
            F.expr("point.cell = box.cell AND point.cube < box.cube"),
        )
        .where(
            min_squared_distance_to_box("point", "box")
            <= distance_to_chord_m(link_m) ** 2
        )
        .selectExpr(*ECEF_COLUMNS, "point.cube AS a", "box.cube AS b")
    )
    is_link = F.expr("point.b = other.cube") & is_within_radius(
        "point", "other", link_m
    )
    edges_df = candidates_df.alias("point").join(
        points_df.alias("other"), is_link, "left_semi"
    )
    return edges_df.select("a", "b").distinct()


def _find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `cube` with an edge to `root`, the minimum ID in its connected component.

    Each tile is processed as one group. At the first level it holds the edges between the tile's
    cubes, whose number is bounded by the grid geometry. At later levels it holds only the edges
    that cross the boundaries of the smaller tiles.
    """
    edges_df = materialise(edges_df)
    roots_df = edges_df.selectExpr("a AS cube", "b AS root").limit(0)
    masks = [_tile_mask(bits) for bits in _TILE_BITS]
    level_col = F.coalesce(
        *(F.expr(f"if((a ^ b) & {m}L = 0, {i}, NULL)") for i, m in enumerate(masks))
    )
    edges_df = edges_df.withColumn("level", level_col)
    for level in sorted(edges_df.agg(F.collect_set("level")).first()[0]):
        level_edges_df = edges_df.where(F.col("level") == level)
        merged_df = materialise(
            _map_to_roots(_map_to_roots(level_edges_df, "a", roots_df), "b", roots_df)
            .selectExpr(f"a & {masks[level]}L AS tile", "a", "b")
            .groupBy("tile")
            .applyInPandas(_make_tile_solver(), "cube BIGINT, root BIGINT")
        )
        roots_df = _map_to_roots(roots_df, "root", merged_df).unionByName(merged_df)
    return roots_df


def _tile_mask(bits: int) -> int:
    """Return the bitmask that maps a cube ID to its tile, for tiles of 2^bits cubes per side."""
    return sum(
        (2**_INDEX_BITS - 2**bits) << (_INDEX_BITS * i)
        for i in range(len(ECEF_COLUMNS))
    )


def _map_to_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    mapping_df = roots_df.selectExpr(f"cube AS {column}", "root AS new_root")
    joined_df = lookup(df, mapping_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("new_root", column)).drop("new_root")


def _make_tile_solver():
    """Return a union-find UDF, nested so it pickles by value and workers need only NumPy and pandas."""

    def union_find(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        cubes, endpoints = np.unique(
            edges_pdf[["a", "b"]].to_numpy().ravel(), return_inverse=True
        )
        a, b = endpoints[::2], endpoints[1::2]
        parent = np.arange(len(cubes))
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        is_non_root = parent != np.arange(len(cubes))
        return pd.DataFrame(
            {"cube": cubes[is_non_root], "root": cubes[parent[is_non_root]]}
        )

    return union_find
