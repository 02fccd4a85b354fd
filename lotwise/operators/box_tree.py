"""Bounding-box tree search for each full site's nearest available site, within one partition."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from lotwise.functions.geodesy import ECEF_COLUMNS, MEAN_RADIUS_M, COORDINATE_COLUMNS

# Pickle this module by value so that executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BEST_MATCH_SCHEMA = (
    "row_ord BIGINT, distance_m DOUBLE, carpark_no STRING, lots_available BIGINT"
)

# Row indices into an array with one column per site. `_MERIT` is the tie-break rank (lowest wins).
_XYZ = slice(0, 3)
_DEGREES = slice(3, 5)
_CODE = 5
_MERIT = 6
_BRANCHING_FACTOR = 4
_MAX_PAIRS_PER_CHUNK = 2**15
_DISTANCE_TOLERANCE_M = 1e-7


def best_offers(
    batches: Iterable[pa.RecordBatch], radius_m: float
) -> Iterator[pa.RecordBatch]:
    """Yield `BEST_MATCH_SCHEMA` batches. The input must be sorted by `slot` and `observed_at`."""
    buffered = []
    for batch in batches:
        slots = batch["slot"].to_numpy()
        last_slot_start = int(np.searchsorted(slots, slots[-1]))
        if last_slot_start:
            yield _search_nearest(
                pa.concat_batches([*buffered, batch[:last_slot_start]]), radius_m
            )
            buffered = []
        buffered.append(batch[last_slot_start:])
    if buffered:
        yield _search_nearest(pa.concat_batches(buffered), radius_m)


def _search_nearest(rows: pa.RecordBatch, radius_m: float) -> pa.RecordBatch:
    slot, time, lots = (
        rows[name].to_numpy() for name in ("slot", "observed_at", "lots_available")
    )
    group_id = np.cumsum(
        np.append(False, (slot[1:] != slot[:-1]) | (time[1:] != time[:-1]))
    )
    site_id = pc.rank(rows["carpark_no"], tiebreaker="dense").to_numpy()
    rank_order = np.lexsort((-lots, site_id))
    columns = [
        *(rows[name].to_numpy() for name in (*ECEF_COLUMNS, *COORDINATE_COLUMNS)),
        site_id,
        np.argsort(rank_order),
    ]
    sites = np.array(columns, float)

    candidates, queries = rank_order[lots[rank_order] > 0], np.flatnonzero(lots <= 0)
    z_order = _compute_z_order(sites[_XYZ, candidates] / (2 * radius_m) % 1)
    candidates = candidates[
        np.lexsort((*sites[_DEGREES, candidates], z_order, group_id[candidates]))
    ]
    first, end = (
        np.searchsorted(group_id[candidates], group_id[queries], side)
        for side in ("left", "right")
    )
    best_distance, best_rank = _descend(
        sites[:, queries], sites[:, candidates], first, end, radius_m
    )

    has_match = np.isfinite(best_rank)
    matches = rows.take(rank_order[best_rank[has_match].astype(np.int64)])
    result = {
        "row_ord": rows["row_ord"].take(queries[has_match]),
        "distance_m": best_distance[has_match],
    }
    return pa.record_batch(
        result | {n: matches[n] for n in ("carpark_no", "lots_available")}
    )


def _descend(
    queries: np.ndarray,
    candidates: np.ndarray,
    first: np.ndarray,
    end: np.ndarray,
    radius_m: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance (m) and rank of each query's best match in `candidates[:, first:end]`.

    This is a branch-and-bound search in which each node is the bounding box of consecutive
    candidates. A node's first candidate is tested to tighten the query's distance bound, and the
    node is expanded only if its box could still contain a better match.
    """
    box_mins, box_maxes = [candidates], [candidates]
    while _BRANCHING_FACTOR ** (len(box_mins) - 1) < (end - first).max(initial=0):
        starts = np.arange(0, box_mins[-1].shape[1], _BRANCHING_FACTOR)
        box_mins.append(np.minimum.reduceat(box_mins[-1], starts, axis=1))
        box_maxes.append(np.maximum.reduceat(box_maxes[-1], starts, axis=1))

    best_distance = np.full(len(first), float(radius_m))
    best_rank = np.full(len(first), np.inf)
    top_level = len(box_mins) - 1
    active_queries = np.flatnonzero(first < end)
    stack = [
        (
            top_level,
            active_queries,
            first[active_queries] // _BRANCHING_FACTOR**top_level,
        )
    ]
    while stack:
        level, query, node = stack.pop()
        node_size = _BRANCHING_FACTOR**level
        query = np.repeat(query, _BRANCHING_FACTOR)
        node = (node[:, None] + np.arange(_BRANCHING_FACTOR)).ravel()
        in_range = (node * node_size < end[query]) & (
            (node + 1) * node_size > first[query]
        )
        query, node = query[in_range], node[in_range]
        box_min = box_mins[level].take(node, 1)
        box_max = box_maxes[level].take(node, 1)

        origin = queries.take(query, 1)
        candidate = candidates.take(np.maximum(node * node_size, first[query]), 1)
        distance = _haversine_m(origin[_DEGREES], candidate[_DEGREES])
        is_better = (candidate[_CODE] != origin[_CODE]) & (
            distance <= best_distance[query]
        )
        best_rank[query[is_better & (distance < best_distance[query])]] = np.inf
        np.minimum.at(best_distance, query[is_better], distance[is_better])
        bound = best_distance[query]
        is_better &= distance == bound
        np.minimum.at(best_rank, query[is_better], candidate[_MERIT, is_better])

        axis_gaps = np.maximum(
            np.maximum(box_min[_XYZ] - origin[_XYZ], origin[_XYZ] - box_max[_XYZ]), 0
        )
        can_improve = (
            np.sqrt((axis_gaps * axis_gaps).sum(axis=0))
            <= bound + _DISTANCE_TOLERANCE_M
        )
        can_improve &= (box_min[_CODE] != origin[_CODE]) | (
            box_max[_CODE] != origin[_CODE]
        )
        has_extent = (box_min[_DEGREES] != box_max[_DEGREES]).any(axis=0)
        wins_tie = (distance == bound) & (box_min[_MERIT] < best_rank[query])
        to_expand = np.flatnonzero(
            can_improve & (has_extent | (distance < bound) | wins_tie)
        )
        for start in range(0, len(to_expand) if level else 0, _MAX_PAIRS_PER_CHUNK):
            chunk = to_expand[start : start + _MAX_PAIRS_PER_CHUNK]
            stack.append((level - 1, query[chunk], node[chunk] * _BRANCHING_FACTOR))
    return best_distance, best_rank


def _compute_z_order(unit_coords: np.ndarray) -> np.ndarray:
    """Compute Z-order (Morton) codes of 3D points in [0, 1), so nearby points sort together."""
    quantised = (unit_coords * 2**21).astype(np.int64)
    z_order = np.zeros(unit_coords.shape[1], np.int64)
    for bit in range(21):
        x, y, z = (quantised >> bit) & 1
        z_order |= (4 * x + 2 * y + z) << (3 * bit)
    return z_order


def _haversine_m(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return haversine distances in metres. Subtracts in degrees so symmetric points tie exactly."""
    hav_lat, hav_lon = np.sin(np.radians(other - one) / 2) ** 2
    hav_angle = (
        hav_lat + np.cos(np.radians(one[0])) * np.cos(np.radians(other[0])) * hav_lon
    )
    return 2 * MEAN_RADIUS_M * np.arcsin(np.sqrt(np.clip(hav_angle, 0, 1)))
