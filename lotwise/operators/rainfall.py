"""Compute the mean rainfall at the gauges near each observation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import (
    COORDINATE_COLUMNS,
    distance_to_chord_m,
    is_within_radius,
    add_ecef_coordinates,
)
from lotwise.functions.grid import Grid, bounding_box, min_squared_distance_to_box
from lotwise.functions.times import week_start
from lotwise.operators.joins import (
    PAIRS_PER_ROW,
    HotKeySalter,
    lookup,
    disable_broadcast,
)
from lotwise.operators.spacetime import SPAN_COLUMNS, SlotIndex
from lotwise.parallel import run_concurrently
from lotwise.sources.scratch import materialise

_GAUGES_PER_GROUP = 16
# Cap a position's load, in rows, so that each salted replica of the gauges serves many positions.
_MAX_WEIGHT = 100


class GaugeIndex:
    """Bitmask index of the gauges near each observed position, used to average their readings.

    `readings` must have an active span and a `gauge` column. A gauge is near if any of its
    positions is within the radius, in which case each of its readings counts once. Proximity is
    therefore computed up front, on distinct positions only. The gauges in range of a cell are
    split into groups of 16 (`bench` is the group number, `seat` the index within it), and each
    observed position gets a bitmask of its nearby gauges. A group's readings are then packed into
    one row, so an observation joins to a few rows instead of one per nearby reading. Gauges with
    identical sets of positions share an index.

    Columns in `scope` are additional join keys between observations and readings.
    """

    def __init__(
        self,
        observations: DataFrame,
        readings: DataFrame,
        radius_m: float,
        scope: Sequence[str] = (),
    ):
        self._readings = readings
        self._gauge = [*scope, "gauge"]
        self._place = [*scope, *COORDINATE_COLUMNS]
        grid = Grid.for_radius(radius_m)
        gauge_positions = add_ecef_coordinates(
            readings.selectExpr(*self._gauge, *COORDINATE_COLUMNS).distinct()
        )
        dfs = (
            grid.home(
                add_ecef_coordinates(observations.selectExpr(*self._place).distinct())
            ),
            _assign_gauge_indices(
                grid.cover(gauge_positions.drop(*COORDINATE_COLUMNS), radius_m), scope
            ),
        )
        spark = observations.sparkSession
        positions, indexed_gauges = run_concurrently(
            spark, (partial(materialise, df) for df in dfs)
        )
        self._masks = materialise(_masks(positions, indexed_gauges, radius_m, scope))
        self._wanted = _filter_gauges_in_range(indexed_gauges, positions, radius_m)

    def with_mask(self, observations: DataFrame) -> DataFrame:
        """Add `mask`, an array with one bitmask of nearby gauges per gauge group in the cell.

        It holds one integer per 16 gauges, however many rows the position or the gauges have.
        """
        return lookup(observations, self._masks, self._place, "left")

    def with_mean(self, slots: SlotIndex, slotted_observations: DataFrame) -> DataFrame:
        """Replace `mask` with `rainfall`, the unweighted mean of active readings (0 if none)."""
        gauge_indices = self._wanted.selectExpr(
            *self._gauge, "cell", "bench", "seat"
        ).distinct()
        totals = (
            self._readings.filter("rainfall_amount IS NOT NULL")
            .groupBy(*self._gauge, *SPAN_COLUMNS)
            .agg(F.expr("sum(rainfall_amount) AS amount"), F.expr("count(*) AS n"))
            .withColumn("read_in", week_start("active_from"))
        )

        def build_pivot_sql(column: str) -> str:
            sums = (
                f"sum({column}) FILTER (WHERE seat = {index})"
                for index in range(_GAUGES_PER_GROUP)
            )
            return f"array({', '.join(f'coalesce({sum_sql}, 0)' for sum_sql in sums)}) AS {column}"

        def build_masked_sum_sql(column: str) -> str:
            terms = (
                f"getbit(mask[bench], {index}) * {column}[{index}]"
                for index in range(_GAUGES_PER_GROUP)
            )
            return f"sum({' + '.join(terms)})"

        # Co-locate each gauge's readings for a week so that they compress well in the shuffle.
        group_totals = (
            lookup(disable_broadcast(totals), gauge_indices, self._gauge)
            .repartition("cell", "read_in")
            .groupBy("cell", "read_in", "bench", *SPAN_COLUMNS)
            .agg(F.expr(build_pivot_sql("amount")), F.expr(build_pivot_sql("n")))
        )
        # Compare cells with XOR: an equality would make `cell` another join key and add a shuffle.
        join_condition = F.expr("get(mask, bench) != 0 AND spot.cell ^ event.cell = 0")
        mean_sql = (
            f"try_divide({build_masked_sum_sql('amount')}, {build_masked_sum_sql('n')})"
        )
        rainfall = F.expr(f"coalesce({mean_sql}, 0) AS rainfall")
        return slots.aggregate(
            slotted_observations,
            slots.spread(group_totals),
            join_condition,
            rainfall,
            spent=["mask"],
        )


def _masks(
    positions: DataFrame,
    indexed_gauges: DataFrame,
    radius_m: float,
    scope: Sequence[str],
) -> DataFrame:
    """Build the bitmasks of nearby gauges for each position.

    Matched pairs are reduced to bits within the join task. Cells with many pairs are salted.
    """
    positions, indexed_gauges = (
        df.withColumn("part", F.col("cell")) for df in (positions, indexed_gauges)
    )
    tagged_keys = positions.selectExpr("part", "true AS is_place").union(
        indexed_gauges.selectExpr("part", "false")
    )
    weight = f"least(1 + count_if(NOT is_place) / {PAIRS_PER_ROW}, {_MAX_WEIGHT})"
    salter = HotKeySalter(tagged_keys, "part", load=f"count_if(is_place) * {weight}")
    join_keys = [*scope, "cell", "part"]
    mask_sql = "transform(sequence(0, array_max(map_keys(bits))), bench -> bits[bench])"
    return (
        salter.scatter(positions, ", ".join(COORDINATE_COLUMNS))
        .alias("place")
        .join(
            disable_broadcast(salter.replicate(indexed_gauges)).alias("seated"),
            join_keys,
        )
        .filter(is_within_radius("place", "seated", radius_m))
        .groupBy(*join_keys, *COORDINATE_COLUMNS, "bench")
        .agg(F.expr("bit_or(shiftleft(1, seat)) AS bits"))
        .groupBy(*join_keys, *COORDINATE_COLUMNS)
        .agg(F.expr("map_from_entries(collect_list(struct(bench, bits))) AS bits"))
        .selectExpr(*scope, *COORDINATE_COLUMNS, f"{mask_sql} AS mask")
    )


def _filter_gauges_in_range(
    indexed_gauges: DataFrame, positions: DataFrame, radius_m: float
) -> DataFrame:
    """Keep the gauges within `radius_m` of the bounding box of their cell's observed positions.

    Readings from the other gauges don't need to be shuffled.
    """
    boxes = positions.groupBy("cell").agg(*bounding_box()).alias("box")
    is_in_range = (
        min_squared_distance_to_box("seated", "box")
        <= distance_to_chord_m(radius_m) ** 2
    )
    return indexed_gauges.alias("seated").join(boxes, "cell").filter(is_in_range)


def _assign_gauge_indices(gauges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add a group number (`bench`) and an index within it (`seat`) to each gauge row, per `cell`.

    Distinct sets of positions are numbered from south to north, so that the gauges near an
    observation fall into few groups.
    """
    gauge_window = f"OVER (PARTITION BY {', '.join(['cell', *scope, 'gauge'])})"
    position_set = f"(min(z) {gauge_window}, bit_xor(xxhash64(x, y, z)) {gauge_window})"
    cell_window = (
        f"OVER (PARTITION BY cell ORDER BY {', '.join([*scope, 'position_set'])})"
    )
    return (
        gauges.repartition("cell")
        .selectExpr("*", f"{position_set} AS position_set")
        .selectExpr("*", f"dense_rank() {cell_window} - 1 AS number")
        .selectExpr(
            "*",
            f"int(number / {_GAUGES_PER_GROUP}) AS bench",
            f"number % {_GAUGES_PER_GROUP} AS seat",
        )
    )
