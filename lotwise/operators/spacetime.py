"""Spatiotemporal joins between observations and nearby events, on the WGS84 ellipsoid."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import (
    ECEF_COLUMNS,
    COORDINATE_COLUMNS,
    distance_to_chord_m,
    is_within_radius,
    add_ecef_coordinates,
)
from lotwise.functions.grid import (
    Grid,
    bounding_box,
    min_squared_distance_to_box,
    max_squared_distance_to_box,
)
from lotwise.functions.times import interval_sql, time_bucket_sql
from lotwise.operators.joins import (
    PAIRS_PER_ROW,
    ROWS_PER_TASK,
    HotKeySalter,
    repartition_by_zone,
    disable_broadcast,
    find_skewed_keys,
)
from lotwise.operators.ordering import ROWS_PER_SORT, estimate_tasks_for_rows
from lotwise.sources.scratch import materialise

# Range joins run as equi-joins on time buckets. Any width gives correct results; this one suits
# windows of a few hours.
TIME_BUCKET = timedelta(hours=6)
SPAN_COLUMNS = ("active_from", "active_until")
_OBSERVATION_BUCKET = time_bucket_sql("observed_at", TIME_BUCKET)

# A zone is one grid cell over a group of 2 ** 7 time buckets, about a month.
_BUCKET_GROUP_BITS = 7
SPOTS_PER_ZONE = ROWS_PER_SORT

PAIRS_PER_SLOT = PAIRS_PER_ROW * ROWS_PER_TASK
SPOTS_PER_TASK = 2_000
_TILES_PER_RADIUS = 32
_TILE_DURATION = timedelta(minutes=30)


def with_active_span(
    events: DataFrame,
    time: str,
    lookback: timedelta,
    point_in_time: bool = False,
    lookahead: timedelta = timedelta(0),
) -> DataFrame:
    """Add `active_from` and `active_until`, the range of observation times an event applies to.

    With `point_in_time`, an event applies no earlier than its `ingested_at`, when a live system
    would first know of it.
    """
    start = f"{time} - {interval_sql(lookahead)}"
    if point_in_time:
        start = f"greatest({start}, ingested_at)"
    spans = events.selectExpr(
        "*",
        f"{start} AS active_from",
        f"{time} + {interval_sql(lookback)} AS active_until",
    )
    # Spark recomputes both bounds to compare them, so only do so if the span can be empty.
    may_be_empty = point_in_time or lookback < -lookahead
    return spans.filter(
        "active_from <= active_until" if may_be_empty else f"{time} IS NOT NULL"
    )


class SlotIndex:
    """Spatiotemporal index of a set of observations, keyed by slot (grid cell and time bucket).

    Each observation belongs to one slot, and each event is replicated to every slot it overlaps,
    so joins produce no duplicate pairs. Rows are partitioned by `zone`, the slots of one cell over
    about a month, so observations are shuffled and sorted once however many event types they are
    joined to. If a zone is too large for a task or a slot is skewed, `has_long_zones` is false and
    each slot is its own zone. A hot location is then spread by time, and a hot period by location.

    A slot with too many observation-event pairs is split into small tiles, and oversized tiles are
    salted. A tile receives only the events in range of its observations' bounding box, and events
    that cover the whole box are collapsed into one. A dense cluster of observations is therefore
    compared individually only with the events that partially overlap it.

    Observations must have a unique `row_ord`. In join conditions, observations are aliased as
    `spot` and events as `event`.
    """

    def __init__(
        self, observations: DataFrame, radius_m: float, events: Iterable[DataFrame] = ()
    ):
        self._radius_m = radius_m
        self._grid = Grid.for_radius(radius_m)
        self._is_near = is_within_radius("spot", "event", radius_m)
        slotted_observations = self._with_slot(observations)
        loads = _compute_slot_loads(
            slotted_observations, [_explode_to_slots(self._reach(df)) for df in events]
        )
        n_rows, max_zone_size, max_slot_load = _summarise_loads(loads)
        skewed_slots = []
        if max_slot_load > PAIRS_PER_SLOT:
            skewed_slots = list(
                find_skewed_keys(loads.select("slot", "load"), PAIRS_PER_SLOT)
            )
        self._tiles = (
            _TileIndex(slotted_observations, skewed_slots, radius_m)
            if skewed_slots
            else None
        )
        self.has_long_zones = not skewed_slots and max_zone_size <= SPOTS_PER_ZONE
        self.tasks = estimate_tasks_for_rows(observations.sparkSession, n_rows)

    def place(self, observations: DataFrame) -> DataFrame:
        """Assign observations to slots and repartition them by zone.

        Observations without a timestamp or coordinates match no events.
        """
        slotted_observations = self._with_slot(observations)
        partitioned = self._dealt(
            self._tiles.place(slotted_observations)
            if self._tiles
            else slotted_observations
        )
        # Coordinates and hashes compress poorly, so recompute them after the shuffle.
        located = _with_cell(partitioned.drop(*ECEF_COLUMNS, "cell"), self._grid)
        return (
            located.withColumn("slot", _slot_key(_OBSERVATION_BUCKET))
            if self.has_long_zones
            else located
        )

    @staticmethod
    def leave(slotted_observations: DataFrame) -> DataFrame:
        """Drop the index columns added by `place`."""
        return slotted_observations.drop(*ECEF_COLUMNS, "cell", "slot", "zone")

    def any_near(
        self, slotted_observations: DataFrame, events: DataFrame, flag_column: str
    ) -> DataFrame:
        """Add `flag_column`, true if any event is nearby and active. Stops at the first match."""
        join_condition = (
            _slot_join_condition(F.col("spot.slot").outer(), F.col("spot.zone").outer())
            & self._is_near
        )
        matches = self.spread(
            self._reach(_deduplicate_spans(events)), by_position=True
        ).filter(join_condition)
        return slotted_observations.alias("spot").withColumn(
            flag_column, matches.exists()
        )

    def latest_near(
        self, slotted_observations: DataFrame, events: DataFrame
    ) -> DataFrame:
        """Add the latest `active_until` of the nearby active events and drop the index columns."""
        slotted_events = self.spread(
            self._reach(_deduplicate_spans(events)), by_position=True
        )
        latest = F.max("active_until").alias("active_until")
        return self.aggregate(
            slotted_observations, slotted_events, self._is_near, latest
        )

    def aggregate(
        self,
        slotted_observations: DataFrame,
        events: DataFrame,
        join_condition: Column,
        value: Column,
        spent: Sequence[str] = (),
    ) -> DataFrame:
        """Add `value`, an aggregate over the active events that satisfy `join_condition`.

        `events` must come from `spread`. Matched pairs are aggregated within the join task and
        never shuffled. The index columns are dropped, along with the helper columns in `spent`.
        """
        output_dtypes = self.leave(slotted_observations).drop(*spent).dtypes
        # Strings can't be stored in a hash aggregate's buffer, so group by them. All other columns
        # are cheaper in the buffer.
        group_keys = [
            name
            for name, dtype in output_dtypes
            if name == "row_ord" or dtype == "string"
        ]
        # Values are constant within a group, and `max` needs one buffer field to `first`'s two.
        passthrough_aggs = [
            F.expr(f"max({name}) AS {name}")
            for name, _ in output_dtypes
            if name not in group_keys
        ]
        return (
            slotted_observations.alias("spot")
            .join(
                events,
                _slot_join_condition(F.col("spot.slot"), F.col("spot.zone"))
                & join_condition,
                "left",
            )
            .groupBy("spot.slot", "spot.zone", *group_keys)
            .agg(*passthrough_aggs, value)
            .drop("slot", "zone")
        )

    def spread(self, events: DataFrame, by_position: bool = False) -> DataFrame:
        """Replicate events to the slots they overlap and repartition them by zone.

        `events` must have one row for each `cell` in which an event may match. Set `by_position`
        if events match only near their own x, y and z, and only the latest match is needed.
        """
        slotted_events = _explode_to_slots(events)
        if self._tiles:
            slotted_events = self._tiles.spread(slotted_events, by_position)
        return disable_broadcast(self._dealt(slotted_events)).alias("event")

    def _dealt(self, slotted_df: DataFrame) -> DataFrame:
        if not self.has_long_zones:
            slotted_df = slotted_df.withColumn("zone", F.hash("slot"))
        return repartition_by_zone(slotted_df, self.tasks)

    def _reach(self, events: DataFrame) -> DataFrame:
        return self._grid.cover(
            add_ecef_coordinates(events).drop(*COORDINATE_COLUMNS), self._radius_m
        )

    def _with_slot(self, observations: DataFrame) -> DataFrame:
        return _with_cell(observations, self._grid).withColumns(
            _slot_and_zone_keys(_OBSERVATION_BUCKET)
        )


def get_positions_by_zone(
    observations: DataFrame, position_columns: Sequence[str], radius_m: float
) -> DataFrame:
    """Return the distinct values of `position_columns` in each month-long zone of `SlotIndex`.

    `position_columns` must include the coordinates.
    """
    positions = observations.selectExpr(
        *position_columns, f"{_bucket_group_sql(_OBSERVATION_BUCKET)} AS era"
    ).distinct()
    return _with_cell(positions, Grid.for_radius(radius_m)).select(
        *position_columns, _zone_key("era").alias("zone")
    )


class _TileIndex:
    """The occupied tiles of the crowded slots, with the box and the times of their observations."""

    def __init__(
        self, observations: DataFrame, crowded: Sequence[int], radius_m: float
    ):
        self._reach2 = distance_to_chord_m(radius_m) ** 2
        self._is_crowded = F.expr(
            f"slot IN ({', '.join(f'{slot}L' for slot in crowded)})"
        )
        tile_indices = ", ".join(
            map(Grid(radius_m / _TILES_PER_RADIUS).index, ECEF_COLUMNS)
        )
        self._tile = F.expr(
            f"xxhash64(slot, {tile_indices}, {time_bucket_sql('observed_at', _TILE_DURATION)})"
        )
        time_bounds = F.expr("min(observed_at) AS first_at"), F.expr(
            "max(observed_at) AS last_at"
        )
        grouped_by_tile = observations.filter(self._is_crowded).groupBy(
            "slot", self._tile.alias("tile")
        )
        self._boxes = materialise(
            grouped_by_tile.agg(*bounding_box(), *time_bounds, F.expr("count(*) AS n"))
        )
        tile_sizes = self._boxes.selectExpr("tile AS slot", "n")
        self._hot = HotKeySalter(tile_sizes, "slot", SPOTS_PER_TASK, load="sum(n)")

    def place(self, observations: DataFrame) -> DataFrame:
        slot = F.when(self._is_crowded, self._tile).otherwise(F.col("slot"))
        return self._hot.scatter(observations.withColumn("slot", slot), "row_ord")

    def spread(self, events: DataFrame, by_position: bool) -> DataFrame:
        boxes = self._boxes.drop("n").alias("box")
        candidates = events.filter(self._is_crowded).alias("event").join(boxes, "slot")
        columns = (
            [*ECEF_COLUMNS, *SPAN_COLUMNS, "slot"] if by_position else events.columns
        )
        tiled_events = (
            self._deciding(candidates) if by_position else candidates
        ).withColumn("slot", F.col("tile"))
        untiled_events = events.filter(~self._is_crowded).select(columns)
        return self._hot.replicate(
            untiled_events.unionByName(tiled_events.select(columns))
        )

    def _deciding(self, candidates: DataFrame) -> DataFrame:
        """Prune each tile's candidate events to those that can affect the result.

        Events that cover the whole bounding box are collapsed into one representative at its
        corner. Partially overlapping events are dropped unless they stay active longer than it.
        """
        intersects = (
            min_squared_distance_to_box("event", "box") <= self._reach2
        ) & F.expr("active_from <= last_at AND active_until >= first_at")
        covers = (max_squared_distance_to_box("event", "box") <= self._reach2) & F.expr(
            "active_from <= first_at AND active_until >= last_at"
        )
        replacements = {axis: f"min_{axis}" for axis in ECEF_COLUMNS} | {
            "active_from": "first_at"
        }
        group_keys = (
            F.expr(f"if(covers, {box_col}, {event_col}) AS {event_col}")
            for event_col, box_col in replacements.items()
        )
        covered_until = F.expr(
            "max(if(covers, active_until, NULL)) OVER (PARTITION BY tile)"
        )
        return (
            candidates.filter(intersects)
            .withColumn("covers", covers)
            .groupBy("tile", "covers", *group_keys)
            .agg(F.max("active_until").alias("active_until"))
            .withColumn("covered_until", covered_until)
            .filter("covers OR covered_until IS NULL OR active_until > covered_until")
        )


def _with_cell(points: DataFrame, grid: Grid) -> DataFrame:
    return grid.home(add_ecef_coordinates(points, keep_all=True))


def _slot_key(bucket: str) -> Column:
    """Build the slot key by XORing the cell with the time bucket.

    `cell` is already a hash, and with XOR its slot keys differ in few bytes and compress well.
    """
    return F.expr(f"cell ^ coalesce({bucket}, 0)")


def _bucket_group_sql(bucket: str) -> str:
    return f"shiftright({bucket}, {_BUCKET_GROUP_BITS})"


def _zone_key(bucket_group: str) -> Column:
    return F.expr(f"hash(cell, {bucket_group})")


def _slot_and_zone_keys(bucket: str) -> dict[str, Column]:
    return {"slot": _slot_key(bucket), "zone": _zone_key(_bucket_group_sql(bucket))}


def _compute_slot_loads(
    observations: DataFrame, events: Sequence[DataFrame]
) -> DataFrame:
    key_dfs = [observations.selectExpr("slot", "zone")]
    key_dfs += [df.selectExpr("slot", "NULL AS zone") for df in events]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("slot")
        .agg(
            F.expr("max(zone) AS zone"),
            F.expr("count(zone) AS n_spots"),
            F.expr("count(*) AS n"),
        )
        .selectExpr("*", f"double(n_spots) * (n - n_spots + {PAIRS_PER_ROW}) AS load")
    )


def _summarise_loads(loads: DataFrame) -> list[float]:
    """Return the total row count, maximum observations per zone and maximum load per slot."""
    zone_stats = loads.groupBy("zone").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n_spots) AS n_spots"),
        F.expr("max(load) AS load"),
    )
    return [
        value or 0
        for value in zone_stats.selectExpr(
            "sum(n)", "max(n_spots)", "max(load)"
        ).first()
    ]


def _deduplicate_spans(events: DataFrame) -> DataFrame:
    return events.groupBy(*COORDINATE_COLUMNS, "active_until").agg(
        F.expr("min(active_from) AS active_from")
    )


def _explode_to_slots(events: DataFrame) -> DataFrame:
    first_bucket, last_bucket = (
        time_bucket_sql(column, TIME_BUCKET) for column in SPAN_COLUMNS
    )
    bucketed_events = events.selectExpr(
        "*", f"explode(sequence({first_bucket}, {last_bucket})) AS bucket"
    )
    return bucketed_events.withColumns(_slot_and_zone_keys("bucket")).drop("bucket")


def _slot_join_condition(observation_slot: Column, observation_zone: Column) -> Column:
    is_active = F.expr(
        "spot.observed_at >= active_from AND spot.observed_at <= active_until"
    )
    return (
        (observation_slot == F.col("event.slot"))
        & (observation_zone == F.col("event.zone"))
        & is_active
    )
