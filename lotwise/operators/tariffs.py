"""Tariff band operators: hourly rates, effective price lookups and change history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import COORDINATE_COLUMNS
from lotwise.functions.text import (
    parse_billing_minutes,
    parse_clock_seconds,
    hourly_rate,
)
from lotwise.functions.times import (
    SECONDS_PER_DAY,
    WEEKEND_START_SECOND,
    second_of_week,
)
from lotwise.operators.cleaning import is_car_tariff, filter_valid_rows
from lotwise.operators.joins import lookup, prepare_lookup_table
from lotwise.operators.ordering import (
    as_sightings,
    last_rows,
    merge_sightings,
    find_state_runs,
    estimate_sort_tasks,
)
from lotwise.sources.schemas import LOAD_ORDER

_BAND_TIME_COLUMNS = ("start_time", "end_time")
_PRICE_COLUMNS = ("weekday_rate", "weekday_min", "satday_rate", "satday_min")
BAND_KEY = ("carpark_no", "veh_cat", *_BAND_TIME_COLUMNS)
# Price differences up to this value are treated as rounding error.
PRICE_TOLERANCE = 1e-9

# The next three SQL fragments use `bands`, an array of structs with `start_second` and `end_second`.
# The day is split at every band boundary, so the same bands apply throughout each segment.
_BOUNDARIES_SQL = f"""sort_array(array_except(
    concat(array(0, {SECONDS_PER_DAY}), bands.start_second, bands.end_second), array(int(NULL))))"""
_SEGMENTS_SQL = """transform(sequence(1, array_size(cuts) - 1),
    i -> struct(cuts[i - 1] AS from_second, cuts[i] AS to_second))"""
_BAND_COVERS_SEGMENT_SQL = f"""pmod(part.from_second - band.start_second, {SECONDS_PER_DAY})
    < pmod(band.end_second - band.start_second, {SECONDS_PER_DAY})"""


def with_hourly_rates(tariffs: DataFrame) -> DataFrame:
    """Add each band's start and end in seconds of the day, billing minutes and hourly rates."""
    parsed_columns = {
        "start_second": parse_clock_seconds("start_time"),
        "end_second": parse_clock_seconds("end_time"),
        "weekday_minutes": parse_billing_minutes("weekday_min"),
        "satday_minutes": parse_billing_minutes("satday_min"),
    }
    rate_columns = {
        f"{day_type}_hourly": hourly_rate(f"{day_type}_rate", f"{day_type}_minutes")
        for day_type in ("weekday", "satday")
    }
    return tariffs.withColumns(parsed_columns).withColumns(rate_columns)


def price_lists(tariffs: DataFrame, keys: Sequence[str] = ("carpark_no",)) -> DataFrame:
    """Aggregate car tariff rows with coordinates into `total_lots` and a `schedule` per key.

    `total_lots` is the capacity on the first row in load order. The schedule splits the day into
    non-overlapping segments. Each takes its weekday and weekend price from the first band that
    covers it and has that price. Among bands with the same start and end, only the first can
    apply, so array sizes are bounded by the distinct times of day, not by a site's row count.
    """
    order_columns = ", ".join(LOAD_ORDER)

    def get_first_price(day_type: str) -> Column:
        not_null_filter = f"FILTER (WHERE {day_type}_hourly IS NOT NULL)"
        return F.expr(
            f"min(struct({order_columns}, {day_type}_hourly AS hourly)) {not_null_filter} AS {day_type}"
        )

    def build_price_sql(day_type: str) -> str:
        return f"array_min(filter(bands, band -> {_BAND_COVERS_SEGMENT_SQL}).{day_type}).hourly"

    schedule_sql = f"""transform({_SEGMENTS_SQL}, part -> struct(
        part.from_second AS from_second, part.to_second AS to_second,
        {build_price_sql("weekday")} AS weekday_price, {build_price_sql("satday")} AS weekend_price))"""
    return (
        with_hourly_rates(
            filter_valid_rows("tariffs", tariffs).filter("carpark_no IS NOT NULL")
        )
        .groupBy(*keys, "start_second", "end_second")
        .agg(
            F.expr(f"min(struct({order_columns}, park_capacity)) AS listing"),
            get_first_price("weekday"),
            get_first_price("satday"),
        )
        .groupBy(*keys)
        .agg(
            F.expr("min(listing).park_capacity AS total_lots"),
            F.expr(
                "collect_list(struct(start_second, end_second, weekday, satday)) AS bands"
            ),
        )
        .selectExpr("*", f"{_BOUNDARIES_SQL} AS cuts")
        .selectExpr(*keys, "total_lots", f"{schedule_sql} AS schedule")
    )


def with_parking_rate(observations: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add `parking_rate`, the site's hourly price at `observed_at`, or null if no band applies.

    Sundays use the Saturday price, and public holidays use the price for their day of the week.
    Observations are the streamed side of the join, so a skewed site needs no extra task memory.
    """
    return _join_schedules(
        observations, price_lists(tariffs).drop("total_lots"), "left"
    )


def with_capacity_and_rate(
    observations: DataFrame,
    prices: DataFrame,
    keys: Sequence[str] = ("carpark_no",),
    zone_tasks: int | None = None,
) -> DataFrame:
    """Add `total_lots` and `parking_rate` from `price_lists`, dropping sites of unknown capacity.

    `prices` must be unique on `keys`. Its other columns are also added.
    See `prepare_lookup_table` for `zone_tasks`.
    """
    prices_with_capacity = prices.filter("total_lots IS NOT NULL")
    return _join_schedules(
        observations, prices_with_capacity, keys=keys, zone_tasks=zone_tasks
    )


def get_effective_price_lists(observations: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return the price list versions in effect for each site and `day`.

    An as-of lookup finds the version in effect at the start of each observed day, which avoids
    joining every observation to its site's full price history.
    """
    polled_prices = price_lists(tariffs, ("carpark_no", "ingested_at"))
    num_tasks = estimate_sort_tasks(tariffs)
    versions = find_state_runs(
        polled_prices, ["carpark_no"], "ingested_at", "schedule", num_tasks
    ).selectExpr(
        "carpark_no",
        "date(first_at) AS day",
        "struct(first_at, next_at, schedule) AS version",
    )
    observed_days = observations.selectExpr(
        "carpark_no", "date(observed_at) AS day"
    ).distinct()
    window_spec = "PARTITION BY carpark_no ORDER BY day, version.first_at NULLS FIRST"
    return (
        versions.unionByName(observed_days, allowMissingColumns=True)
        .withColumn("version", F.expr(f"last(version, true) OVER ({window_spec})"))
        .filter("version IS NOT NULL")
        .select("carpark_no", "day", "version.*")
    )


def with_parking_rate_as_of(
    observations: DataFrame, effective_prices: DataFrame
) -> DataFrame:
    """Add `parking_rate` as of `observed_at`, using the output of `get_effective_price_lists`."""
    as_of_condition = (
        "observed_at >= first_at AND (next_at IS NULL OR observed_at < next_at)"
    )
    dated_df = observations.withColumn("day", F.expr("date(observed_at)"))
    priced_df = _join_schedules(
        dated_df, effective_prices, "left", as_of_condition, ("carpark_no", "day")
    )
    return priced_df.drop("day", "first_at", "next_at")


def _join_schedules(
    observations: DataFrame,
    schedules: DataFrame,
    how: str = "inner",
    extra_condition: str = "true",
    keys: Sequence[str] = ("carpark_no",),
    zone_tasks: int | None = None,
) -> DataFrame:
    """Join each observation to its schedule segment and add `parking_rate`.

    Segments don't overlap, so at most one matches and the join never duplicates an observation.
    """
    segments = schedules.selectExpr("* EXCEPT (schedule)", "inline_outer(schedule)")
    segments = prepare_lookup_table(segments, zone_tasks)
    in_segment = f"clock % {SECONDS_PER_DAY} >= from_second AND clock % {SECONDS_PER_DAY} < to_second"
    timed_df = observations.withColumn("clock", second_of_week("observed_at"))
    price = F.expr(f"if(clock >= {WEEKEND_START_SECOND}, weekend_price, weekday_price)")
    return (
        lookup(
            timed_df, segments, keys, how, F.expr(f"{in_segment} AND {extra_condition}")
        )
        .withColumn("parking_rate", price)
        .drop("clock", "from_second", "to_second", "weekday_price", "weekend_price")
    )


def deduplicate_bands(tariffs: DataFrame) -> DataFrame:
    """Deduplicate car tariff rows repeated across polls, keeping the first occurrence."""
    dedup_columns = (
        "carpark_no",
        *_BAND_TIME_COLUMNS,
        *_PRICE_COLUMNS,
        "park_capacity",
        *COORDINATE_COLUMNS,
    )
    occurrences = as_sightings(tariffs.filter(is_car_tariff()), dedup_columns, "copies")
    return merge_sightings(occurrences, dedup_columns, "copies")


def keyed_bands(tariffs: DataFrame) -> DataFrame:
    """Select the key, price, capacity and load order columns of rows with no null in `BAND_KEY`."""
    columns = (*BAND_KEY, *_PRICE_COLUMNS, "sun_ph_rate", "park_capacity", *LOAD_ORDER)
    return tariffs.select(*columns).dropna(subset=BAND_KEY)


def newest_bands(tariffs: DataFrame) -> DataFrame:
    """Return the latest row per band. Applied to its own output plus a poll, this is an upsert."""
    return last_rows(keyed_bands(tariffs), BAND_KEY)


def build_band_history(tariffs: DataFrame) -> DataFrame:
    """Build the SCD type 2 history of each car band, one row per run of polls with equal values."""
    key_columns = ("carpark_no", *_BAND_TIME_COLUMNS)
    tracked_columns = (*_PRICE_COLUMNS, "park_capacity")
    car_tariffs = tariffs.filter(is_car_tariff()).dropna(subset=key_columns)
    latest_per_poll = last_rows(
        car_tariffs.select(
            *key_columns, *LOAD_ORDER, F.struct(*tracked_columns).alias("terms")
        ),
        (*key_columns, "ingested_at"),
        ["row_ord"],
    )
    return find_state_runs(
        latest_per_poll,
        key_columns,
        "ingested_at",
        "terms",
        estimate_sort_tasks(tariffs),
    ).selectExpr(
        *key_columns, "first_at AS valid_from", "next_at AS valid_to", "terms.*"
    )


def detect_price_changes(tariffs: DataFrame) -> DataFrame:
    """Return the count of changed hourly prices and their old and new means, per site and time.

    A price has changed if it differs from the last non-null price for its band and day type.
    """
    prices = with_hourly_rates(build_band_history(tariffs)).selectExpr(
        "carpark_no",
        *_BAND_TIME_COLUMNS,
        "valid_from AS changed_at",
        "posexplode(array(weekday_hourly, satday_hourly)) AS (kind, price)",
    )
    window_spec = f"PARTITION BY carpark_no, {', '.join(_BAND_TIME_COLUMNS)}, kind ORDER BY changed_at"
    return (
        prices.filter("price IS NOT NULL")
        .withColumn("before", F.expr(f"lag(price) OVER ({window_spec})"))
        .filter(f"abs(price - before) > {PRICE_TOLERANCE}")
        .groupBy("carpark_no", "changed_at")
        .agg(
            F.expr("count(*) AS n_moves"),
            F.expr("avg(before) AS old_price"),
            F.expr("avg(price) AS new_price"),
        )
    )


def compute_price_coverage(tariffs: DataFrame) -> DataFrame:
    """Count the minutes per day with zero, one or multiple prices in each site's latest list."""
    car_tariffs = tariffs.filter(is_car_tariff()).filter("carpark_no IS NOT NULL")
    latest_polls = car_tariffs.groupBy("carpark_no").agg(
        F.expr("max(ingested_at) AS ingested_at")
    )
    interval_columns = ("weekend", "start_second", "end_second")
    bands = (
        _get_priced_bands(
            lookup(
                car_tariffs, latest_polls, ["carpark_no", "ingested_at"], "left_semi"
            )
        )
        .groupBy("carpark_no", *interval_columns)
        .agg(
            F.expr(
                "if(min(rate) < max(rate) OR min(minutes) < max(minutes), 2, 1) AS prices"
            )
        )
        .groupBy("carpark_no")
        .agg(
            F.expr(
                f"collect_list(struct({', '.join(interval_columns)}, prices)) AS bands"
            )
        )
    )
    price_counts_sql = f"""transform({_SEGMENTS_SQL}, part -> struct(
        int((part.to_second - part.from_second) / 60) AS minutes,
        aggregate(bands, 0, (n, band) ->
            n + if(band.weekend = weekend AND {_BAND_COVERS_SEGMENT_SQL}, band.prices, 0)) AS prices))"""

    def build_minutes_sql(comparison: str) -> str:
        total_sql = f"aggregate(parts, 0, (n, part) -> n + if(part.prices {comparison}, part.minutes, 0))"
        return f"coalesce({total_sql}, 0)"

    return (
        latest_polls.join(bands, "carpark_no", "left")
        .selectExpr(
            "*", f"{_BOUNDARIES_SQL} AS cuts", "explode(array(false, true)) AS weekend"
        )
        .selectExpr("*", f"{price_counts_sql} AS parts")
        .selectExpr(
            "carpark_no",
            "if(weekend, 'weekend', 'weekday') AS day_type",
            f"{SECONDS_PER_DAY // 60} - {build_minutes_sql('> 0')} AS unpriced_minutes",
            f"{build_minutes_sql('= 1')} AS single_minutes",
            f"{build_minutes_sql('> 1')} AS overlap_minutes",
        )
    )


def _get_priced_bands(tariffs: DataFrame) -> DataFrame:
    """Unpivot bands by day type, keeping rows with a price and a non-empty time range."""
    unpivot_sql = """inline(array(
            struct(false AS weekend, weekday_rate AS rate, weekday_minutes AS minutes,
                   weekday_hourly AS hourly, start_second, end_second),
            struct(true AS weekend, satday_rate AS rate, satday_minutes AS minutes,
                   satday_hourly AS hourly, start_second, end_second)))"""
    return (
        with_hourly_rates(tariffs.filter("carpark_no IS NOT NULL"))
        .selectExpr("carpark_no", *LOAD_ORDER, unpivot_sql)
        .filter("hourly IS NOT NULL AND start_second != end_second")
    )
