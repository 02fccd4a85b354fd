"""Derive the nine model features and the label from observations and context data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import COORDINATE_COLUMNS
from lotwise.functions.times import is_weekend
from lotwise.operators.cleaning import Tables, clean_inputs, filter_valid_rows
from lotwise.operators.joins import lookup
from lotwise.operators.proximity import NEARBY_RADIUS_M
from lotwise.operators.rainfall import GaugeIndex
from lotwise.operators.sites import get_car_capacities, get_gauge_readings
from lotwise.operators.spacetime import (
    SlotIndex,
    with_active_span,
    get_positions_by_zone,
)
from lotwise.operators.tariffs import (
    get_effective_price_lists,
    price_lists,
    with_capacity_and_rate,
    with_parking_rate_as_of,
)
from lotwise.parallel import run_concurrently
from lotwise.sources.schemas import EVENT_TIME_COLUMNS
from lotwise.sources.scratch import materialise

log = logging.getLogger(__name__)

ID_COLUMNS = ("row_ord", "carpark_no", "observed_at")
# The observation columns needed to compute the features.
OBSERVATION_COLUMNS = (*ID_COLUMNS, *COORDINATE_COLUMNS, "lot_type", "lots_available")
FEATURES = (
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "is_holiday",
    "rainfall",
    "is_traffic",
    "has_nearby_event",
    "total_lots",
    "parking_rate",
)
LABEL = "utilisation_rate"

# Features derived from rainfall and events near an observation.
CONTEXT_FEATURES = ("rainfall", "is_traffic", "has_nearby_event")


@dataclass(frozen=True)
class ContextRules:
    """Distance and time limits for matching context to an observation. All bounds are inclusive.

    With `live`, a row matches only after it has been polled, and a rain reading uses the location
    at which it was taken.
    """

    radius_m: float = NEARBY_RADIUS_M
    incident_lookback: timedelta = timedelta(hours=3)
    attraction_lookback: timedelta = timedelta(hours=8)
    rain_lookback: timedelta = timedelta(hours=1)
    rain_lookahead: timedelta = timedelta(hours=1)
    live: bool = False

    @property
    def padding(self) -> tuple[timedelta, timedelta]:
        """The lookback and lookahead of context data needed around a period."""
        lookback = max(
            self.incident_lookback, self.attraction_lookback, self.rain_lookback
        )
        return lookback, self.rain_lookahead


DEFAULT_RULES = ContextRules()
LIVE_RULES = ContextRules(rain_lookahead=timedelta(0), live=True)


def utilisation() -> Column:
    """Return the share of `total_lots` in use, clipped to [0, 1]; null without positive capacity."""
    return F.expr("""CASE WHEN total_lots > 0 AND lots_available IS NOT NULL
           THEN least(1D, greatest(0D, 1 - lots_available / total_lots)) END""")


def get_observations_with_capacity(
    availability: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Return valid car observations of sites with a known capacity, added as `total_lots`."""
    capacities = get_car_capacities(tariffs).select("carpark_no", "total_lots").dropna()
    return lookup(
        filter_valid_rows("availability", availability), capacities, ["carpark_no"]
    )


def get_labelled_observations(availability: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return valid car observations of sites with a positive capacity, with the label added."""
    observations = get_observations_with_capacity(availability, tariffs)
    return observations.filter("total_lots > 0").withColumn(LABEL, utilisation())


def get_priced_observations(availability: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return valid car observations of sites with a known capacity, with raw `parking_rate`."""
    return with_capacity_and_rate(
        filter_valid_rows("availability", availability), price_lists(tariffs)
    )


def with_calendar_features(observations: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the hour, the day of the week (Monday is 0) and the weekend and holiday flags."""
    # The calendar bounds the number of distinct dates, so they are safe to broadcast.
    holiday_dates = F.broadcast(holidays.select("holiday_date").distinct())
    columns = {
        "hour_of_day": F.hour("observed_at"),
        "day_of_week": F.weekday("observed_at"),
        "is_weekend": is_weekend("observed_at"),
        "is_holiday": F.expr("holiday_date IS NOT NULL"),
    }
    joined = observations.join(
        holiday_dates, F.expr("date(observed_at) = holiday_date"), "left"
    )
    return joined.withColumns(columns).drop("holiday_date")


def with_context(
    observations: DataFrame,
    tables: Tables,
    features: Sequence[str] = CONTEXT_FEATURES,
    rules: ContextRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add context features to every observation, defaulting to false or 0 if nothing is nearby.

    Columns named in `scope` are extra join keys between observations and rainfall rows.
    """
    builder = _ContextFeatureBuilder(
        observations, observations, tables, features, rules, scope
    )
    slotted = builder.slots.place(builder.with_mask(observations))
    return builder.with_rainfall(builder.with_flags(slotted))


class _ContextFeatureBuilder:
    """Builds context features for observations. `locations` must cover all their positions."""

    def __init__(
        self,
        observations: DataFrame,
        locations: DataFrame,
        tables: Tables,
        features: Sequence[str],
        rules: ContextRules,
        scope: Sequence[str],
    ):
        self._flags = {
            flag: with_active_span(
                tables[name], EVENT_TIME_COLUMNS[name], lookback, rules.live
            )
            for flag, name, lookback in (
                ("is_traffic", "incidents", rules.incident_lookback),
                ("has_nearby_event", "attractions", rules.attraction_lookback),
            )
            if flag in features
        }

        def build_gauge_index() -> GaugeIndex | None:
            if "rainfall" not in features:
                return None
            readings = _prepare_rain_readings(tables["rainfall"], rules)
            return GaugeIndex(locations, readings, rules.radius_m, scope)

        build_slot_index = partial(
            SlotIndex, observations, rules.radius_m, self._flags.values()
        )
        spark = observations.sparkSession
        self.slots, self._gauges = run_concurrently(
            spark, [build_slot_index, build_gauge_index]
        )

    def with_mask(self, rows: DataFrame) -> DataFrame:
        """Add the gauge mask that `with_rainfall` needs, to observations or their locations."""
        return self._gauges.with_mask(rows) if self._gauges else rows

    def with_flags(self, slotted: DataFrame) -> DataFrame:
        for flag, events in self._flags.items():
            slotted = self.slots.any_near(slotted, events, flag)
        return slotted

    def with_rainfall(self, slotted: DataFrame) -> DataFrame:
        """Add `rainfall` if it was requested, and remove the slot assignment."""
        slots, gauges = self.slots, self._gauges
        return gauges.with_mean(slots, slotted) if gauges else slots.leave(slotted)


def _prepare_rain_readings(rainfall: DataFrame, rules: ContextRules) -> DataFrame:
    """Add a gauge identifier and an active time span to each rain reading.

    Live mode identifies a gauge by its coordinates, as a station's future location is unknown.
    """
    if rules.live:
        readings = rainfall.selectExpr("*", "struct(latitude, longitude) AS gauge")
    else:
        readings = get_gauge_readings(rainfall).selectExpr("*", "station_id AS gauge")
    return with_active_span(
        readings, "read_at", rules.rain_lookback, rules.live, rules.rain_lookahead
    )


def enrich(
    tables: Tables,
    context: Sequence[str] = CONTEXT_FEATURES,
    rules: ContextRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add features and the label to every valid car observation of a site with a known capacity.

    Nothing is imputed yet: `parking_rate` is null where no tariff band applies, and the label is
    null where the capacity isn't positive. `context` names the context features to compute.

    Prices and nearby gauges are resolved once per site location (a site at one position) and sent
    to the zones in which it was observed. The observations are therefore shuffled once, or twice
    if there are hot spots.
    """
    inputs = clean_inputs(tables)
    observations = _select_observations(inputs, scope)
    location_keys = ("carpark_no", *COORDINATE_COLUMNS, *scope)
    site_locations = materialise(
        get_positions_by_zone(observations, location_keys, rules.radius_m)
    )
    steps = [
        partial(materialise, price_lists(tables["tariffs"])),
        partial(
            _ContextFeatureBuilder,
            observations,
            site_locations,
            inputs,
            context,
            rules,
            scope,
        ),
    ]
    prices, builder = run_concurrently(observations.sparkSession, steps)
    slots = builder.slots

    def with_prices_and_mask(locations: DataFrame) -> DataFrame:
        return builder.with_mask(lookup(locations, prices, ["carpark_no"]))

    if slots.has_long_zones:
        # Sort for the flags while the rows are still narrow, then join prices cell by cell.
        flagged = builder.with_flags(slots.place(observations))
        priced = with_capacity_and_rate(
            flagged,
            with_prices_and_mask(site_locations),
            (*location_keys, "zone"),
            slots.tasks,
        )
    else:
        location_prices = with_prices_and_mask(
            site_locations.select(*location_keys).distinct()
        )
        slotted = slots.place(
            with_capacity_and_rate(observations, location_prices, location_keys)
        )
        priced = builder.with_flags(slotted)
    return _with_calendar_and_label(builder.with_rainfall(priced), tables["holidays"])


def _select_observations(inputs: Tables, scope: Sequence[str] = ()) -> DataFrame:
    return inputs["availability"].select(
        *ID_COLUMNS, *COORDINATE_COLUMNS, "lots_available", *scope
    )


def _with_calendar_and_label(priced: DataFrame, holidays: DataFrame) -> DataFrame:
    return with_calendar_features(priced, holidays).withColumn(LABEL, utilisation())


def mean_rate(priced: DataFrame) -> float | None:
    """Return the mean non-null `parking_rate` and log how many rows will be imputed with it."""
    # Clamp the mean to [min, max] so that rounding can't make a constant price vary.
    mean_sql = (
        "least(greatest(avg(parking_rate), min(parking_rate)), max(parking_rate))"
    )
    n_rows, n_priced, rate = priced.selectExpr(
        "count(*)", "count(parking_rate)", mean_sql
    ).first()
    log.info(
        "%d of %d observations have no price and get %s",
        n_rows - n_priced,
        n_rows,
        rate,
    )
    return rate


def impute_rates(priced: DataFrame, rate: float | None) -> DataFrame:
    """Fill null values of `parking_rate` with `rate`, and flag those rows as `imputed`."""
    filled_rate = F.coalesce("parking_rate", F.lit(rate).cast("double"))
    return priced.withColumns(
        {"imputed": F.isnull("parking_rate"), "parking_rate": filled_rate}
    )


def prepare_model_rows(enriched: DataFrame, rate: float | None) -> DataFrame:
    """Impute missing prices with `rate` and keep the rows that have every feature and the label."""
    return impute_rates(enriched, rate).filter(
        "total_lots > 0 AND parking_rate IS NOT NULL"
    )


def feature_matrix(tables: Tables, rules: ContextRules = DEFAULT_RULES) -> DataFrame:
    """Build the training rows, imputing missing prices with the mean price.

    Computing the mean takes one pass that joins only the tariffs. It includes the observations of
    sites without a positive capacity, which have no label and are dropped afterwards.
    """
    inputs = clean_inputs(tables)
    observations = _select_observations(inputs)

    def compute_prices_and_mean() -> tuple[DataFrame, float | None]:
        prices = materialise(price_lists(tables["tariffs"]))
        return prices, mean_rate(with_capacity_and_rate(observations, prices))

    steps = [
        compute_prices_and_mean,
        partial(with_context, observations, inputs, CONTEXT_FEATURES, rules),
    ]
    (prices, rate), enriched = run_concurrently(tables["tariffs"].sparkSession, steps)
    priced = with_capacity_and_rate(enriched, prices)
    return prepare_model_rows(
        _with_calendar_and_label(priced, tables["holidays"]), rate
    )


def point_in_time_features(
    tables: Tables, rules: ContextRules = LIVE_RULES
) -> DataFrame:
    """Compute context and price for each valid observation using only data polled by its time.

    These are the features that a live forecast would have had, with no leakage from the next
    hour's rainfall, late-arriving rows, or a mean over other observations.
    """
    observations = filter_valid_rows("availability", tables["availability"]).select(
        *ID_COLUMNS, *COORDINATE_COLUMNS
    )
    enriched = with_context(observations, tables, CONTEXT_FEATURES, rules)
    return with_parking_rate_as_of(
        enriched, get_effective_price_lists(observations, tables["tariffs"])
    )
