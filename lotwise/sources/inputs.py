"""Load the six feature input tables, optionally filtered to a period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotwise.operators.cleaning import FEATURE_INPUTS, filter_car_rows
from lotwise.operators.features import DEFAULT_RULES, ContextRules
from lotwise.periods import Period, PeriodSet
from lotwise.sources.schemas import EVENT_TIME_COLUMNS
from lotwise.sources.store import Store


def load_feature_inputs(
    store: Store,
    period: Period | PeriodSet | None = None,
    rules: ContextRules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Load car observations in `period`, context in the padded period, car tariffs and holidays.

    Rows are filtered by event time, so late arrivals are included. Fails if a table is missing.
    """
    store.require(FEATURE_INPUTS)
    periods_by_table = {}
    if period:
        periods_by_table = {
            name: period.padded(*rules.padding) for name in EVENT_TIME_COLUMNS
        }
        periods_by_table["availability"] = period
    return {
        name: filter_car_rows(name, store.read(name, periods_by_table.get(name)))
        for name in FEATURE_INPUTS
    }
