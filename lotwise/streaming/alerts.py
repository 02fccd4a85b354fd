"""Alerts for car parks that are full while a recent traffic incident is nearby.

Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state. The
store already holds both tables, partitioned by day, so each side of a micro-batch is instead
joined against only the relevant date partitions of the other table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.functions.geodesy import COORDINATE_COLUMNS
from lotwise.functions.times import interval_sql
from lotwise.operators.cleaning import is_car_observation
from lotwise.operators.features import DEFAULT_RULES, ID_COLUMNS, ContextRules
from lotwise.operators.spacetime import SlotIndex, with_active_span
from lotwise.periods import PeriodSet, get_distinct_days
from lotwise.sources.keyed import GROWING, KeyedTable
from lotwise.sources.store import Store
from lotwise.streaming.runner import AVAILABLE_NOW_TRIGGER, Pace, start

ALERTS_TABLE = "incident_alerts"


def build_incident_alerts(
    observations: DataFrame, incidents: DataFrame, rules: ContextRules = DEFAULT_RULES
) -> DataFrame:
    """Return full car park observations near a recent incident, with the latest incident time."""
    full_observations = _filter_full_observations(observations).select(
        *ID_COLUMNS, *COORDINATE_COLUMNS
    )
    events = with_active_span(incidents, "incident_time", rules.incident_lookback)
    slot_index = SlotIndex(full_observations, rules.radius_m, [events])
    matched = slot_index.latest_near(
        slot_index.place(full_observations).drop(*COORDINATE_COLUMNS), events
    )
    last_incident_sql = (
        f"active_until - {interval_sql(rules.incident_lookback)} AS last_incident_time"
    )
    return matched.filter("active_until IS NOT NULL").selectExpr(
        *ID_COLUMNS, last_incident_sql
    )


def start_alerts(
    store: Store,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
    rules: ContextRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a streaming query that maintains the `incident_alerts` table.

    New observations are joined with stored incidents, and new incidents with stored observations
    to cover earlier micro-batches. The upsert is idempotent, so duplicate matches are harmless.
    """

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        days = PeriodSet.of(
            get_distinct_days(batch_df, "coalesce(observed_at, incident_time)")
        )
        if not days.parts:
            return
        stored_incidents = store.read(
            "incidents", days.padded(rules.incident_lookback, timedelta(0))
        )
        stored_observations = store.read(
            "availability", days.padded(timedelta(0), rules.incident_lookback)
        )
        alerts = build_incident_alerts(batch_df, stored_incidents, rules)
        if batch_id > 0:
            alerts = alerts.unionByName(
                build_incident_alerts(stored_observations, batch_df, rules)
            )
        _table(store).upsert(alerts, label=f"stream_{batch_id}")

    observations = _filter_full_observations(
        store.stream("availability", pace.max_files)
    )
    incidents = store.stream("incidents", pace.max_files).select(
        *COORDINATE_COLUMNS, "incident_time"
    )
    combined_stream = observations.unionByName(incidents, allowMissingColumns=True)
    return start(combined_stream, upsert_alerts, store.root, ALERTS_TABLE, pace)


def read_alerts(store: Store) -> DataFrame:
    """Read the alerts as of the last committed batch, or an empty DataFrame if there is none."""
    if store.exists(ALERTS_TABLE):
        return _table(store).read()
    return build_incident_alerts(
        store.read("availability"), store.read("incidents")
    ).limit(0)


def _filter_full_observations(observations: DataFrame) -> DataFrame:
    return observations.filter(is_car_observation()).filter("lots_available <= 0")


def _table(store: Store) -> KeyedTable:
    def merge_alerts(alerts: DataFrame) -> DataFrame:
        last_incident_time = F.expr("max(last_incident_time) AS last_incident_time")
        return alerts.groupBy(*ID_COLUMNS).agg(last_incident_time)

    return KeyedTable(store, ALERTS_TABLE, merge_alerts, GROWING)
