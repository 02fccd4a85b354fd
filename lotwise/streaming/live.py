"""Tables maintained incrementally from the observation, incident and tariff streams.

Rows can arrive weeks late and must still be included, so none of these streams has a watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotwise.jobs.current_tariffs import CURRENT_TARIFFS_TABLE
from lotwise.operators.occupancy import car_counts, newest_counts
from lotwise.operators.ordering import as_sightings, last_rows, merge_sightings
from lotwise.operators.proximity import INCIDENT_KEY
from lotwise.operators.tariffs import keyed_bands, newest_bands
from lotwise.operators.trends import hourly_regional_trend
from lotwise.sources.keyed import GROWING, KeyedTable
from lotwise.sources.store import Store
from lotwise.streaming.runner import AVAILABLE_NOW_TRIGGER, Pace, start


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by applying `changes` to the `source` stream and upserting the result.

    Set `adds_up` if `merge` is additive, so that replayed micro-batches are skipped. Otherwise
    they are merged again, which is idempotent and lets Spark rebuild any state used by `changes`.
    """

    name: str
    source: str
    changes: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    max_batches: int = 1
    adds_up: bool = False

    def start(
        self, store: Store, trigger_config: Pace = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        table = self._table(store)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(batch_df, label=f"stream_{batch_id}" if self.adds_up else None)

        changes = self.changes(store.stream(self.source, trigger_config.max_files))
        return start(
            changes,
            upsert_batch,
            store.root,
            self.name,
            trigger_config,
            output_mode="update",
        )

    def read(self, store: Store) -> DataFrame:
        """Read the table as of the last committed batch, or an empty DataFrame if there is none."""
        if store.exists(self.name):
            return self._table(store).read()
        return self.merge(self.changes(store.read(self.source))).limit(0)

    def _table(self, store: Store) -> KeyedTable:
        return KeyedTable(store, self.name, self.merge, self.max_batches)


# Spark keeps the running means in its state store, at five small rows per hour. Counts increase
# monotonically, so the row with the highest count is the latest.
HOURLY_TREND = LiveTable(
    "hourly_regional_trend",
    "availability",
    hourly_regional_trend,
    partial(last_rows, keys=["hour_start", "region"], order=["n_rows"]),
)

LATEST_AVAILABILITY = LiveTable(
    "latest_availability", "availability", car_counts, newest_counts
)

DISTINCT_INCIDENTS = LiveTable(
    "distinct_incidents",
    "incidents",
    partial(as_sightings, keys=INCIDENT_KEY, count="listings"),
    partial(merge_sightings, keys=INCIDENT_KEY, count="listings"),
    max_batches=GROWING,
    adds_up=True,
)

CURRENT_BANDS = LiveTable(CURRENT_TARIFFS_TABLE, "tariffs", keyed_bands, newest_bands)

LIVE_TABLES = {
    table.name: table
    for table in (HOURLY_TREND, LATEST_AVAILABILITY, DISTINCT_INCIDENTS, CURRENT_BANDS)
}
