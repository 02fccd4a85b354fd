"""A stored table with one row per key, maintained by upserts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotwise.sources.store import Store

# `max_batches` for tables that grow over time: one compaction per day with hourly upserts.
GROWING = 24


@dataclass(frozen=True)
class KeyedTable:
    """A table that `merge` reduces to one row per key. `merge` must preserve the columns and
    return the same result regardless of row order or how rows are batched into upserts.

    With `max_batches=1`, every upsert rewrites the merged table (copy-on-write), which suits
    tables where every key changes on each poll. Use a higher value for tables that grow over
    time: each upsert then appends only its own rows, and reads merge them until the next
    compaction (merge-on-read). Of the table versions written by a running job, only the current
    and previous ones are retained.
    """

    store: Store
    name: str
    merge: Callable[[DataFrame], DataFrame]
    max_batches: int = 1

    def read(self) -> DataFrame:
        batches = self.store.live_batches(self.name)
        if len(batches) == 1:
            return self.store.read_batches(self.name, batches)
        return self.merge(self.store.read(self.name))

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert new keys and merge existing ones. Skips the write if `label` is already applied."""
        should_compact = len(self.store.live_batches(self.name)) >= self.max_batches
        if should_compact:
            df = df.unionByName(self.store.read(self.name), allowMissingColumns=True)
        self.store.write(
            self.name, self.merge(df), overwrite=should_compact, label=label
        )
        self.store.retire(self.name)
