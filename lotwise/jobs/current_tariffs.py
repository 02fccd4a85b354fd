"""Maintain a table with the latest version of each tariff band."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotwise.operators.tariffs import newest_bands
from lotwise.sources.keyed import KeyedTable
from lotwise.sources.store import Store

CURRENT_TARIFFS_TABLE = "current_tariffs"


def upsert_tariffs(tariffs_df: DataFrame, store: Store) -> None:
    """Upsert tariff rows, inserting new bands and updating existing ones.

    The latest row by load order is kept, so the merge is idempotent and polls can be applied in
    any order. Bands missing from a poll are not deleted.
    """
    KeyedTable(store, CURRENT_TARIFFS_TABLE, newest_bands).upsert(tariffs_df)


def read_current_tariffs(store: Store) -> DataFrame:
    return KeyedTable(store, CURRENT_TARIFFS_TABLE, newest_bands).read()
