"""Run ad hoc SQL against the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.times import local_time_sql
from lotwise.sources.store import Store


def run_sql(
    store: Store, statement: str, parameters: Mapping | None = None
) -> DataFrame:
    """Register each stored table as a temp view and run a statement with `:name` parameters.

    Values are bound rather than interpolated, and naive datetimes are treated as local time. An
    invalid statement raises an exception.
    """
    for name in store.names():
        store.read(name).createOrReplaceTempView(name)
    bound_params = {
        name: _to_sql_parameter(value) for name, value in (parameters or {}).items()
    }
    return store.spark.sql(statement, args=bound_params)


def _to_sql_parameter(value):
    is_local_time = isinstance(value, datetime) and value.tzinfo is None
    return F.expr(local_time_sql(value)) if is_local_time else value
