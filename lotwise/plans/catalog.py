"""Registry that maps query names to their functions."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans import (
    features,
    feeds,
    models,
    occupancy,
    reports,
    spatial,
    streams,
    tables,
    tariffs,
)

_MODULES = (
    feeds,
    tables,
    reports,
    tariffs,
    spatial,
    features,
    models,
    streams,
    occupancy,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
