"""Spark session configuration for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Lookup joins are structured so that adaptive query execution can split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feeds and observations compress 10x or more, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Capturing the Python call site of every column doubles the time to build a large plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("lotwise").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
