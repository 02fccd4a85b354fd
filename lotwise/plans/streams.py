"""Streaming queries that process all available input and return the stored output."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.jobs.training import model_terms
from lotwise.plans import LANDING_FILE, create_scratch_store
from lotwise.plans.models import create_trained_registry
from lotwise.sources.schemas import TABLES
from lotwise.sources.store import Store
from lotwise.streaming import alerts, ingest, live, models
from lotwise.streaming.runner import AVAILABLE_NOW_TRIGGER


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing data into a new store and count documents and rows per table and poll."""
    store = create_scratch_store(spark)
    ingest.start_ingest(
        f"{data_dir}/{LANDING_FILE}", store, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    table_dfs = (
        store.read(name).selectExpr(f"'{name}' AS table_name", "ingested_at", "poll_id")
        for name in TABLES
    )
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("table_name", "ingested_at")
        .agg(
            F.expr("count(DISTINCT poll_id) AS documents"), F.expr("count(*) AS n_rows")
        )
    )


def stream_regional_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly mean available lots per region, updated for late-arriving rows."""
    return _catch_up_and_read(live.HOURLY_TREND, create_scratch_store(spark, data_dir))


def stream_latest_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count of available car lots for each site."""
    return _catch_up_and_read(
        live.LATEST_AVAILABILITY, create_scratch_store(spark, data_dir)
    ).drop("ingested_at")


def stream_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per incident, deduplicated across polls."""
    return _catch_up_and_read(
        live.DISTINCT_INCIDENTS, create_scratch_store(spark, data_dir)
    )


def _catch_up_and_read(table: live.LiveTable, store: Store) -> DataFrame:
    table.start(store).awaitTermination()
    return table.read(store)


def stream_incident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each car park that was full with a recent traffic incident nearby."""
    store = create_scratch_store(spark, data_dir)
    alerts.start_alerts(store).awaitTermination()
    return alerts.read_alerts(store)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming observation with the trained model and return the predictions."""
    store = create_scratch_store(spark, data_dir)
    models.start_scoring(store, create_trained_registry(store)).awaitTermination()
    return models.read_scores(store)


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the trained model with each later streamed week and return its terms."""
    store = Store(spark, data_dir)
    registry = create_trained_registry(store)
    models.start_learning(store, registry).awaitTermination()
    saved_model = registry.load()
    daily_stats = saved_model.days_of(saved_model.after_training)
    n_periods = len(
        {
            models.get_week_period(day, saved_model)
            for day, stats in daily_stats.items()
            if stats.moments.n
        }
    )
    return model_terms(spark, saved_model).withColumn(
        "n_periods", F.lit(n_periods).cast("long")
    )
