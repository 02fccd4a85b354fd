"""Profiling, data quality and ad hoc SQL queries over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs.adhoc import run_sql
from lotwise.operators import audit, cleaning
from lotwise.periods import holdout_period, training_period, resolve_update_period
from lotwise.plans.models import RUN_DATE, UPDATE_DATE
from lotwise.sources.inputs import load_feature_inputs
from lotwise.sources.schemas import EVENT_TIME_COLUMNS, TABLES
from lotwise.sources.store import Store

DAILY_OVERVIEW_SQL = """
    WITH observed AS (
        SELECT date(observed_at) AS obs_date, count(*) AS n_rows,
               count(DISTINCT carpark_no) AS n_sites, avg(lots_available) AS mean_lots
        FROM availability
        WHERE lot_type = :lot_type AND observed_at IS NOT NULL
        GROUP BY 1
    ), reported AS (
        SELECT date(incident_time) AS obs_date, count(*) AS n_incidents FROM incidents GROUP BY 1
    )
    SELECT obs_date, n_rows, n_sites, mean_lots, coalesce(n_incidents, 0) AS n_incidents,
           EXISTS (SELECT 1 FROM holidays WHERE holiday_date = obs_date) AS is_holiday
    FROM observed LEFT JOIN reported USING (obs_date)
"""


def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise car observations by day, as an example of user-supplied parameterised SQL."""
    return run_sql(Store(spark, data_dir), DAILY_OVERVIEW_SQL, {"lot_type": "C"})


def period_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model input's size and time range in the training, update and holdout periods."""
    store = Store(spark, data_dir)
    periods = {
        "history": training_period(RUN_DATE),
        "update": resolve_update_period(UPDATE_DATE),
        "holdout": holdout_period(RUN_DATE),
    }
    extent_dfs = (
        audit.compute_table_extents(load_feature_inputs(store, period)).selectExpr(
            f"'{name}' AS period_name", "*"
        )
        for name, period in periods.items()
    )
    return reduce(DataFrame.unionByName, extent_dfs)


def clean_feature_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each feature input that cleaning retains or drops, by drop reason."""
    return cleaning.count_cleaning_outcomes(
        Store(spark, data_dir).read_all(cleaning.FEATURE_INPUTS)
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and null counts for every column of the seven stored tables."""
    return audit.count_nulls(Store(spark, data_dir).read_all(TABLES))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay in days between event time and ingestion for each time series table."""
    return audit.compute_arrival_delays(
        Store(spark, data_dir).read_all(EVENT_TIME_COLUMNS)
    )
