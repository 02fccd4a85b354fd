"""Data profiling: null counts, table extents and arrival delays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.cleaning import Tables
from lotwise.sources.schemas import EVENT_TIME_COLUMNS


def count_nulls(tables: Tables) -> DataFrame:
    """Count rows and nulls for every column, scanning each table once."""

    def count_table_nulls(name: str, df: DataFrame) -> DataFrame:
        non_null_counts = ", ".join(
            f"'{column}', count(`{column}`)" for column in df.columns
        )
        return (
            df.selectExpr("count(*) AS n_rows", f"map({non_null_counts}) AS filled")
            .selectExpr("n_rows", "explode(filled) AS (column_name, n_filled)")
            .selectExpr(
                f"'{name}' AS table_name",
                "column_name",
                "n_rows",
                "n_rows - n_filled AS n_null",
                "try_divide(n_rows - n_filled, n_rows) AS null_share",
            )
        )

    return reduce(
        DataFrame.unionByName,
        (count_table_nulls(name, df) for name, df in tables.items()),
    )


def compute_table_extents(tables: Tables) -> DataFrame:
    """Return each table's row count and, for time series, its earliest and latest event time."""

    def compute_extent(name: str, df: DataFrame) -> DataFrame:
        event_time = EVENT_TIME_COLUMNS.get(name, "cast(NULL AS timestamp_ntz)")
        return df.agg(
            F.lit(name).alias("table_name"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"min({event_time}) AS first_time"),
            F.expr(f"max({event_time}) AS last_time"),
        )

    return reduce(
        DataFrame.unionByName, (compute_extent(name, df) for name, df in tables.items())
    )


def compute_arrival_delays(tables: Tables) -> DataFrame:
    """Count the rows of each time series by whole days between event time and ingestion time.

    Rows with a null event time are excluded. `complete_share` is the cumulative fraction of rows
    that arrived within that delay. Use it to decide how long to wait before training on a period,
    since a batch update misses any rows that arrive after it runs.
    """

    def compute_delays(name: str, df: DataFrame) -> DataFrame:
        days_late = (
            f"greatest(0, extract(DAY FROM ingested_at - {EVENT_TIME_COLUMNS[name]}))"
        )
        timestamped_df = df.filter(f"{EVENT_TIME_COLUMNS[name]} IS NOT NULL")
        return timestamped_df.selectExpr(
            f"'{name}' AS table_name", f"{days_late} AS days_late"
        )

    running_total = "sum(n_rows) OVER (PARTITION BY table_name ORDER BY days_late)"
    return (
        reduce(
            DataFrame.unionByName,
            (compute_delays(name, df) for name, df in tables.items()),
        )
        .groupBy("table_name", "days_late")
        .agg(F.expr("count(*) AS n_rows"))
        .selectExpr(
            "*",
            f"{running_total} / sum(n_rows) OVER (PARTITION BY table_name) AS complete_share",
        )
    )
