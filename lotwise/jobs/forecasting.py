"""Forecast car park utilisation and evaluate forecasts against actuals."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.geodesy import COORDINATE_COLUMNS
from lotwise.functions.times import interval_sql, local_time_sql, time_bucket_sql
from lotwise.model.evaluation import regression_metrics
from lotwise.model.registry import ModelRegistry
from lotwise.operators.cleaning import filter_valid_rows
from lotwise.operators.features import LABEL, enrich, prepare_model_rows, utilisation
from lotwise.operators.joins import lookup
from lotwise.operators.sites import get_car_capacities
from lotwise.periods import Period
from lotwise.sources.inputs import load_feature_inputs
from lotwise.sources.scratch import materialise, working_tables
from lotwise.sources.store import Store

FORECASTS_DIR = "forecasts"
HOURS_PER_WEEK = 168
_HOUR = timedelta(hours=1)


@working_tables()
def forecast(
    store: Store,
    registry: ModelRegistry,
    issued_at: datetime,
    hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Forecast, store and return each site's hourly utilisation and free lots after `issued_at`.

    Only data ingested by `issued_at` is used; rain, incidents and attractions are not extrapolated.
    Missing prices are imputed with the model's mean. The forecast is written to the store's
    `forecasts` directory, keyed by issue time, and a rerun overwrites it.
    """
    if hours < 1:
        raise ValueError(f"a forecast needs at least one hour, not {hours}")
    model = registry.load().model
    horizon = Period(issued_at + _HOUR, issued_at + (hours + 1) * _HOUR)
    # Read the full rainfall history, since gauge locations come from readings in any period.
    tables = load_feature_inputs(store, horizon) | {"rainfall": store.read("rainfall")}
    as_of_filter = f"ingested_at <= {local_time_sql(issued_at)}"
    as_of_tables = {
        table_name: df.filter(as_of_filter) for table_name, df in tables.items()
    }
    as_of_tables["availability"] = _build_hourly_observations(
        as_of_tables["tariffs"], issued_at, hours
    )

    forecast_df = model.score(
        prepare_model_rows(enrich(as_of_tables), model.usual_rate)
    ).selectExpr(
        "carpark_no",
        "observed_at AS forecast_at",
        "total_lots",
        "parking_rate",
        "prediction",
        "total_lots * least(1D, greatest(0D, 1 - prediction)) AS free_lots",
    )
    forecast_store, table_name = _get_forecast_location(store, issued_at)
    forecast_store.write(table_name, forecast_df, overwrite=True)
    return forecast_store.read(table_name)


def errors_by_lead_time(store: Store, issued_at: datetime) -> DataFrame:
    """Compute error metrics by `hours_ahead` for the stored forecast issued at `issued_at`.

    Each valid car observation is joined to its site's forecast for the nearest hour (ties round
    up), and actual utilisation uses the forecast's capacity. Only the days the forecast covers are
    read. Hours without observations are omitted. Raises if the forecast does not exist.
    """
    forecast_store, table_name = _get_forecast_location(store, issued_at)
    origin = issued_at - _HOUR / 2

    def hours_ahead_sql(timestamp_col: str) -> str:
        return f"{time_bucket_sql(timestamp_col, _HOUR, origin)} AS hours_ahead"

    forecast_df = forecast_store.read(table_name).selectExpr(
        "carpark_no", hours_ahead_sql("forecast_at"), "total_lots", "prediction"
    )
    (hours,) = forecast_df.selectExpr("coalesce(max(hours_ahead), 1)").first()
    horizon = Period(origin + _HOUR, origin + (hours + 1) * _HOUR)
    actuals_df = filter_valid_rows(
        "availability", store.read("availability", horizon)
    ).selectExpr("carpark_no", hours_ahead_sql("observed_at"), "lots_available")
    joined_df = lookup(actuals_df, forecast_df, ["carpark_no", "hours_ahead"])
    return regression_metrics(
        joined_df.withColumn(LABEL, utilisation()), ["hours_ahead"]
    )


def _get_forecast_location(store: Store, issued_at: datetime) -> tuple[Store, str]:
    return (
        Store(store.spark, str(store.root / FORECASTS_DIR)),
        f"{issued_at:%Y%m%dT%H%M%S}",
    )


def _build_hourly_observations(
    tariffs_df: DataFrame, issued_at: datetime, hours: int
) -> DataFrame:
    """Build a placeholder car observation per forecast hour for each site with positive capacity."""
    sites_df = materialise(get_car_capacities(tariffs_df).filter("total_lots > 0"))
    return sites_df.withColumn(
        "hour", F.expr(f"explode(sequence(1, {hours}))")
    ).selectExpr(
        "xxhash64(carpark_no, hour) AS row_ord",
        "carpark_no",
        "'C' AS lot_type",
        "0L AS lots_available",
        *COORDINATE_COLUMNS,
        f"{local_time_sql(issued_at)} + hour * {interval_sql(_HOUR)} AS observed_at",
    )
