"""Queries that train, update and evaluate the model. Each saves to its own model registry."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.jobs import training
from lotwise.jobs.forecasting import errors_by_lead_time, forecast
from lotwise.model import evaluation
from lotwise.model.registry import ModelRegistry
from lotwise.operators.features import enrich
from lotwise.periods import start_of_day, training_period
from lotwise.plans import read_deliveries, create_scratch_store
from lotwise.sources.inputs import load_feature_inputs
from lotwise.sources.scratch import create_scratch_folder
from lotwise.sources.store import Store

# Dates for the standard scenario: initial training, first weekly update and two backfills.
RUN_DATE = date(2025, 4, 25)
UPDATE_DATE = date(2025, 4, 29)
BACKFILL_DAYS = {"first_day": date(2025, 4, 29), "last_day": date(2025, 5, 12)}
OVERLAPPING_DAYS = {"first_day": date(2025, 4, 26), "last_day": date(2025, 5, 2)}


def create_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, str(create_scratch_folder(spark, "model")))


def create_trained_registry(store: Store) -> ModelRegistry:
    registry = create_registry(store.spark)
    training.train(store, RUN_DATE, registry)
    return registry


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the stored history, reload it from the registry and return its terms."""
    return training.model_terms(
        spark, create_trained_registry(Store(spark, data_dir)).load()
    )


def train_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an initial model on the landed documents only and return its terms."""
    saved_model = training.train_from_feeds(
        read_deliveries(spark, data_dir), create_registry(spark)
    )
    return training.model_terms(spark, saved_model)


def fit_model_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model iteratively on the history and return its terms, objective and pass count."""
    saved_model, fit_result = training.train_by_passes(
        Store(spark, data_dir), RUN_DATE, create_registry(spark)
    )
    metric_columns = {
        "objective": F.lit(fit_result.objective),
        "passes": F.lit(fit_result.passes),
    }
    return training.model_terms(spark, saved_model).withColumns(metric_columns)


def weekly_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the trained model with the following week's data and return its terms."""
    return _get_updated_terms(spark, _run_update(Store(spark, data_dir)))


def backfill_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the trained model with an explicit backfill date range and return its terms."""
    return _get_updated_terms(
        spark, _run_update(Store(spark, data_dir), **BACKFILL_DAYS)
    )


def update_model_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the trained model with one gradient pass over the following week, one step per day.

    Returns the model terms with that week's mean squared error before and after the pass.
    """
    update = _run_update(Store(spark, data_dir), favour_recent=True)
    error_columns = {
        "error_before": F.lit(update.error_before).cast("double"),
        "error_after": F.lit(update.error_after).cast("double"),
    }
    return _get_updated_terms(spark, update).withColumns(error_columns)


def relearn_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model terms after each of three consecutive updates.

    These are an on-time weekly update, a rerun with late-arriving rows and an overlapping backfill.
    """
    store = Store(spark, data_dir)
    with training.shared_price_lists(store):
        registry = create_trained_registry(store)
        runs = [
            training.update(
                store.polled_before(start_of_day(UPDATE_DATE)), UPDATE_DATE, registry
            ),
            training.update(store, UPDATE_DATE, registry),
            training.update(store, UPDATE_DATE, registry, **OVERLAPPING_DAYS),
        ]
    terms_dfs = (
        training.model_terms(spark, run.saved).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no, run in enumerate(runs, 1)
    )
    return reduce(DataFrame.unionByName, terms_dfs)


def _run_update(store: Store, **options) -> training.ModelUpdate:
    with training.shared_price_lists(store):
        return training.update(
            store, UPDATE_DATE, create_trained_registry(store), **options
        )


def _get_updated_terms(spark: SparkSession, update: training.ModelUpdate) -> DataFrame:
    return training.model_terms(spark, update.saved).withColumn(
        "status", F.lit(update.status)
    )


def predict_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every observation after the training period with the saved model."""
    store = Store(spark, data_dir)
    return training.predict(store, create_trained_registry(store))


def forecast_free_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's hourly utilisation and available lots for the week after training."""
    store = create_scratch_store(spark, history=data_dir)
    return forecast(store, create_trained_registry(store), start_of_day(RUN_DATE))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast errors for the week after training, by lead time in hours."""
    store = create_scratch_store(spark, history=data_dir)
    forecast(store, create_trained_registry(store), start_of_day(RUN_DATE))
    return errors_by_lead_time(store, start_of_day(RUN_DATE))


def site_offset_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model to residuals from each site's hourly baseline; return it with holdout errors."""
    model_dir = str(create_scratch_folder(spark, "model"))
    return training.train_site_offsets(Store(spark, data_dir), RUN_DATE, model_dir)


def holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's error metrics for the three days after its training period."""
    return training.holdout_metrics(Store(spark, data_dir), RUN_DATE)


def holdout_errors_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout errors by region and hour of day."""
    predictions = training.holdout_predictions(Store(spark, data_dir), RUN_DATE)
    return evaluation.errors_by_region(predictions)


def holdout_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout errors of simple mean baselines, which a useful model must outperform."""
    return training.holdout_baselines(Store(spark, data_dir), RUN_DATE)


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining over the full history."""
    return evaluation.weekly_backtest(_load_enriched(spark, data_dir))


def regional_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per region to compare demand drivers."""
    return evaluation.regional_models(_load_enriched(spark, data_dir))


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five regularisation strengths using cross-validation grouped by day."""
    return evaluation.penalty_search(_load_enriched(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly feature drift relative to the scaler fitted on the training period."""
    return evaluation.feature_drift(
        _load_enriched(spark, data_dir), training_period(RUN_DATE)
    )


def _load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(load_feature_inputs(Store(spark, data_dir)))
