"""Train, update, evaluate and apply the utilisation model."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lotwise.errors import NoRowsError
from lotwise.model import descent
from lotwise.model.evaluation import baseline_errors, regression_metrics
from lotwise.model.linear import DEFAULT_PENALTY, TERMS_SCHEMA, Scaler, fit
from lotwise.model.moments import (
    COLUMNS,
    DailySummary,
    compute_summary,
    summarise_days,
    total,
)
from lotwise.model.norms import SiteOffsetModel
from lotwise.model.registry import ModelRegistry, SavedModel
from lotwise.operators.cleaning import FEATURE_INPUTS, Tables
from lotwise.operators.features import (
    ID_COLUMNS,
    LABEL,
    OBSERVATION_COLUMNS,
    enrich,
    feature_matrix,
    get_labelled_observations,
    prepare_model_rows,
)
from lotwise.operators.tariffs import price_lists
from lotwise.parallel import run_concurrently
from lotwise.periods import (
    Period,
    get_distinct_days,
    holdout_period,
    training_period,
    resolve_update_period,
)
from lotwise.sources.feeds import FEEDS, opened_documents
from lotwise.sources.inputs import load_feature_inputs
from lotwise.sources.scratch import materialise, working_tables
from lotwise.sources.small import create_local_df
from lotwise.sources.store import Store

log = logging.getLogger(__name__)


class ModelUpdate(NamedTuple):
    """The result of an incremental model update.

    `status` is 'updated', or 'skipped' if there was no new training data. The errors are the mean
    squared errors on the period's rows before and after the update.
    """

    saved: SavedModel
    status: str
    error_before: float | None = None
    error_after: float | None = None


@contextmanager
def shared_price_lists(store: Store) -> Iterator[None]:
    """Cache the price lists so that all runs inside the block share one computation.

    The lists are derived from all tariff rows, however short a run's period is. Spark matches the
    cached plan by its source batches, so a run that reads a newer batch recomputes them.
    """
    price_lists_df = price_lists(load_feature_inputs(store)["tariffs"]).persist()
    try:
        yield
    finally:
        price_lists_df.unpersist()


@working_tables()
def train(
    store: Store,
    run_date: date,
    registry: ModelRegistry,
    penalty: float = DEFAULT_PENALTY,
) -> SavedModel:
    """Fit on the history up to three days before `run_date`, then save and reload the model."""
    period = training_period(run_date)
    return _fit_and_save(load_feature_inputs(store, period), period, registry, penalty)


@working_tables()
def train_from_feeds(
    deliveries: DataFrame, registry: ModelRegistry, penalty: float = DEFAULT_PENALTY
) -> SavedModel:
    """Fit and save an initial model directly from landed documents, before any history is stored."""

    def build_feed_table(name: str) -> DataFrame:
        return materialise(FEEDS[name].rows(*parsed_dfs).drop("record"))

    with opened_documents(deliveries, FEATURE_INPUTS) as parsed_dfs:
        tasks = [partial(build_feed_table, name) for name in FEATURE_INPUTS]
        tables = dict(
            zip(FEATURE_INPUTS, run_concurrently(deliveries.sparkSession, tasks))
        )
    days = get_distinct_days(tables["availability"], "observed_at")
    if not days:
        raise NoRowsError("the documents have no car observations to train on")
    return _fit_and_save(tables, Period(days[0].start, days[-1].end), registry, penalty)


def _fit_and_save(
    tables: Tables, period: Period, registry: ModelRegistry, penalty: float
) -> SavedModel:
    daily_summaries = summarise_days(enrich(tables))
    moments = total(daily_summaries)
    n_unpriced = sum(daily.summary.unpriced.n for daily in daily_summaries.values())
    log.info("%d feature rows, %d without a price of their own", moments.n, n_unpriced)
    return registry.save(
        SavedModel(fit(moments, penalty), penalty, period, daily_summaries)
    )


def stored_matrix(tables: Tables) -> tuple[DataFrame, dict[date, DailySummary]]:
    """Return the feature matrix, materialised for repeated reads, and its daily summaries."""
    enriched_df = materialise(enrich(tables).select(*ID_COLUMNS, *COLUMNS))
    daily_summaries = summarise_days(enriched_df)
    imputed_rate = next((daily.rate for daily in daily_summaries.values()), None)
    return (
        prepare_model_rows(enriched_df, imputed_rate).drop("imputed"),
        daily_summaries,
    )


@working_tables()
def train_by_passes(
    store: Store,
    run_date: date,
    registry: ModelRegistry,
    penalty: float = DEFAULT_PENALTY,
    max_passes: int = descent.MAX_PASSES,
    tolerance: float = descent.TOLERANCE,
) -> tuple[SavedModel, descent.DescentResult]:
    """Like `train`, but fit by conjugate gradient in at most `max_passes` passes over the data."""
    period = training_period(run_date)
    train_df, daily_summaries = stored_matrix(load_feature_inputs(store, period))
    moments = total(daily_summaries)
    if not moments.n:
        raise NoRowsError(f"there are no rows to train on in {period}")
    result = descent.fit_conjugate_gradient(
        train_df, Scaler.of(moments), penalty, max_passes, tolerance
    )
    log.info("%d passes reached an objective of %.6f", result.passes, result.objective)
    return (
        registry.save(SavedModel(result.model, penalty, period, daily_summaries)),
        result,
    )


@working_tables()
def update(
    store: Store,
    logical_date: date,
    registry: ModelRegistry,
    first_day: date | None = None,
    last_day: date | None = None,
    favour_recent: bool = False,
) -> ModelUpdate:
    """Update the saved model with the week before `logical_date`, or `first_day` to `last_day`.

    The period's daily summaries replace those saved for the same days. A rerun therefore picks up
    late-arriving rows, and retries and overlapping backfills never double-count. The result is the
    exact fit to all rows seen, equally weighted. With `favour_recent`, the coefficients are instead
    adjusted by one SGD pass over the changed days; the next exact update discards that adjustment.
    """
    saved = registry.load()
    period = resolve_update_period(logical_date, first_day, last_day)
    tables = load_feature_inputs(store, period)
    # Materialise once: each of the three enrichment passes would rescan a history not partitioned by day.
    tables["availability"] = materialise(
        tables["availability"].select(*OBSERVATION_COLUMNS)
    )
    old_summaries = saved.days_of(period)
    new_summaries = summarise_days(enrich(tables))
    changed_moments = [
        new_summaries.get(day, DailySummary()).moments
        for day in sorted({*old_summaries, *new_summaries})
        if not new_summaries.get(day, DailySummary()).moments.is_close(
            old_summaries.get(day, DailySummary()).moments
        )
    ]
    period_moments = total(new_summaries)
    previous_model = saved.model
    if not (changed_moments and period_moments.n):
        return ModelUpdate(saved, "skipped")
    if favour_recent:
        sgd_model = descent.apply_sgd_updates(
            previous_model,
            [moments for moments in changed_moments if moments.n],
            saved.penalty,
        )
        saved = replace(saved.replacing(period, new_summaries), model=sgd_model)
    else:
        if not np.allclose(
            saved.refitted().model.coefficients, previous_model.coefficients
        ):
            log.warning(
                "the exact fit replaces coefficients that gradient steps had moved"
            )
        saved = saved.replacing(period, new_summaries).refitted()
    errors = [
        model.mean_squared_error(period_moments)
        for model in (previous_model, saved.model)
    ]
    log.info(
        "the mean squared error on %d rows went from %.6f to %.6f",
        period_moments.n,
        *errors,
    )
    return ModelUpdate(registry.save(saved), "updated", *errors)


def holdout_predictions(
    store: Store, test_date: date, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Score the three days before `test_date` with a model trained on the preceding history.

    The model is fitted for evaluation only and is not saved.
    """
    train_tables, test_tables = (
        load_feature_inputs(store, period_fn(test_date))
        for period_fn in (training_period, holdout_period)
    )
    train_summary, test_df = run_concurrently(
        store.spark,
        [
            lambda: compute_summary(enrich(train_tables)),
            lambda: materialise(feature_matrix(test_tables)),
        ],
    )
    if test_df.isEmpty():
        raise NoRowsError(
            f"there are no rows to test on in {holdout_period(test_date)}"
        )
    return fit(train_summary.filled(), penalty).score(test_df)


def holdout_metrics(
    store: Store, test_date: date, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return the regression metrics for `holdout_predictions` as a single row."""
    return regression_metrics(holdout_predictions(store, test_date, penalty)).select(
        "mean_squared_error", "mean_absolute_error", "r_squared", "sample_count"
    )


def holdout_baselines(store: Store, test_date: date) -> DataFrame:
    """Return the errors of mean baselines on the same train/test split as `holdout_metrics`."""
    train_df, test_df = (
        get_labelled_observations(
            store.read("availability", period_fn(test_date)), store.read("tariffs")
        )
        for period_fn in (training_period, holdout_period)
    )
    return baseline_errors(train_df, test_df)


@working_tables()
def train_site_offsets(
    store: Store, run_date: date, model_path: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit, save, reload and evaluate a model of the residuals from each site's hourly baseline.

    Returns one row per model term, each with the errors on the three days before `run_date`.
    """
    train_tables, test_tables = (
        load_feature_inputs(store, period_fn(run_date))
        for period_fn in (training_period, holdout_period)
    )
    (train_df, _), (test_df, test_summaries) = run_concurrently(
        store.spark,
        [partial(stored_matrix, train_tables), partial(stored_matrix, test_tables)],
    )
    fitted_model = SiteOffsetModel.fit(train_df, penalty)
    if not total(test_summaries).n:
        raise NoRowsError(f"there are no rows to test on in {holdout_period(run_date)}")
    model_store = Store(store.spark, model_path)
    fitted_model.save(model_store)

    model = SiteOffsetModel.load(model_store)
    metrics = regression_metrics(model.score(test_df)).first()
    model_stats = {
        **metrics.asDict(),
        "n_rows": model.n_rows,
        "n_test": metrics.sample_count,
    }
    schema = f"""{TERMS_SCHEMA}, n_rows BIGINT, n_test BIGINT,
                 mean_squared_error DOUBLE, mean_absolute_error DOUBLE"""
    return create_local_df(
        store.spark, [term | model_stats for term in model.excess.terms()], schema
    )


def predict(
    store: Store, registry: ModelRegistry, period: Period | None = None
) -> DataFrame:
    """Score the observations in `period`, which defaults to everything after the training period."""
    saved = registry.load()
    features_df = feature_matrix(
        load_feature_inputs(store, period or saved.after_training)
    )
    return saved.model.score(features_df).select(*ID_COLUMNS, LABEL, "prediction")


def model_terms(spark: SparkSession, saved: SavedModel) -> DataFrame:
    """Return one row per model term, with the number of training rows."""
    terms = [{**term, "n_rows": saved.moments.n} for term in saved.model.terms()]
    return create_local_df(spark, terms, f"{TERMS_SCHEMA}, n_rows BIGINT")
