"""Model evaluation: error metrics, backtesting, cross-validation and feature drift."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.regions import report_region
from lotwise.functions.times import week_start
from lotwise.model.linear import DEFAULT_PENALTY, TERMS_SCHEMA, Scaler, fit
from lotwise.model.moments import (
    COLUMNS,
    Moments,
    Summary,
    impute_with_pooled_rate,
    compute_matrix_moments_by,
    compute_summary,
    compute_summaries_by,
)
from lotwise.model.norms import compute_hourly_baselines, with_baselines
from lotwise.operators.features import FEATURES, LABEL, prepare_model_rows
from lotwise.periods import Period
from lotwise.sources.scratch import materialise
from lotwise.sources.small import create_local_df

PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)

_ERROR_SQL = f"(prediction - {LABEL})"
_MSE_SQL = f"avg({_ERROR_SQL} * {_ERROR_SQL})"


def regression_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics for `prediction`. `r_squared` is null if the label is constant."""
    r_squared = f"1 - try_divide({_MSE_SQL}, var_pop({LABEL}))"
    return scored_df.groupBy(*by).agg(
        F.expr("count(*) AS sample_count"),
        F.expr(f"avg({_ERROR_SQL}) AS mean_error"),
        F.expr(f"avg(abs({_ERROR_SQL})) AS mean_absolute_error"),
        F.expr(f"{_MSE_SQL} AS mean_squared_error"),
        F.expr(f"if(min({LABEL}) < max({LABEL}), {r_squared}, NULL) AS r_squared"),
    )


def errors_by_region(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics per region and hour of day."""
    regional_df = scored_df.withColumn("region", report_region())
    return regression_metrics(regional_df, ["region", "hour_of_day"]).drop("r_squared")


def baseline_errors(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Evaluate three training-mean baselines: overall, per site, and per site and hour.

    A site or hour missing from the training data falls back to the next coarser mean.
    """
    hour_col = {"hour_of_day": F.hour("observed_at")}
    baseline_df = with_baselines(
        test_df.withColumns(hour_col),
        compute_hourly_baselines(train_df.withColumns(hour_col)),
    )
    predictions_sql = """explode(map(
        'overall_mean', overall_mean,
        'site_mean', coalesce(site_mean, overall_mean),
        'site_hour_mean', coalesce(site_hour_mean, site_mean, overall_mean)))"""
    scored_df = baseline_df.selectExpr(
        LABEL, f"{predictions_sql} AS (baseline, prediction)"
    )
    return regression_metrics(scored_df, ["baseline"])


def weekly_backtest(
    enriched_df: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Run an expanding-window backtest, scoring each week with a model fitted on all prior weeks.

    The first pass computes weekly moments, and each model is fitted from their cumulative sums.
    The second pass scores all weeks at once.
    """
    df = materialise(
        enriched_df.select(week_start("observed_at").alias("week_start"), *COLUMNS)
    )
    summaries = compute_summaries_by(df, F.col("week_start"))
    weekly_moments = impute_with_pooled_rate(summaries)
    models = []
    for week, train_moments in zip(
        list(weekly_moments)[1:], accumulate(weekly_moments.values())
    ):
        slopes, offset = fit(train_moments, penalty).unscaled()
        models.append(
            {
                "week_start": week,
                "n_train": train_moments.n,
                "slopes": slopes,
                "base": offset,
            }
        )
    schema = "week_start DATE, n_train BIGINT, slopes ARRAY<DOUBLE>, base DOUBLE"
    # One row per calendar week, so it is safe to broadcast.
    models_df = F.broadcast(create_local_df(enriched_df.sparkSession, models, schema))
    terms = (f"slopes[{index}] * double({name})" for index, name in enumerate(FEATURES))
    scored_df = (
        prepare_model_rows(df, sum(summaries.values(), Summary()).mean_rate)
        .join(models_df, "week_start")
        .withColumn("prediction", F.expr(" + ".join(["base", *terms])))
    )
    return regression_metrics(scored_df, ["week_start", "n_train"]).selectExpr(
        "week_start",
        "n_train",
        "sample_count AS n_test",
        "mean_squared_error",
        "mean_absolute_error",
        "r_squared",
    )


def regional_models(
    enriched_df: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit one model per region in a single pass and return their terms."""
    terms = [
        {"region": region, **term, "n_rows": moments.n}
        for region, moments in compute_matrix_moments_by(
            enriched_df, report_region()
        ).items()
        for term in fit(moments, penalty).terms()
    ]
    schema = f"region STRING, {TERMS_SCHEMA}, n_rows BIGINT"
    return create_local_df(enriched_df.sparkSession, terms, schema)


def penalty_search(
    enriched_df: DataFrame, penalties: Sequence[float] = PENALTIES, n_folds: int = 5
) -> DataFrame:
    """Compute the cross-validated MSE of each penalty. The smallest penalty wins `is_best` ties.

    Folds contain whole days because rows from the same day are strongly correlated. Both the
    models and their errors are derived from per-fold moments, so the search takes a single pass.
    """
    folds = compute_matrix_moments_by(
        enriched_df, F.expr(f"pmod(unix_date(date(observed_at)), {n_folds})")
    )
    splits = [
        (
            sum((fold for fold in folds.values() if fold is not held_out), Moments()),
            held_out,
        )
        for held_out in folds.values()
        if len(folds) > 1
    ]
    n = sum(held_out.n for _, held_out in splits)
    mse_by_penalty = {
        penalty: sum(
            fit(train, penalty).mean_squared_error(held_out) * held_out.n / n
            for train, held_out in splits
        )
        for penalty in sorted(penalties)
        if n
    }
    best_penalty = min(mse_by_penalty, key=mse_by_penalty.get, default=None)
    rows = [
        {
            "penalty": p,
            "sample_count": n,
            "mean_squared_error": mse_by_penalty.get(p),
            "is_best": p == best_penalty,
        }
        for p in penalties
    ]
    schema = "penalty DOUBLE, sample_count BIGINT, mean_squared_error DOUBLE, is_best BOOLEAN"
    return create_local_df(enriched_df.sparkSession, rows, schema)


def feature_correlations(
    enriched_df: DataFrame, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each ordered pair of `columns` in the feature matrix."""
    moments = compute_summary(enriched_df).filled()
    pairs = [
        {
            "var_x": x,
            "var_y": y,
            "n_rows": moments.n,
            "correlation": moments.correlation(x, y),
        }
        for x, y in product(columns, repeat=2)
    ]
    schema = "var_x STRING, var_y STRING, n_rows BIGINT, correlation DOUBLE"
    return create_local_df(enriched_df.sparkSession, pairs, schema)


def feature_drift(enriched_df: DataFrame, base_period: Period) -> DataFrame:
    """Compute weekly feature means and their `shift` from `base_period`, in its standard deviations."""
    grouped_moments = compute_matrix_moments_by(
        enriched_df,
        F.struct(week_start("observed_at"), base_period.holds("observed_at")),
    )
    weekly_moments, base_moments = {}, Moments()
    for (week, is_base), moments in grouped_moments.items():
        weekly_moments[week] = weekly_moments.get(week, Moments()) + moments
        if is_base:
            base_moments += moments
    scaler = Scaler.of(base_moments)
    rows = [
        {
            "week_start": week,
            "feature": feature,
            "n_rows": moments.n,
            "week_mean": mean,
            "shift": (mean - centre) / scale if base_moments.n else None,
        }
        for week, moments in weekly_moments.items()
        for feature, mean, centre, scale in zip(
            FEATURES, moments.mean, scaler.centre, scaler.scale
        )
    ]
    schema = (
        "week_start DATE, feature STRING, n_rows BIGINT, week_mean DOUBLE, shift DOUBLE"
    )
    return create_local_df(enriched_df.sparkSession, rows, schema)
