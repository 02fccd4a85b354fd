"""Test the model jobs against a NumPy reference, using features brute-forced in DuckDB."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from lotwise.errors import (
    InvalidModelError,
    MissingModelError,
    MissingTableError,
    NoRowsError,
)
from lotwise.jobs import training
from lotwise.jobs.forecasting import errors_by_lead_time, forecast
from lotwise.jobs.ingest import load_feeds
from lotwise.model.registry import ModelRegistry
from lotwise.operators.features import FEATURES, LABEL
from lotwise.periods import Period
from lotwise.plans import read_deliveries, load_expected_sql, models
from lotwise.sources.schemas import EVENT_TIME_COLUMNS, TABLES
from lotwise.sources.store import Store
from tests.builders import NOON, make_edge_case_tables, write_tables
from tests.compare import assert_same_rows, connect_duckdb
from tests.plain_model import (
    TRAINING_PERIOD,
    HOLDOUT_PERIOD,
    ReferenceModel,
    assert_terms_match,
    build_feature_matrix,
    compute_metrics,
)


@pytest.fixture(scope="module")
def history(odd_dir) -> pd.DataFrame:
    return build_feature_matrix(odd_dir, TRAINING_PERIOD)


@pytest.fixture(scope="module")
def whole(odd_dir) -> pd.DataFrame:
    return build_feature_matrix(odd_dir)


def test_training_matches_reference_model(spark, odd_dir, history):
    assert_terms_match(models.train_job(spark, odd_dir), ReferenceModel(history))


def test_training_matches_spark_ml(spark, history, trained):
    scaled_pdf = pd.DataFrame(
        ReferenceModel(history).inputs(history)[:, :-1], columns=FEATURES
    )
    train_df = spark.createDataFrame(scaled_pdf.assign(label=history[LABEL]))
    estimator = LinearRegression(
        solver="normal", regParam=1e-4 * history[LABEL].std(ddof=0)
    )
    spark_ml_model = estimator.fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train_df)
    )

    model = trained.load().model
    np.testing.assert_allclose(
        model.coefficients, spark_ml_model.coefficients, atol=1e-9
    )
    assert model.intercept == pytest.approx(spark_ml_model.intercept)


def test_training_on_feeds_matches_training_on_ingested_tables(
    spark, data_dir, store, tmp_path
):
    load_feeds(read_deliveries(spark, data_dir), store)
    for name in TABLES:
        store.read(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_terms_match(
        models.train_from_feeds(spark, data_dir),
        ReferenceModel(build_feature_matrix(tmp_path)),
    )


def test_constant_features_have_unit_scale_and_zero_coefficient(spark, tmp_path):
    observations = [
        {"observed_at": NOON.replace(hour=h), "lots_available": h} for h in range(24)
    ] * 41
    input_dir = write_tables(
        tmp_path, availability=observations, tariffs=[{"weekday_rate": 0.35}]
    )

    hour_term, *constant_terms, _ = models.train_job(spark, input_dir).collect()

    assert hour_term.coefficient < 0
    assert {(term.scale, term.coefficient) for term in constant_terms} == {(1.0, 0.0)}
    assert constant_terms[-1].centre == 0.7


def test_iterative_fit_converges_and_reports_correct_objective(spark, odd_dir, history):
    terms_pdf = models.fit_model_iterative(spark, odd_dir).toPandas()
    reference = ReferenceModel(history)
    final_objective = reference.objective(history, terms_pdf["coefficient"].to_numpy())

    assert terms_pdf["objective"].tolist() == pytest.approx(
        [final_objective] * 10, abs=1e-12
    )
    assert final_objective - reference.objective(history, reference.weights) <= 1e-3
    assert 1 <= terms_pdf["passes"][0] <= 12


def test_weekly_update_refits_with_saved_scaling(spark, odd_dir, history):
    terms_df = models.weekly_update_job(spark, odd_dir)
    combined_pdf = pd.concat([history, build_feature_matrix(odd_dir, HOLDOUT_PERIOD)])
    assert_terms_match(terms_df, ReferenceModel(combined_pdf, scaled_by=history))
    assert terms_df.first().status == "updated"


def test_updates_do_not_double_count_periods(spark, odd_dir, history, trained):
    store = Store(spark, odd_dir)
    run_date = date(2025, 4, 29)
    training.update(store, run_date, trained)
    assert training.update(store, run_date, trained).status == "skipped"
    backfill = training.update(
        store, run_date, trained, date(2025, 4, 1), date(2025, 5, 12)
    )

    backfill_period = Period(datetime(2025, 4, 1), datetime(2025, 5, 13))
    train_pdf = pd.concat(
        [
            history[history["observed_at"] < backfill_period.start],
            build_feature_matrix(odd_dir, backfill_period),
        ]
    )
    assert (backfill.status, trained.versions()) == ("updated", [1, 2, 3])
    assert_terms_match(
        training.model_terms(spark, backfill.saved),
        ReferenceModel(train_pdf, scaled_by=history),
    )


def test_backfill_excludes_gap_between_periods(spark, odd_dir, history):
    backfill_pdf = build_feature_matrix(
        odd_dir, Period(datetime(2025, 4, 29), datetime(2025, 5, 13))
    )
    assert len(build_feature_matrix(odd_dir, HOLDOUT_PERIOD))
    expected = ReferenceModel(pd.concat([history, backfill_pdf]), scaled_by=history)
    assert_terms_match(models.backfill_update_job(spark, odd_dir), expected)


def test_reruns_include_late_data_and_replace_overlapping_days(
    spark, odd_dir, history, tmp_path
):
    on_time_tables = {
        name: [
            row
            for row in rows
            if name not in EVENT_TIME_COLUMNS or row["ingested_at"] < HOLDOUT_PERIOD.end
        ]
        for name, rows in make_edge_case_tables().items()
    }
    overlapping_period = Period(datetime(2025, 4, 26), datetime(2025, 5, 3))
    week_pdf = build_feature_matrix(odd_dir, HOLDOUT_PERIOD)
    batches_by_run = [
        [
            build_feature_matrix(
                write_tables(tmp_path, **on_time_tables), HOLDOUT_PERIOD
            )
        ],
        [week_pdf],
        [
            week_pdf[week_pdf["observed_at"] < overlapping_period.start],
            build_feature_matrix(odd_dir, overlapping_period),
        ],
    ]
    assert len(batches_by_run[0][0]) < len(week_pdf)
    terms_df = models.relearn_periods(spark, odd_dir)
    for run_no, batches in enumerate(batches_by_run, 1):
        expected = ReferenceModel(pd.concat([history, *batches]), scaled_by=history)
        assert_terms_match(terms_df.where(terms_df.run_no == run_no), expected)


def test_update_skips_empty_week(spark, odd_dir, trained):
    assert (
        training.update(Store(spark, odd_dir), date(2026, 1, 1), trained).status
        == "skipped"
    )
    assert trained.versions() == [1]


def test_one_pass_update_takes_one_gradient_step_per_day(
    spark, odd_dir, history, trained
):
    week_pdf = build_feature_matrix(odd_dir, HOLDOUT_PERIOD)
    initial_model = ReferenceModel(history)
    weights, ridge = initial_model.weights, np.diag([1e-4] * 9 + [0])
    daily_batches = week_pdf.groupby(week_pdf["observed_at"].dt.date)
    for _, batch in daily_batches:
        inputs, step_size = (
            initial_model.inputs(batch),
            0.25 * len(batch) / daily_batches.size().max(),
        )
        gradient = (
            inputs.T @ (inputs @ weights - batch[LABEL]) / len(batch) + ridge @ weights
        )
        weights = weights - step_size * gradient / np.linalg.norm(
            inputs.T @ inputs / len(batch) + ridge, 2
        )

    update = training.update(
        Store(spark, odd_dir), date(2025, 4, 29), trained, favour_recent=True
    )

    model = update.saved.model
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept], weights, atol=1e-9
    )
    inputs = initial_model.inputs(week_pdf)
    errors = [
        ((inputs @ w - week_pdf[LABEL]) ** 2).mean()
        for w in (initial_model.weights, weights)
    ]
    assert [update.error_before, update.error_after] == pytest.approx(errors)
    assert update.error_after < update.error_before

    terms_pdf = models.update_model_one_pass(spark, odd_dir).toPandas()
    np.testing.assert_allclose(terms_pdf["coefficient"], weights, atol=1e-9)
    assert terms_pdf.loc[0, ["error_before", "error_after"]].tolist() == pytest.approx(
        errors
    )


def test_predictions_use_saved_model(spark, odd_dir, history):
    test_pdf = build_feature_matrix(odd_dir, Period(start=TRAINING_PERIOD.end))
    scored_pdf = (
        models.predict_utilisation(spark, odd_dir).toPandas().sort_values("row_ord")
    )
    assert scored_pdf["row_ord"].tolist() == test_pdf["row_ord"].tolist()
    np.testing.assert_allclose(
        scored_pdf["prediction"], ReferenceModel(history).predict(test_pdf)
    )


def test_forecast_scores_each_site_and_hour_as_of_issue_time(
    spark, odd_dir, history, tmp_path
):
    issued_at = datetime(2025, 4, 25)
    as_of_tables = {
        name: [row for row in rows if row.get("ingested_at", NOON) <= issued_at]
        for name, rows in make_edge_case_tables().items()
    }
    connection = connect_duckdb(write_tables(tmp_path / "known", **as_of_tables))
    sites = (
        connection.sql(load_expected_sql("first_capacity")).to_arrow_table().to_pylist()
    )
    hours = [
        {"observed_at": issued_at + timedelta(hours=hour)} for hour in range(1, 169)
    ]
    as_of_tables["availability"] = [site | hour for site in sites for hour in hours]
    model = ReferenceModel(history)
    expected = build_feature_matrix(write_tables(tmp_path / "visits", **as_of_tables))
    expected.loc[expected["imputed"], "parking_rate"] = model.centre[-1]
    expected = expected.assign(
        forecast_at=expected["observed_at"], prediction=model.predict(expected)
    )
    expected["free_lots"] = expected["total_lots"] * (1 - expected["prediction"]).clip(
        0, 1
    )

    actual = models.forecast_free_lots(spark, odd_dir).toArrow()
    assert_same_rows(actual, pa.Table.from_pandas(expected, actual.schema))


def test_reissued_forecast_overwrites_previous_run(spark, odd_dir, trained, tmp_path):
    store = Store(spark, tmp_path / "store", odd_dir)
    issued_at = datetime(2025, 4, 25)
    first_count, second_count = (
        forecast(store, trained, issued_at, hours).count() for hours in (1, 2)
    )
    assert second_count == 2 * first_count > 0


def test_forecast_errors_join_observations_to_nearest_forecast_hour(
    spark, odd_dir, trained, tmp_path
):
    store = Store(spark, tmp_path / "store", odd_dir)
    issued_at = datetime(2025, 4, 25)
    with pytest.raises(MissingTableError):
        errors_by_lead_time(store, issued_at)

    connection = connect_duckdb(odd_dir)
    connection.register("forecast", forecast(store, trained, issued_at).toArrow())
    expected = connection.sql(f"""WITH compared AS (
            SELECT date_diff('hour', TIMESTAMP '{issued_at}', forecast_at) AS hours_ahead,
                least(1, greatest(0, 1 - lots_available / total_lots)) AS truth,
                prediction - truth AS miss
            FROM availability JOIN forecast USING (carpark_no)
            WHERE lot_type = 'C' AND lots_available + latitude + longitude IS NOT NULL
                AND observed_at >= forecast_at - INTERVAL 30 MINUTE
                AND observed_at < forecast_at + INTERVAL 30 MINUTE)
        SELECT hours_ahead, count(*) AS sample_count, avg(miss) AS mean_error,
            avg(abs(miss)) AS mean_absolute_error, avg(miss * miss) AS mean_squared_error,
            if(min(truth) < max(truth), 1 - avg(miss * miss) / var_pop(truth), NULL) AS r_squared
        FROM compared GROUP BY hours_ahead""").to_arrow_table()
    assert expected.num_rows > 1
    assert_same_rows(models.forecast_errors(spark, odd_dir).toArrow(), expected)


def test_site_offset_model_fits_residuals_from_most_granular_baseline(
    spark, odd_dir, history
):
    def compute_baselines(pdf: pd.DataFrame) -> pd.Series:
        site_hour_means, site_means = (
            pdf.join(history.groupby(keys)[LABEL].mean().rename("norm"), on=keys)[
                "norm"
            ]
            for keys in (["carpark_no", "hour_of_day"], ["carpark_no"])
        )
        return site_hour_means.fillna(site_means).fillna(history[LABEL].mean())

    test_pdf = build_feature_matrix(
        odd_dir, Period(datetime(2025, 4, 22), datetime(2025, 4, 25))
    )
    model = ReferenceModel(
        history.assign(**{LABEL: history[LABEL] - compute_baselines(history)})
    )
    mse, mae, _ = compute_metrics(
        model, test_pdf.assign(**{LABEL: test_pdf[LABEL] - compute_baselines(test_pdf)})
    )

    terms_df = models.site_offset_model(spark, odd_dir)
    assert_terms_match(terms_df, model)
    assert terms_df.collect()[-1][3:] == pytest.approx(
        (0, len(history), len(test_pdf), mse, mae)
    )


def test_holdout_errors(spark, odd_dir, history):
    test_pdf = build_feature_matrix(
        odd_dir, Period(datetime(2025, 4, 22), datetime(2025, 4, 25))
    )
    model = ReferenceModel(history)

    overall_metrics = models.holdout_job(spark, odd_dir).first()
    assert tuple(overall_metrics) == pytest.approx(
        (*compute_metrics(model, test_pdf), len(test_pdf))
    )

    group_metrics = sorted(
        map(tuple, models.holdout_errors_by_region(spark, odd_dir).collect())
    )
    for actual, (key, group) in zip(
        group_metrics, test_pdf.groupby(["region", "hour_of_day"]), strict=True
    ):
        error = model.predict(group) - group[LABEL]
        expected_metrics = (error.mean(), error.abs().mean(), (error**2).mean())
        assert actual == pytest.approx((*key, len(group), *expected_metrics))


def test_backtest_trains_on_preceding_weeks(spark, odd_dir, whole):
    weeks = whole["observed_at"].dt.to_period("W").dt.start_time.dt.date
    results = sorted(models.weekly_backtest(spark, odd_dir).collect())

    assert [row.week_start for row in results] == sorted(set(weeks))[1:]
    for week, *actual in results:
        train_pdf = whole[weeks < week]
        test_pdf = whole[weeks == week]
        metrics = compute_metrics(ReferenceModel(train_pdf), test_pdf)
        assert actual == pytest.approx([len(train_pdf), len(test_pdf), *metrics])


def test_fits_one_model_per_region(spark, odd_dir, whole):
    terms_df = models.regional_models(spark, odd_dir)
    assert terms_df.count() == 10 * whole["region"].nunique()
    for region, region_pdf in whole.groupby("region"):
        assert_terms_match(
            terms_df.where(terms_df.region == region), ReferenceModel(region_pdf)
        )


def test_penalty_search_cross_validates_with_folds_grouped_by_day(
    spark, odd_dir, whole
):
    folds = (whole["observed_at"] - datetime(1970, 1, 1)).dt.days % 5
    results = models.penalty_search(spark, odd_dir).collect()

    for row in results:
        errors = [
            ReferenceModel(whole[folds != fold], penalty=row.penalty).predict(fold_pdf)
            - fold_pdf[LABEL]
            for fold, fold_pdf in whole.groupby(folds)
        ]
        assert row.sample_count == len(whole)
        assert row.mean_squared_error == pytest.approx(
            (pd.concat(errors) ** 2).mean(), rel=1e-9
        )
        assert row.is_best == (row == min(results, key=lambda r: r.mean_squared_error))


def test_jobs_fail_without_tables_or_rows(spark, odd_dir, empty_dir, store, tmp_path):
    registry = ModelRegistry(spark, tmp_path / "model")
    with pytest.raises(MissingTableError):
        training.train(store, date(2025, 4, 25), registry)
    with pytest.raises(NoRowsError, match="train"):
        training.train(Store(spark, empty_dir), date(2025, 4, 25), registry)
    with pytest.raises(NoRowsError, match="test"):
        training.holdout_metrics(Store(spark, odd_dir), date(2026, 1, 1))
    assert registry.versions() == []


def test_missing_model_raises_before_reading_tables(spark, store, tmp_path):
    with pytest.raises(MissingModelError):
        training.update(
            store, date(2025, 4, 29), ModelRegistry(spark, tmp_path / "none")
        )


@pytest.mark.parametrize(
    "change", [{"kind": "other"}, {"terms": []}, {"days": {"n": 1}}, None]
)
def test_rejects_invalid_model_file(trained, change):
    # Simulate a corrupt model file by overriding a field or truncating the JSON.
    valid_json = (trained.folder / "version-00000001.json").read_text()
    corrupt_json = (
        json.dumps(json.loads(valid_json) | change) if change else valid_json[:50]
    )
    (trained.folder / "version-00000002.json").write_text(corrupt_json)
    with pytest.raises(InvalidModelError):
        trained.load()


def test_save_is_lossless_and_rejects_stale_writes(trained):
    loaded = trained.load()
    resaved = trained.save(replace(loaded, penalty=0.5))
    assert (resaved.model.terms(), resaved.training) == (
        loaded.model.terms(),
        loaded.training,
    )
    assert resaved.days.keys() == loaded.days.keys()
    np.testing.assert_array_equal(resaved.moments.scatter, loaded.moments.scatter)

    with pytest.raises(FileExistsError):
        trained.save(loaded)
    assert trained.load().penalty == 0.5
