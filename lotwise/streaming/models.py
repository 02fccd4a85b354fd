"""Streaming inference and incremental model training on the observation stream."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotwise.errors import InvalidModelError
from lotwise.functions.geodesy import COORDINATE_COLUMNS
from lotwise.functions.times import interval_sql, time_bucket_sql
from lotwise.model.moments import DailySummary, apply_shared_rate, summarise_days
from lotwise.model.registry import ModelRegistry, SavedModel
from lotwise.operators.cleaning import FEATURE_INPUTS, filter_valid_rows
from lotwise.operators.features import (
    DEFAULT_RULES,
    ID_COLUMNS,
    LABEL,
    enrich,
    prepare_model_rows,
)
from lotwise.operators.sites import get_gauge_positions
from lotwise.periods import WEEK, Period, PeriodSet, get_distinct_days, start_of_day
from lotwise.sources.inputs import load_feature_inputs
from lotwise.sources.scratch import materialise
from lotwise.sources.small import create_local_df
from lotwise.sources.store import Store
from lotwise.streaming.runner import AVAILABLE_NOW_TRIGGER, Pace, start

SCORES_TABLE = "scores"
_SCORES_SCHEMA = f"""row_ord BIGINT, carpark_no STRING, observed_at TIMESTAMP_NTZ,
                     {LABEL} DOUBLE, prediction DOUBLE"""


def start_scoring(
    store: Store, registry: ModelRegistry, pace: Pace = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a streaming query that scores observations and appends them to the scores table.

    Missing prices are imputed with the model's stored mean, so predictions don't depend on batch
    boundaries. Each micro-batch reads feature inputs only for the surrounding days. The model and
    the historical gauge positions are loaded once at startup.
    """
    model = registry.load().model
    store.require(FEATURE_INPUTS)
    gauge_positions = materialise(
        get_gauge_positions(store.read("rainfall")).selectExpr(
            "station_id", *COORDINATE_COLUMNS, "first_read_at AS read_at"
        )
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = get_distinct_days(batch_df, "observed_at")
        if not days:
            return
        tables = load_feature_inputs(store, PeriodSet.of(days)) | {
            "availability": batch_df
        }
        tables["rainfall"] = tables["rainfall"].unionByName(
            gauge_positions, allowMissingColumns=True
        )
        scored = model.score(prepare_model_rows(enrich(tables), model.usual_rate))
        scores = scored.select(*ID_COLUMNS, LABEL, "prediction")
        store.write(SCORES_TABLE, scores, label=f"stream_{batch_id}")

    return start(
        _stream_observations(store, pace), score_batch, store.root, SCORES_TABLE, pace
    )


def read_scores(store: Store) -> DataFrame:
    """Read the scores as of the last committed batch, or an empty DataFrame if there is none."""
    if store.exists(SCORES_TABLE):
        return store.read(SCORES_TABLE)
    return create_local_df(store.spark, [], _SCORES_SCHEMA)


def start_learning(
    store: Store, registry: ModelRegistry, pace: Pace = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Incrementally update the saved model, by week, with observations after its training period.

    A late row updates its day's statistics and its week's mean price without rescanning the week.
    The batch ID is saved in the same file as the coefficients, so replayed micro-batches are
    skipped. A day summarised by a batch job may already include the row, so that day is recomputed
    from the store to avoid double counting.
    """
    initial_model = registry.load()
    store.require(FEATURE_INPUTS)

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        saved_model = registry.load()
        if saved_model.lineage != initial_model.lineage:
            raise InvalidModelError(
                "the model was trained anew; start the stream again"
            )
        if batch_id <= saved_model.stream_batch:
            return
        updated_days = _compute_updated_days(batch_df, store, saved_model)
        if not updated_days:
            return
        saved_model = replace(
            saved_model,
            days={**saved_model.days, **updated_days},
            stream_batch=batch_id,
        )
        for week in {get_week_period(day, saved_model) for day in updated_days}:
            saved_model = saved_model.replacing(
                week, apply_shared_rate(saved_model.days_of(week))
            )
        registry.save(saved_model.refitted())

    observations = _stream_observations(store, pace).filter(
        initial_model.after_training.holds("observed_at")
    )
    return start(
        observations, update_model, registry.folder, initial_model.lineage, pace
    )


def _stream_observations(store: Store, pace: Pace) -> DataFrame:
    return filter_valid_rows(
        "availability", store.stream("availability", pace.max_files)
    )


def get_week_period(day: date, saved_model: SavedModel) -> Period:
    """Return the week containing `day`, aligned to the end of the model's training period."""
    start = (
        saved_model.training.end
        + (start_of_day(day) - saved_model.training.end) // WEEK * WEEK
    )
    return Period(start, start + WEEK)


def _compute_updated_days(
    batch_df: DataFrame, store: Store, saved_model: SavedModel
) -> dict[date, DailySummary]:
    """Compute updated summaries for all days in the micro-batch in a single pass."""
    affected_days = {
        period.start.date(): period
        for period in get_distinct_days(batch_df, "observed_at")
    }
    if not affected_days:
        return {}
    existing = {
        day: saved_model.days.get(day, DailySummary(is_streamed=True))
        for day in affected_days
    }
    days_to_recompute = PeriodSet.of(
        affected_days[day] for day, stats in existing.items() if not stats.is_streamed
    )
    if days_to_recompute.parts:
        stored_df = store.read("availability", days_to_recompute).select(
            batch_df.columns
        )
        batch_df = batch_df.filter(~days_to_recompute.holds("observed_at")).unionByName(
            stored_df
        )

    origin = saved_model.training.end
    tables = load_feature_inputs(
        store, PeriodSet.of(get_week_period(day, saved_model) for day in affected_days)
    )
    week_sql = time_bucket_sql("observed_at", WEEK, origin)
    tables["availability"] = batch_df.selectExpr("*", f"{week_sql} AS week")
    tables["rainfall"] = _explode_readings_by_week(tables["rainfall"], origin)
    return {
        day: (
            replace(existing[day], summary=existing[day].summary + stats.summary)
            if existing[day].is_streamed
            else stats
        )
        for day, stats in summarise_days(enrich(tables, scope=["week"])).items()
    }


def _explode_readings_by_week(rainfall: DataFrame, origin: datetime) -> DataFrame:
    """Explode each reading into one row per `week` whose padded time range contains it.

    Each week then uses only the gauge positions in its own range, matching the weekly batch job.
    """
    pad_before, pad_after = DEFAULT_RULES.padding
    first_week = time_bucket_sql(f"read_at - {interval_sql(pad_after)}", WEEK, origin)
    last_week = time_bucket_sql(f"read_at + {interval_sql(pad_before)}", WEEK, origin)
    return rainfall.selectExpr(
        "*", f"explode(sequence({first_week}, {last_week})) AS week"
    )
