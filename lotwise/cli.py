"""Run the parking jobs from a shell or a scheduler."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.errors import LotwiseError
from lotwise.jobs import forecasting, ingest, reports, training
from lotwise.jobs.adhoc import run_sql
from lotwise.jobs.daily import run_daily
from lotwise.model.linear import DEFAULT_PENALTY
from lotwise.model.registry import ModelRegistry
from lotwise.plans.catalog import QUERIES
from lotwise.session import build_session
from lotwise.sources.landing import read_landing
from lotwise.sources.schemas import TABLES
from lotwise.sources.store import Store
from lotwise.streaming import live
from lotwise.streaming.alerts import start_alerts
from lotwise.streaming.ingest import start_ingest
from lotwise.streaming.models import start_learning, start_scoring
from lotwise.streaming.runner import Pace

log = logging.getLogger("lotwise")

MAX_DISPLAY_ROWS = 50


def load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new documents from the landing zone."""
    landing_df = _read_landing(spark, args)
    store = _store(spark, args)
    outcomes = ingest.load_feeds(
        landing_df, store, args.feeds, _get_extra_fields(args), args.overwrite
    )
    _write_or_show(ingest.build_load_report(spark, outcomes), args.out)
    ingest.raise_on_error(outcomes)


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate all landed documents and quarantine the invalid ones."""
    return ingest.validate_feeds(_read_landing(spark, args), _store(spark, args))


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the report table for each dashboard chart."""
    return reports.build_report_listing(
        spark, reports.write_reports(_store(spark, args), args.reports)
    )


def daily(spark: SparkSession, args: Namespace) -> None:
    """Load new polls, then write all reports."""
    job_args = (_read_landing(spark, args), _store(spark, args), args.reports)
    result = run_daily(*job_args, extra_fields=_get_extra_fields(args))
    _write_or_show(ingest.build_load_report(spark, result.loads), out=None)
    _write_or_show(reports.build_report_listing(spark, result.reports), args.out)
    ingest.raise_on_error(result.loads)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a model on data up to three days before the given date."""
    job_args = (
        _store(spark, args),
        args.date,
        _create_registry(spark, args),
        args.penalty,
    )
    if args.max_passes:
        saved_model, _ = training.train_by_passes(*job_args, args.max_passes)
    else:
        saved_model = training.train(*job_args)
    return training.model_terms(spark, saved_model)


def train_from_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save an initial model using only landed documents."""
    saved_model = training.train_from_feeds(
        _read_landing(spark, args), _create_registry(spark, args), args.penalty
    )
    return training.model_terms(spark, saved_model)


def update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally train the saved model on the week before the given date, or on a date range."""
    outcome = training.update(
        _store(spark, args),
        args.date,
        _create_registry(spark, args),
        args.first_day,
        args.last_day,
        args.favour_recent,
    )
    return training.model_terms(spark, outcome.saved).withColumn(
        "status", F.lit(outcome.status)
    )


def holdout(spark: SparkSession, args: Namespace) -> DataFrame:
    """Hold out the three days before the given date and evaluate a model trained on earlier data."""
    return training.holdout_metrics(_store(spark, args), args.date, args.penalty)


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score all observations after the saved model's training period."""
    return training.predict(_store(spark, args), _create_registry(spark, args))


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast and store each site's free lots for every hour after the issue time."""
    return forecasting.forecast(
        _store(spark, args), _create_registry(spark, args), args.at, args.hours
    )


def forecast_errors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the stored forecast for an issue time against actuals, by lead time in hours."""
    return forecasting.errors_by_lead_time(_store(spark, args), args.at)


def train_site_offsets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, save and evaluate a model of the residuals from each site's hourly baseline."""
    return training.train_site_offsets(
        _store(spark, args), args.date, args.model, args.penalty
    )


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the stored tables."""
    return run_sql(_store(spark, args), args.statement, dict(args.set))


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against the store."""
    return QUERIES[args.name](spark, args.store)


def stream_load(spark: SparkSession, args: Namespace) -> None:
    """Stream documents from the landing zone into the store."""
    job_args = (args.landing, _store(spark, args), _get_pace(args), args.format)
    start_ingest(*job_args, _get_extra_fields(args)).awaitTermination()


def stream_table(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming query that maintains a live table."""
    live.LIVE_TABLES[args.table].start(
        _store(spark, args), _get_pace(args)
    ).awaitTermination()


def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Continuously update the alerts for full car parks near incidents."""
    start_alerts(_store(spark, args), _get_pace(args)).awaitTermination()


def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score each observation as it arrives."""
    start_scoring(
        _store(spark, args), _create_registry(spark, args), _get_pace(args)
    ).awaitTermination()


def stream_learning(spark: SparkSession, args: Namespace) -> None:
    """Incrementally train the saved model on incoming observations."""
    start_learning(
        _store(spark, args), _create_registry(spark, args), _get_pace(args)
    ).awaitTermination()


def _store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.history)


def _read_landing(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_landing(spark, args.landing, args.format)


def _create_registry(spark: SparkSession, args: Namespace) -> ModelRegistry:
    return ModelRegistry(spark, args.model)


def _get_extra_fields(args: Namespace) -> ingest.ExtraFields:
    return dict.fromkeys(TABLES, dict(args.keep))


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _get_pace(args: Namespace) -> Pace:
    return Pace(None if args.catch_up else timedelta(minutes=args.minutes))


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return key, value


_DATE_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_KEY_VALUE_OPTIONS = {"type": _assignment, "action": "append", "default": []}
_ARGUMENTS = {
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--history": {
        "help": "read-only folder of earlier NAME.parquet tables to continue"
    },
    "--landing": {"required": True, "help": "file or folder of landed responses"},
    "--format": {"default": "parquet", "choices": ("parquet", "orc", "json")},
    "--feeds": {"nargs": "+", "default": TABLES, "choices": TABLES},
    "--keep": {
        **_KEY_VALUE_OPTIONS,
        "metavar": "COLUMN=FIELD",
        "help": "store a further record field",
    },
    "--overwrite": {"action": "store_true", "help": "replace the tables, don't append"},
    "--reports": {
        "required": True,
        "help": "folder that gets a subfolder for each run",
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--date": {**_DATE_OPTIONS, "required": True},
    "--at": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "local issue time",
    },
    "--hours": {"type": int, "default": forecasting.HOURS_PER_WEEK},
    "--first-day": _DATE_OPTIONS,
    "--last-day": _DATE_OPTIONS,
    "--favour-recent": {
        "action": "store_true",
        "help": "nudge the coefficients, don't refit",
    },
    "--penalty": {"type": float, "default": DEFAULT_PENALTY},
    "--max-passes": {"type": int, "help": "train by descent within this many passes"},
    "--set": {
        **_KEY_VALUE_OPTIONS,
        "metavar": "NAME=VALUE",
        "help": "text for the parameter :NAME",
    },
    "--minutes": {"type": float, "default": 60, "help": "time between batches"},
    "--catch-up": {
        "action": "store_true",
        "help": "stop once all present input is done",
    },
    "--out": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "statement": {},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "table": {"choices": sorted(live.LIVE_TABLES)},
}

_STORE_ARGS = ("--store", "--history")
_LANDING_ARGS = ("--landing", "--format")
_PACE_ARGS = ("--minutes", "--catch-up")
_COMMANDS: dict[
    Callable[[SparkSession, Namespace], DataFrame | None], Sequence[str]
] = {
    load: (*_LANDING_ARGS, *_STORE_ARGS, "--feeds", "--keep", "--overwrite", "--out"),
    validate: (*_LANDING_ARGS, *_STORE_ARGS, "--out"),
    report: (*_STORE_ARGS, "--reports", "--out"),
    daily: (*_LANDING_ARGS, *_STORE_ARGS, "--keep", "--reports", "--out"),
    train: (*_STORE_ARGS, "--model", "--date", "--penalty", "--max-passes", "--out"),
    train_from_feeds: (*_LANDING_ARGS, "--model", "--penalty", "--out"),
    update: (
        *_STORE_ARGS,
        "--model",
        "--date",
        "--first-day",
        "--last-day",
        "--favour-recent",
        "--out",
    ),
    holdout: (*_STORE_ARGS, "--date", "--penalty", "--out"),
    predict: (*_STORE_ARGS, "--model", "--out"),
    forecast: (*_STORE_ARGS, "--model", "--at", "--hours", "--out"),
    forecast_errors: (*_STORE_ARGS, "--at", "--out"),
    train_site_offsets: (*_STORE_ARGS, "--model", "--date", "--penalty", "--out"),
    sql: ("statement", *_STORE_ARGS, "--set", "--out"),
    query: ("name", "--store", "--out"),
    stream_load: (*_LANDING_ARGS, *_STORE_ARGS, "--keep", *_PACE_ARGS),
    stream_table: ("table", *_STORE_ARGS, *_PACE_ARGS),
    stream_alerts: (*_STORE_ARGS, *_PACE_ARGS),
    stream_scores: (*_STORE_ARGS, "--model", *_PACE_ARGS),
    stream_learning: (*_STORE_ARGS, "--model", *_PACE_ARGS),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("lotwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if the job raises `LotwiseError`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(), args)
    except LotwiseError as error:
        log.error("%s", error)
        return 1
    if result_df is not None:
        _write_or_show(result_df, args.out)
    return 0
