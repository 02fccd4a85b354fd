"""Daily pipeline that ingests landed documents and writes the reports."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from lotwise.jobs.ingest import ExtraFields, LoadOutcome, load_feeds
from lotwise.jobs.reports import ReportOutcome, write_reports
from lotwise.sources.store import Store


class DailyRun(NamedTuple):
    loads: list[LoadOutcome]
    reports: list[ReportOutcome]


def run_daily(
    landing_df: DataFrame,
    store: Store,
    output_dir: str,
    run_at: datetime | None = None,
    extra_fields: ExtraFields | None = None,
) -> DailyRun:
    """Append new polls to the store, then rebuild all reports from it.

    If a table fails to load, its outcome records the failure and reports use its existing data.
    """
    load_outcomes = load_feeds(landing_df, store, extra_fields=extra_fields)
    return DailyRun(load_outcomes, write_reports(store, output_dir, run_at))
