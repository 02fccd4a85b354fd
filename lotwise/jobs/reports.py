"""Report tables for the dashboard charts, and the job that writes them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwise.model import evaluation
from lotwise.operators import rankings, trends
from lotwise.operators.correlations import compute_joined_correlation_matrix
from lotwise.operators.distributions import (
    count_values,
    compute_histogram,
    estimate_kernel_density,
    compute_value_shares,
)
from lotwise.operators.features import LABEL, enrich
from lotwise.operators.neighbours import with_nearest_distance
from lotwise.operators.sites import get_first_listings, get_located_rows
from lotwise.parallel import run_concurrently
from lotwise.sources.files import Location, ScratchFolder
from lotwise.sources.inputs import load_feature_inputs
from lotwise.sources.schemas import TABLES
from lotwise.sources.scratch import materialise, working_tables
from lotwise.sources.small import create_local_df
from lotwise.sources.store import Store

log = logging.getLogger(__name__)

# List the slowest reports first so that they run concurrently with the rest.
REPORTS = (
    "feature_correlations",
    "nearest_histogram",
    "rate_correlations",
    "top_available",
    "top_utilised",
    "regional_trend",
    "snapshot_sizes",
    "region_share",
    "rate_capacity_points",
    "rate_histogram",
    "rate_density",
    "latest_rainfall",
    "incident_type_share",
    "attraction_type_counts",
    "map_markers",
    "mean_by_label",
)


class Dashboard:
    """Builds reports from a store. Each name in `REPORTS` is a method of this class."""

    def __init__(self, store: Store):
        self._store = store
        self._read = store.read

    def top_available(self) -> DataFrame:
        return rankings.top_available(self._read("availability"), self._read("tariffs"))

    def top_utilised(self) -> DataFrame:
        return rankings.top_utilised(self._read("availability"), self._read("tariffs"))

    def latest_rainfall(self) -> DataFrame:
        return rankings.latest_rainfall(self._read("rainfall"))

    def map_markers(self) -> DataFrame:
        return rankings.map_markers(self.top_available())

    def mean_by_label(self) -> DataFrame:
        return rankings.compute_bar_heights(self.ranking_charts())

    def ranking_charts(self) -> dict[str, DataFrame]:
        return {
            "top_available": self.top_available(),
            "top_utilised": self.top_utilised(),
            "latest_rainfall": self.latest_rainfall(),
        }

    def regional_trend(self) -> DataFrame:
        return trends.regional_trend(self._read("availability")).drop("n_rows")

    def snapshot_sizes(self) -> DataFrame:
        return trends.snapshot_sizes(self._read("availability"))

    def region_share(self) -> DataFrame:
        return trends.region_share(self._read("availability"))

    def incident_type_share(self) -> DataFrame:
        return compute_value_shares(
            rankings.get_latest_incidents(self._read("incidents")), "incident_type"
        )

    def attraction_type_counts(self) -> DataFrame:
        return count_values(
            rankings.get_attraction_sample(self._read("attractions")), "attraction_type"
        )

    def rate_capacity_points(self) -> DataFrame:
        capacity_expr = "double(park_capacity) AS park_capacity"
        return self._read("tariffs").selectExpr(
            "row_ord", "carpark_no", "weekday_rate", capacity_expr, "veh_cat"
        )

    def rate_histogram(self) -> DataFrame:
        return compute_histogram(self._read("tariffs"), "weekday_rate")

    def rate_density(self) -> DataFrame:
        density_df = estimate_kernel_density(self._read("tariffs"), "weekday_rate")
        return density_df.withColumnRenamed("value", "rate")

    def nearest_histogram(self) -> DataFrame:
        """Return a histogram of nearest-site distances, weighted by geolocated tariff rows per site."""
        tariffs = self._read("tariffs")
        sites = materialise(get_first_listings(tariffs))
        weights = count_values(get_located_rows(tariffs), "carpark_no")
        distances = with_nearest_distance(sites).join(weights, "carpark_no")
        weighted_distances = materialise(distances.select("nearest_m", "n_rows"))
        return compute_histogram(weighted_distances, "nearest_m", weight="n_rows")

    def rate_correlations(self) -> DataFrame:
        return compute_joined_correlation_matrix(
            "carpark_no",
            self._read("tariffs").select("carpark_no", "weekday_rate", "park_capacity"),
            self._read("season_tariffs").select("carpark_no", "monthly_rate"),
            self._read("availability").select("carpark_no", "lots_available"),
        )

    def feature_correlations(self) -> DataFrame:
        enriched_df = enrich(load_feature_inputs(self._store), context=["is_traffic"])
        columns = ("is_traffic", "total_lots", "parking_rate", LABEL)
        return evaluation.feature_correlations(enriched_df, columns)


@dataclass(frozen=True)
class ReportOutcome:
    report: str
    status: str
    n_rows: int
    location: str | None


@working_tables()
def write_reports(
    store: Store,
    output: str,
    run_at: datetime | None = None,
    reports: Sequence[str] = REPORTS,
) -> list[ReportOutcome]:
    """Write each non-empty report as Parquet to a new folder named after the run timestamp.

    Output from earlier runs is not modified. Raises if any report fails.
    """
    store.require(TABLES)
    run_dir = (
        Location(store.spark, str(output))
        / f"{run_at or datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
    )
    run_dir.make_folder()
    dashboard = Dashboard(store)

    def write_report(report: str) -> ReportOutcome:
        with ScratchFolder.under(run_dir, "_pending") as staging_dir:
            n_rows = (staging_dir / report).write_parquet(getattr(dashboard, report)())
            log.info("%s has %d rows", report, n_rows)
            if not n_rows:
                return ReportOutcome(report, "empty", 0, None)
            (staging_dir / report).publish_as(run_dir / report)
        return ReportOutcome(report, "written", n_rows, str(run_dir / report))

    # Cache the small ranking tables, which Spark reuses for the reports derived from them.
    cached_rankings = [
        ranking_df.persist() for ranking_df in dashboard.ranking_charts().values()
    ]
    try:
        return run_concurrently(
            store.spark, [partial(write_report, report) for report in reports]
        )
    finally:
        for ranking_df in cached_rankings:
            ranking_df.unpersist()


def build_report_listing(
    spark: SparkSession, outcomes: Sequence[ReportOutcome]
) -> DataFrame:
    schema = "report STRING, status STRING, n_rows BIGINT, location STRING"
    return create_local_df(spark, map(vars, outcomes), schema)
