"""Tests for the report jobs, chart statistics and approximate aggregations."""

import os
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from lotwise.jobs.reports import write_reports
from lotwise.operators import sketches, trends
from lotwise.operators.correlations import compute_joined_correlation_matrix
from lotwise.operators.distributions import compute_histogram, estimate_kernel_density
from lotwise.plans import LANDING_FILE, load_expected_sql, feeds, occupancy, reports
from lotwise.sources.store import Store
from tests import plain_feeds
from tests.builders import write_tables
from tests.compare import connect_duckdb


def test_daily_trend_counts_stored_and_new_observations(spark, data_dir):
    documents_by_poll_id = {
        d["poll_id"]: d
        for d in pq.read_table(Path(data_dir) / LANDING_FILE).to_pylist()
    }
    polls = [
        document
        for document in documents_by_poll_id.values()
        if document["feed"] == "availability"
    ]
    rows = [row for document in polls for row in plain_feeds.extract_rows(document)]
    rows += pq.read_table(Path(data_dir) / "availability.parquet").to_pylist()

    actual_counts = Counter()
    for row in feeds.daily_run(spark, data_dir).collect():
        actual_counts[row.observed_at] += row.n_rows

    assert actual_counts == Counter(
        row["observed_at"] for row in rows if row["observed_at"]
    )


def test_skips_empty_reports_and_preserves_earlier_runs(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path / "store", rainfall=[{}]))
    for day in (1, 2):
        empty_report, written_report = write_reports(
            store,
            tmp_path / "out",
            datetime(2025, 5, day),
            ["region_share", "latest_rainfall"],
        )
    assert (empty_report.status, empty_report.n_rows, empty_report.location) == (
        "empty",
        0,
        None,
    )
    assert written_report.location.endswith("20250502_000000_000000/latest_rainfall")
    assert [os.listdir(run_dir) for run_dir in (tmp_path / "out").iterdir()] == [
        ["latest_rainfall"]
    ] * 2


def test_failing_report_raises(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path / "store"))
    store.write("season_tariffs", spark.range(1), overwrite=True)
    with pytest.raises(AnalysisException):
        write_reports(store, tmp_path / "out", reports=["rate_correlations"])


def test_constant_column_has_histogram_but_no_density_estimate(spark):
    constant_df = spark.range(4).selectExpr("if(id = 0, NULL, -2) AS v")
    bins = sorted(compute_histogram(constant_df, "v", bins=2).collect())
    assert bins == [(1, -2.5, -2.0, 0), (2, -2.0, -1.5, 3)]
    assert estimate_kernel_density(constant_df, "v").isEmpty()


def test_joined_correlation_matrix_matches_materialised_join(spark):
    left_df = spark.range(40).selectExpr(
        "id % 5 AS key",
        "nullif(id % 7, 0) AS a",
        "if(id % 7 = 0, id, 0.1D) AS b",
        "int(NULL) AS c",
    )
    right_df = spark.range(30).selectExpr(
        "id * id % 6 AS key", "nullif(id % 4, 3) AS d"
    )

    matrix = compute_joined_correlation_matrix("key", left_df, right_df).collect()

    joined_pdf = left_df.join(right_df, "key").toPandas().astype(float)
    for x, y, n_rows, correlation in matrix:
        assert n_rows == (joined_pdf[x] + joined_pdf[y]).count()
        if correlation is not None:
            assert correlation == pytest.approx(joined_pdf[x].corr(joined_pdf[y]))
    undefined_pairs = {
        row.var_x + row.var_y for row in matrix if row.correlation is None
    }
    assert undefined_pairs == {"ab", "ba", "ac", "ca", "bc", "cb", "cc", "cd", "dc"}


def test_rejects_unknown_region(spark, empty_dir):
    with pytest.raises(ValueError, match="Central"):
        trends.compute_region_trend(
            Store(spark, empty_dir).read("availability"), "central"
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, larger_data_dir):
    utilisation = connect_duckdb(larger_data_dir).sql(
        f"""SELECT region, hour(label.observed_at) AS hour, utilisation_rate
            FROM ({load_expected_sql("utilisation_label")}) AS label
            JOIN ({load_expected_sql("regional_observations")}) USING (row_ord)"""
    )
    groups = utilisation.df().groupby(["region", "hour"])["utilisation_rate"]
    estimates = sorted(
        occupancy.approx_utilisation_quantiles(spark, larger_data_dir).collect()
    )

    for row, (key, rates) in zip(estimates, groups, strict=True):
        assert row[:3] == (*key, len(rates))
        for q, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            assert (rates < estimate).sum() <= (q + 0.002) * len(rates) + 1
            assert (rates <= estimate).sum() >= (q - 0.002) * len(rates) - 1


def test_approx_distinct_sites_is_within_tolerance_and_ignores_duplicates(spark):
    observations_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id = 0, '', string(id % 150000)) AS carpark_no",
        "TIMESTAMP_NTZ '2025-03-30' + make_dt_interval(ceil(id / 100000)) AS observed_at",
    )
    exact_counts = {
        ("day", "03-30"): 1,
        ("day", "03-31"): 100_000,
        ("day", "04-01"): 99_999,
        ("week", "03-24"): 1,
        ("week", "03-31"): 150_000,
        ("month", "03-01"): 100_001,
        ("month", "04-01"): 99_999,
    }

    def estimate_counts(df) -> dict:
        rows = sketches.estimate_distinct_sites(df).collect()
        return {
            (row.grain, f"{row.period_start:%m-%d}"): row.approx_sites for row in rows
        }

    assert estimate_counts(observations_df) == pytest.approx(exact_counts, rel=0.03)
    assert estimate_counts(
        observations_df.union(observations_df).repartition(5)
    ) == estimate_counts(observations_df)


def test_approx_distinct_sites_is_exact_at_low_cardinality_for_each_grain(
    spark, odd_dir
):
    expected = connect_duckdb(odd_dir).sql(
        """SELECT grain, date_trunc(grain, observed_at)::DATE, count(*), count(DISTINCT carpark_no)
           FROM availability, unnest(['day', 'week', 'month']) AS grains(grain)
           WHERE observed_at IS NOT NULL AND carpark_no IS NOT NULL GROUP BY ALL"""
    )
    actual = occupancy.approx_daily_sites(spark, odd_dir).collect()
    assert sorted(actual) == sorted(expected.fetchall())


def test_finds_frequent_sites_in_long_tailed_data(spark, empty_dir):
    carpark_no_expr = """CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 300 IN (1, 2, 4) THEN ''
                   WHEN id % 300 = 5 THEN 'busy' ELSE string(id) END AS carpark_no"""
    frequent_sites = sketches.find_frequent_sites(
        spark.range(0, 300_000, 1, 8).selectExpr(carpark_no_expr)
    ).collect()

    estimates = {row.carpark_no: row.approx_rows for row in frequent_sites}
    assert estimates == pytest.approx({"flood": 100_000, "": 3_000}, abs=300)
    assert Counter(row.total_rows for row in frequent_sites) == {300_000: 2}
    assert occupancy.approx_frequent_sites(spark, empty_dir).collect() == []
