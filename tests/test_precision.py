"""Test that standard deviations and correlations are numerically stable for very large means."""

from datetime import timedelta

import numpy as np
import pytest

from lotwise.plans.catalog import QUERIES
from tests.builders import NOON, write_tables

EXTRA_LOTS, RATES = [0, 1, 2], [0.5, 0.7, 1.5]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    sites = [{"carpark_no": code} for code in "ABC"]
    tariffs = [
        site | {"park_capacity": 10**9 + extra_lots, "weekday_rate": rate}
        for site, extra_lots, rate in zip(sites, EXTRA_LOTS, RATES)
    ]
    observations = [
        site | {"observed_at": NOON + timedelta(days)}
        for site in sites
        for days in (0, 1)
    ]
    tables = {
        "tariffs": tariffs,
        "season_tariffs": sites,
        "availability": observations * 50,
    }
    return write_tables(tmp_path_factory.mktemp("large"), **tables)


@pytest.mark.parametrize(
    ("query", "pair"),
    [
        ("rate_correlations", ("park_capacity", "weekday_rate")),
        ("feature_correlations", ("total_lots", "parking_rate")),
    ],
)
def test_correlation_is_stable_under_large_offset(spark, folder, query, pair):
    correlations = {
        row[:2]: row.correlation for row in QUERIES[query](spark, folder).collect()
    }
    assert correlations[pair] == pytest.approx(
        np.corrcoef(EXTRA_LOTS, RATES)[0, 1], abs=1e-6
    )


def test_feature_scale_is_stable_under_large_offset(spark, folder):
    term = QUERIES["train_job"](spark, folder).filter("term = 'total_lots'").first()
    assert term.scale == pytest.approx(np.std(EXTRA_LOTS), abs=1e-6)
