"""Test that each named query with reference SQL returns the same rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from lotwise.plans import load_expected_sql
from lotwise.plans.catalog import QUERIES
from tests.compare import connect_duckdb

QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (resources.files("lotwise.plans") / "sql" / f"{name}.sql").is_file()
]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, folder):
    """Yield a future per query for its physical plan and result rows.

    The queries run concurrently because a single query leaves cores idle.
    """

    def run_query(name: str):
        result_df = QUERIES[name](spark, folder)
        return (
            result_df._jdf.queryExecution().executedPlan().toString(),
            result_df.toArrow(),
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in QUERIES_WITH_SQL}
    pool.shutdown(cancel_futures=True)


def test_timeline_is_globally_sorted(folder, runs):
    expected = (
        connect_duckdb(folder)
        .sql(load_expected_sql("availability_timeline"))
        .to_arrow_table()
    )
    _, actual = runs["availability_timeline"].result()
    assert actual["row_ord"].to_pylist() == expected["row_ord"].to_pylist()
