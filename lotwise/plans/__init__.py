"""Named queries. Each takes a SparkSession and a store directory, and returns a DataFrame.

Queries compose the sources, operators and jobs with standard parameters. Any writes go to a new
directory under `spark.checkpoint.dir`, never to the input directory.

`sql/` contains brute-force DuckDB reference implementations of most queries.
"""

from __future__ import annotations

from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from lotwise.sources.landing import read_landing
from lotwise.sources.scratch import create_scratch_folder
from lotwise.sources.store import Store

LANDING_FILE = "feed_polls.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Store(spark, data_dir).read(name)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, f"{data_dir}/{LANDING_FILE}")


def create_scratch_store(spark: SparkSession, history: str | None = None) -> Store:
    """Create a scratch store that is either empty or extends the tables in `history`."""
    return Store(spark, str(create_scratch_folder(spark, "store")), history)


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL, expanding each `$other` to that file's SQL as a subquery."""
    template = Template((resources.files(__name__) / "sql" / f"{name}.sql").read_text())
    subqueries = {
        identifier: f"(\n{load_expected_sql(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
