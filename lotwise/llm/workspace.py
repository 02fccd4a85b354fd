"""Temporary tables for multi-step operators, stored in the shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from lotwise.llm.documents import limit_arrow_batch_size
from lotwise.sources.files import Location
from lotwise.sources.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    def __init__(self, folder: Location):
        self._tables = (str(folder / str(index)) for index in count())

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, so executor loss doesn't force recomputation."""
        path = next(self._tables)
        df.write.option("parquet.block.size", 2**24).parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace whose tables are deleted on exit.

    Within the context, each step's shuffle files are cleaned up as soon as the step finishes.
    """
    limit_arrow_batch_size(spark)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with create_scratch_folder(spark, "corpus") as folder:
            yield Workspace(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
