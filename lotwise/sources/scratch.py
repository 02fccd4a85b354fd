"""Temporary storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotwise.errors import LotwiseError
from lotwise.sources.files import Location, ScratchFolder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("working_tables", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Create an empty scratch folder that is accessible to all executors."""
    return ScratchFolder.under(
        Location(spark, _get_scratch_root(spark)), f"lotwise-{purpose}"
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet, truncating lineage in a way that survives executor loss.

    Unlike an RDD checkpoint, Parquet supports column pruning and gives accurate size statistics.
    The files are deleted when the enclosing `working_tables` block exits, or at application exit
    if there is none.
    """
    folder = create_scratch_folder(rows.sparkSession, "step")
    if scope := _SCOPE.get():
        scope.enter_context(folder)
    else:
        folder.remove_at_exit()
    return _write_and_read(rows, folder / "rows")


@contextmanager
def working_tables() -> Iterator[None]:
    """Delete the tables materialised in this block on exit, e.g. after each micro-batch."""
    with ExitStack() as scope:
        token = _SCOPE.set(scope)
        scope.callback(_SCOPE.reset, token)
        yield


@contextmanager
def staged(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Materialise `rows` until the block exits. Set `partition_by` to enable partition pruning."""
    with create_scratch_folder(rows.sparkSession, "step") as folder:
        yield _write_and_read(rows, folder / "rows", partition_by)


def _write_and_read(
    rows: DataFrame, path: Location, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(str(path), partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise LotwiseError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = ScratchFolder.under(
        Location(spark, Path(tempfile.gettempdir()).as_uri()), "lotwise"
    )
    folder.remove_at_exit()
    sc.setCheckpointDir(str(folder))
    return sc.getCheckpointDir()
