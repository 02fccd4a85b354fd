"""Trigger configuration and startup for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotwise.sources.files import Location
from lotwise.sources.scratch import working_tables


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    `every` is the processing-time interval. If it is None, the query processes all available data
    and stops. `max_files` sets `maxFilesPerTrigger`, splitting a backlog into bounded batches.
    """

    every: timedelta | None = None
    max_files: int = 10_000


AVAILABLE_NOW_TRIGGER = Pace()
HOURLY_TRIGGER = Pace(timedelta(hours=1))


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: Location,
    name: str,
    trigger_config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    After a restart, the last micro-batch may be replayed with the same ID. The checkpoint is
    stored in `output_dir` alongside the results, so the batch IDs recorded with them always belong
    to this checkpoint. Materialised tables are deleted after each micro-batch.
    """
    if trigger_config.every is None:
        trigger_kwargs = {"availableNow": True}
    else:
        trigger_kwargs = {
            "processingTime": f"{trigger_config.every.total_seconds():.3f} seconds"
        }
    return (
        stream_df.writeStream.foreachBatch(working_tables()(process_batch))
        .outputMode(output_mode)
        .option("checkpointLocation", str(output_dir / "_checkpoints" / name))
        .trigger(**trigger_kwargs)
        .start()
    )
