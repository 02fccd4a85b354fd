"""Streaming ingestion of feed documents from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotwise.jobs.ingest import ExtraFields, load_feeds, raise_on_error
from lotwise.sources.files import Location
from lotwise.sources.schemas import LANDING_SCHEMA
from lotwise.sources.store import Store
from lotwise.streaming.runner import HOURLY_TRIGGER, Pace, start


def start_ingest(
    landing_path: str,
    store: Store,
    trigger_config: Pace = HOURLY_TRIGGER,
    file_format: str = "parquet",
    extra_fields: ExtraFields | None = None,
) -> StreamingQuery:
    """Stream documents from `landing_path` into the seven feed tables, exactly once.

    Each table's ledger records the documents already loaded. This deduplicates both replayed
    micro-batches and documents redelivered months later, without unbounded streaming state.
    If a table write fails, the query stops so that the micro-batch is retried on restart.
    """
    source = Location(store.spark, str(landing_path))
    landing_stream = (
        store.spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", trigger_config.max_files)
        .format(file_format)
        .load(source.as_pattern() if source.is_file() else str(source))
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        raise_on_error(load_feeds(batch_df, store, extra_fields=extra_fields))

    return start(landing_stream, load_batch, store.root, "ingest", trigger_config)
