"""Find repeated windows in a corpus by shuffling identical windows into bounded-size buckets.

Chunks are shuffled once, keyed by their anchors (minimisers). To handle skew, a preliminary pass
measures the size of every slot. Chunks in hot slots, typically boilerplate, are processed
separately: an aggregation resolves exact duplicates, and the distinct chunks are split again using
longer, more selective anchors. The longest anchor is the window itself, so no skew remains after
the final round.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    segment_ids_at,
    segment_ids,
)
from lotwise.llm.documents import (
    KEY_COLUMNS,
    Kernel,
    left_join_on_key,
    make_text_udf,
    row_key,
    unique_column_name,
    sanitise_text,
    with_struct_fields,
)
from lotwise.llm.stretches import (
    BUCKET_SIZE_SCHEMA,
    SHUFFLE_BLOCK_SCHEMA,
    SLOTS_PER_BUCKET,
    CHUNK_SCHEMA,
    Chunker,
    expansion_factor,
    iter_shards,
)
from lotwise.llm.texts import TextBatch, WordBatch
from lotwise.llm.workspace import Workspace, workspace
from lotwise.operators.joins import lookup
from lotwise.sources.scratch import materialise

BUCKET_BYTES = 2**24
_SPAN_SCHEMA = "rank LONG, variant LONG, span LONG"
_SHARD_BYTES = 2**19
_MIN_HOT_SLOT_BYTES = 2**19


@dataclass(frozen=True)
class WindowConfig:
    """Defines the sliding window and which of its occurrences are removed.

    `anchors` lists the anchor lengths to try, in ascending order and all less than `width`. `find`
    takes a shard and returns the start positions of the windows to remove, as unit offsets into
    its concatenated chunks. `keeps_first` controls whether occurrences in the document with the
    smallest id are kept.
    """

    split: Callable[[pa.Array], TextBatch | WordBatch]
    width: int
    anchors: tuple[int, ...]
    find: Callable[[pa.RecordBatch, int], np.ndarray]
    keeps_first: bool


def remove_repeats(
    docs: DataFrame,
    config: WindowConfig,
    kernel: Kernel,
    schema: str,
    bucket_bytes: int,
) -> DataFrame:
    """Add the output of `kernel(texts, row, start, stop)` on each text's maximal repeated spans."""
    if config.width < 1:
        raise ValueError("a window needs a positive width")
    n_rows, n_ids, n_bytes = docs.agg(
        F.count("*"), F.count_distinct("doc_id"), F.sum(F.octet_length("text"))
    ).first()
    key = row_key(unique_ids=n_rows == n_ids)
    keyed_docs = docs.select(
        key.alias("key"), sanitise_text().cast("binary").alias("text")
    )
    fragments = keyed_docs.selectExpr("key.*", "0L AS start", "text")
    spans_col = unique_column_name(docs, "repeats")
    with workspace(docs.sparkSession) as work:
        spans = _find_repeated_spans(
            fragments, config, n_bytes or 0, bucket_bytes, work
        )
        doc_spans = materialise(
            spans.groupBy(*KEY_COLUMNS).agg(F.collect_set("span").alias(spans_col))
        )

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
        row = segment_ids(
            lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
        )
        return kernel(
            texts, *merge_spans(row, *np.divmod(spans.flatten().to_numpy(), 2**32))
        )

    result = make_text_udf(remove_spans, schema)(sanitise_text(), spans_col)
    return with_struct_fields(left_join_on_key(docs, key, doc_spans), result).drop(
        spans_col
    )


def _find_repeated_spans(
    fragments: DataFrame,
    config: WindowConfig,
    n_bytes: int,
    bucket_bytes: int,
    work: Workspace,
) -> DataFrame:
    """Return rows of a document key and a repeated `span`, encoded as `(start << 32) + stop`."""
    anchors = (*config.anchors, config.width)
    shuffle_bytes = n_bytes * expansion_factor(config.width, anchors[0])
    n_partitions = int(fragments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * max(
        2, math.ceil(shuffle_bytes / bucket_bytes / n_partitions)
    )
    hot_slot_bytes = min(
        bucket_bytes / 8, max(shuffle_bytes / n_buckets, _MIN_HOT_SLOT_BYTES)
    )

    block_dfs, span_dfs = [], []
    for anchor in anchors:
        chunker = Chunker(config.split, config.width, anchor, n_buckets)
        hot_slots = _find_hot_slots(fragments, chunker, hot_slot_bytes)
        block_dfs.append(
            fragments.mapInArrow(
                partial(chunker.parcels, crowded=hot_slots), SHUFFLE_BLOCK_SCHEMA
            )
        )
        if not len(hot_slots):
            break
        hot_chunks = work.save(
            fragments.mapInArrow(
                partial(chunker.stretches, slots=hot_slots), CHUNK_SCHEMA
            )
        )
        duplicate_spans, fragments = _settle_copies(
            hot_chunks, config.keeps_first, work
        )
        span_dfs.append(duplicate_spans)
    else:
        block_dfs.append(
            fragments.mapInArrow(
                partial(chunker.parcels, crowded=hot_slots[:0]), SHUFFLE_BLOCK_SCHEMA
            )
        )

    def search(bucket: pa.Table) -> pa.Table:
        return _search_bucket(bucket, config)

    # There are only a few buckets per partition, so hash partitioning would cause skew.
    partitioned = reduce(lambda a, b: a.union(b), block_dfs).repartitionById(
        n_partitions, "bucket"
    )
    span_dfs.append(partitioned.groupBy("bucket").applyInArrow(search, _SPAN_SCHEMA))
    return reduce(lambda a, b: a.union(b), span_dfs)


def _find_hot_slots(
    fragments: DataFrame, chunker: Chunker, threshold_bytes: float
) -> np.ndarray:
    """Return the sorted ids of the slots larger than `threshold_bytes`.

    The collected result is small: at most one 8-byte id per `threshold_bytes` of text.
    """
    totals = F.array(*(F.expr(f"sum(n_bytes[{i}])") for i in range(SLOTS_PER_BUCKET)))
    hot_slots = (
        fragments.mapInArrow(chunker.loads, BUCKET_SIZE_SCHEMA)
        .groupBy("bucket")
        .agg(totals.alias("totals"))
        .selectExpr("bucket", "posexplode(totals) AS (place, total)")
        .filter(F.col("total") > threshold_bytes)
        .selectExpr(f"bucket * {SLOTS_PER_BUCKET} + place AS slot")
    )
    return np.sort(np.array([row.slot for row in hot_slots.collect()], np.int64))


def _settle_copies(
    stretches: DataFrame, keeps_first: bool, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of chunks removed as exact duplicates, and the fragments left to compare."""
    location = F.struct(*KEY_COLUMNS, "start")
    occurrences = stretches.groupBy("text").agg(
        F.min(location).alias("first"), F.count("*").alias("n")
    )
    is_duplicate = F.expr("rank > first.rank" if keeps_first else "n > 1")
    text_to_compare = F.when(
        ~is_duplicate | (location == F.col("first")), F.col("text")
    ).alias("text")
    joined = lookup(stretches, occurrences, ["text"])
    flagged = work.save(
        joined.select(
            *KEY_COLUMNS, "start", "length", is_duplicate.alias("goes"), text_to_compare
        )
    )
    duplicate_spans = flagged.filter("goes").selectExpr(
        *KEY_COLUMNS, "shiftleft(start, 32) + start + length AS span"
    )
    return duplicate_spans, work.save(
        flagged.select(*KEY_COLUMNS, "start", "text").dropna().distinct()
    )


def _search_bucket(blocks: pa.Table, config: WindowConfig) -> pa.Table:
    shard_spans = [np.empty((3, 0), np.int64)]
    for shard in iter_shards(blocks, _SHARD_BYTES):
        offsets = lengths_to_offsets(shard["length"].to_numpy())
        positions = config.find(shard, config.width)
        row = segment_ids_at(positions, offsets)
        start = shard["start"].to_numpy()[row] + positions - offsets[row]
        row, start, stop = merge_spans(row, start, start + config.width)
        shard_spans.append(
            [
                *(shard[name].to_numpy()[row] for name in KEY_COLUMNS),
                (start << 32) + stop,
            ]
        )
    return pa.table(dict(zip((*KEY_COLUMNS, "span"), np.hstack(shard_spans))))
