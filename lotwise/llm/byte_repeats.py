"""Byte-level exact substring deduplication using suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotwise.llm.arrays import duplicate_run_mask, run_start_mask, window_starts
from lotwise.llm.documents import SPANS_TYPE
from lotwise.llm.repeats import BUCKET_BYTES, WindowConfig, remove_repeats
from lotwise.llm.suffixes import build_lcp_array, suffix_array_two_stage
from lotwise.llm.texts import TextBatch, build_list_array

_RESULT_SCHEMA = f"n_bytes LONG, removed_spans {SPANS_TYPE}, kept_bytes BINARY"
_ANCHOR_FRACTIONS = (0.08, 0.5, 0.94, 0.99)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that occurs more than once in the corpus.

    Adds `n_bytes`, the maximal half-open `removed_spans`, and `kept_bytes`, which is binary because
    a span boundary may split a multi-byte character. Equal substrings are shuffled to the same
    shard of a bucket of about `bucket_bytes`, where they are adjacent in the suffix array. Matches
    are exact and never rely on hash equality.

    All occurrences are removed, including overlapping ones within a text, so ids and tie-breaking
    don't matter and duplicate rows match each other. Substrings never cross document boundaries.
    Null, empty and shorter texts have nothing removed. Long texts are read in full. Empty input
    produces no rows, and other columns pass through unless an output column has the same name.
    """
    anchor_lengths = {round(fraction * min_bytes) for fraction in _ANCHOR_FRACTIONS} - {
        0,
        min_bytes,
    }
    window_config = WindowConfig(
        TextBatch.of,
        min_bytes,
        tuple(sorted(anchor_lengths)),
        _find_repeated_windows,
        keeps_first=False,
    )
    return remove_repeats(
        docs, window_config, _remove_spans, _RESULT_SCHEMA, bucket_bytes
    )


def _find_repeated_windows(shard: pa.RecordBatch, width: int) -> np.ndarray:
    """Return the sorted start positions of the `width`-byte windows that repeat within the shard.

    Suffixes whose first `width` bytes cross into the next segment are sorted but never matched.
    """
    segments = TextBatch.of(shard["text"])
    text = segments.symbols()
    suffix_array = suffix_array_two_stage(text)
    prefix_ids = np.cumsum(build_lcp_array(text, suffix_array) < width)
    is_window_start = np.zeros(len(text), bool)
    is_window_start[window_starts(segments.offsets, width)] = True
    valid_ranks = np.flatnonzero(is_window_start[suffix_array])
    return np.sort(
        suffix_array[
            valid_ranks[duplicate_run_mask(run_start_mask(prefix_ids[valid_ranks]))]
        ].astype(np.int32)
    )


def _remove_spans(
    column: pa.Array, row: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> dict:
    texts = TextBatch.of(column)
    row_offsets = texts.offsets[row]
    return {
        "n_bytes": np.diff(texts.offsets),
        "removed_spans": build_list_array(
            row, len(column), {"start": start, "stop": stop}
        ),
        "kept_bytes": texts.without(row_offsets + start, row_offsets + stop).to_arrow(),
    }
