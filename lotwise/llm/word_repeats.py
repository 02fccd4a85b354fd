"""Deduplicate word n-grams across documents, keeping them in the earliest document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from lotwise.llm.arrays import (
    RollingHash,
    duplicate_run_mask,
    run_start_mask,
    segment_ids_at,
    window_starts,
)
from lotwise.llm.documents import NULL_ID_SENTINEL, SPANS_TYPE
from lotwise.llm.repeats import BUCKET_BYTES, WindowConfig, remove_repeats
from lotwise.llm.texts import (
    TextBatch,
    WordBatch,
    make_translation_table,
    build_list_array,
)

_TRANSLATION_TABLE = make_translation_table(rb"[\x20\x09-\x0D]", lower_case=False)
_RESULT_SCHEMA = f"n_words LONG, removed_spans {SPANS_TYPE}, kept_text STRING"
_ANCHOR_FRACTIONS = (0.25, 0.7)


def remove_repeated_words(
    docs: DataFrame, window: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every n-gram of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Adds `n_words`,
    `removed_spans` (maximal half-open ranges of word indices) and `kept_text` (the remaining words
    joined by single spaces). Windows are shuffled as super-k-mers into buckets of about
    `bucket_bytes` and sorted within each bucket.

    Rows with the same id, including duplicate rows and null ids, are not deduplicated against each
    other, and repeats within a text are kept. Null and empty texts, and those shorter than `window`,
    lose no words. Long texts are not truncated. Empty input yields no rows, and other columns pass
    through unless they share a name with an output column.
    """
    anchor_lengths = {round(fraction * window) for fraction in _ANCHOR_FRACTIONS} - {
        0,
        window,
    }
    config = WindowConfig(
        _words,
        window,
        tuple(sorted(anchor_lengths)),
        _find_later_occurrences,
        keeps_first=True,
    )
    return remove_repeats(docs, config, _remove_spans, _RESULT_SCHEMA, bucket_bytes)


def _words(column: pa.Array) -> WordBatch:
    return WordBatch.of(column, _TRANSLATION_TABLE)


def _find_later_occurrences(shard: pa.RecordBatch, width: int) -> np.ndarray:
    """Return the start positions of windows that also occur in a document with a smaller `rank`.

    Sorting by hash filters out unique windows. The rest are grouped by their exact words, so hash
    collisions cannot cause false matches.
    """
    words = _words(shard["text"])
    word_ids, _ = words.numbered()
    starts = window_starts(words.offsets, width)
    hashes = RollingHash(word_ids).of(starts, starts + width)
    order = np.argsort(hashes)
    starts = np.sort(starts[order[duplicate_run_mask(run_start_mask(hashes[order]))]])

    ngrams = sliding_window_view(word_ids, width)[starts].view(
        f"V{width * word_ids.itemsize}"
    )
    distinct_ngrams, group_ids = np.unique(ngrams.ravel(), return_inverse=True)
    rank = shard["rank"].to_numpy()[segment_ids_at(starts, words.offsets)]
    min_rank = np.full(len(distinct_ngrams), NULL_ID_SENTINEL)
    np.minimum.at(min_rank, group_ids, rank)
    return starts[rank > min_rank[group_ids]]


def _remove_spans(
    column: pa.Array, row: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> dict:
    words = _words(column)
    row_offset = words.offsets[row]
    normalised_texts = TextBatch(words.data, words.byte_at(words.offsets))
    kept_texts = normalised_texts.without(
        words.byte_at(row_offset + start), words.byte_at(row_offset + stop)
    )
    return {
        "n_words": np.diff(words.offsets),
        "removed_spans": build_list_array(
            row, len(column), {"start": start, "stop": stop}
        ),
        "kept_text": pc.ascii_rtrim(kept_texts.to_arrow().cast(pa.string()), " "),
    }
