"""Detect and remove benchmark contamination in a training corpus using n-gram overlap."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    segment_ids_at,
    segment_ids,
    concat_ranges,
)
from lotwise.llm.documents import (
    SPANS_TYPE,
    make_text_udf,
    sanitise_text,
    with_struct_fields,
)
from lotwise.llm.fm_index import FMIndex
from lotwise.llm.texts import (
    TextBatch,
    WordBatch,
    make_translation_table,
    build_list_array,
)
from lotwise.sources.scratch import materialise

_TRANSLATION_TABLE = make_translation_table(rb"[^0-9A-Za-z\x80-\xFF]", lower_case=True)
_RESULT_SCHEMA = f"n_words LONG, hit_spans {SPANS_TYPE}, item_ids ARRAY<STRING>"
_END_OF_TEXT, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 2**23
) -> DataFrame:
    """Find every occurrence of a `window`-word n-gram from a `benchmark` (item_id, text) item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item
    shorter than `window` is a single n-gram, and an item without words has none. Adds `n_words`,
    the maximal half-open `hit_spans` in word offsets, and `item_ids`, the distinct ids of the
    matched items as sorted strings.

    Each batch of documents is a shard that is indexed locally, so the corpus is never shuffled.
    Items are sent to the shards in blocks of `block_bytes`, with one corpus pass per block.

    Matching depends only on the text, so duplicate rows get identical results, and null or empty
    texts have no hits. Duplicate items count once. An item with a null id produces hits but is
    omitted from `item_ids`. Long texts are read in full. Empty input produces no rows, and other
    columns pass through unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("a window needs a positive width")
    empty_results = {
        "hit_spans": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast("ARRAY<STRING>"),
    }
    docs = docs.withColumns(empty_results)
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search_udf = make_text_udf(NgramIndex.of(items, window).search, _RESULT_SCHEMA)
        result_col = search_udf(sanitise_text(), "hit_spans", "item_ids")
        docs = with_struct_fields(materialise(docs) if block_idx else docs, result_col)
    return docs


def remove_contaminated_spans(flagged_docs: DataFrame) -> DataFrame:
    """Add `clean_text`, the original text without its hit spans, to a `find_contamination` result."""
    return with_struct_fields(
        flagged_docs,
        make_text_udf(_remove_spans, "clean_text STRING")(sanitise_text(), "hit_spans"),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield at least one block, each with up to `block_bytes` of text or a single oversized item."""
    columns = F.col("item_id").cast("string"), sanitise_text().cast("binary")
    block, n_bytes = [], 0
    for item_id, text in (
        benchmark.filter(sanitise_text() != "").select(*columns).toLocalIterator()
    ):
        if block and n_bytes + len(text) > block_bytes:
            yield block
            block, n_bytes = [], 0
        block.append((item_id, bytes(text)))
        n_bytes += len(text)
    yield block


@dataclass(frozen=True)
class NgramIndex:
    """A benchmark block's distinct n-grams, as spans of `words`, and the items containing each."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    item_ids: pa.ListArray

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], window: int) -> NgramIndex:
        words = WordBatch.of(
            pa.array([text for _, text in items], pa.binary()), _TRANSLATION_TABLE
        )
        word_ids, vocabulary = words.numbered()
        offsets, starts, stops = words.shingles(window)
        ngram_bytes = [
            words.data[a:b] for a, b in zip(words.byte_at(starts), words.byte_at(stops))
        ]
        ngram_ids = (
            pa.array(ngram_bytes, pa.binary()).dictionary_encode().indices.to_numpy()
        )
        _, first_idx = np.unique(ngram_ids, return_index=True)
        order = np.argsort(ngram_ids)
        flat_item_ids = pa.array([item_id for item_id, _ in items], pa.string()).take(
            segment_ids(offsets)[order]
        )
        item_ids = build_list_array(ngram_ids[order], len(first_idx), flat_item_ids)
        return cls(vocabulary, word_ids, starts[first_idx], stops[first_idx], item_ids)

    def search(
        self, texts: pa.Array, spans: pa.ListArray, item_ids: pa.ListArray
    ) -> dict:
        """Search one shard and merge its hits with the spans and item ids from earlier blocks."""
        words = WordBatch.of(texts, _TRANSLATION_TABLE)
        ngram_ids, row, start = self._occurrences(words)
        stop = start + self.stops[ngram_ids] - self.starts[ngram_ids]
        row_ngram_keys = np.unique((row << 32) | ngram_ids)
        matched_ids = [set(previous_ids) for previous_ids in item_ids.to_pylist()]
        for row_idx, ids in zip(
            row_ngram_keys >> 32, self.item_ids.take(row_ngram_keys % 2**32).to_pylist()
        ):
            matched_ids[row_idx].update(ids)

        old_and_new_spans = zip(_flatten_spans(spans), (row, start, stop))
        row, start, stop = merge_spans(*map(np.concatenate, old_and_new_spans))
        return {
            "n_words": np.diff(words.offsets),
            "hit_spans": build_list_array(
                row, len(texts), {"start": start, "stop": stop}
            ),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in matched_ids], item_ids.type
            ),
        }

    def _occurrences(
        self, words: WordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram id, row index and starting word offset of every match."""
        word_ids, vocabulary = words.numbered()
        index = FMIndex(
            np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT)
        )
        query_word_ids = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.words]
        )
        cumulative_missing = lengths_to_offsets(query_word_ids < 0)
        candidate_ids = np.flatnonzero(
            cumulative_missing[self.starts] == cumulative_missing[self.stops]
        )
        range_starts, counts = index.search(
            query_word_ids + _FIRST_WORD,
            self.starts[candidate_ids],
            self.stops[candidate_ids],
        )
        positions = index.locate(concat_ranges(range_starts, counts))
        offsets = words.offsets + np.arange(len(words.offsets))
        row = segment_ids_at(positions, offsets)
        return np.repeat(candidate_ids, counts), row, positions - offsets[row]


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, stop = (field.to_numpy() for field in spans.flatten().flatten())
    return (
        segment_ids(lengths_to_offsets(spans.value_lengths().to_numpy())),
        start,
        stop,
    )


def _remove_spans(column: pa.Array, spans: pa.ListArray) -> dict:
    texts = TextBatch.of(column)
    words = WordBatch.of(column, _TRANSLATION_TABLE)
    row, start, stop = _flatten_spans(spans)
    first_word = words.offsets[row] + start
    last_word = words.offsets[row] + stop - 1
    byte_stops = (
        words.sources[last_word]
        + words.byte_at(last_word + 1)
        - words.byte_at(last_word)
        - 1
    )
    row_offsets = texts.offsets[row]
    return {
        "clean_text": texts.without(
            row_offsets + words.sources[first_word], row_offsets + byte_stops
        ).to_arrow()
    }
