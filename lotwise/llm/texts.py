"""Flat byte and word array representations of a batch of texts, for use within a task."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwise.llm.arrays import RollingHash, lengths_to_offsets, concat_ranges

SPACE = ord(" ")


def make_translation_table(separator: bytes, lower_case: bool) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching the `separator` regex to spaces."""
    table = re.sub(separator, b" ", bytes(range(256)))
    return table.lower() if lower_case else table


@dataclass(frozen=True)
class TextBatch:
    """Concatenated byte strings, where string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def symbols(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        return positions

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the strings, returning each string's code and the dictionary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def without(self, starts: np.ndarray, stops: np.ndarray) -> TextBatch:
        """Remove spans of `data`. Spans must be sorted, disjoint, non-empty and in one string each."""
        kept_ranges = zip([0, *stops.tolist()], [*starts.tolist(), len(self.data)])
        offsets = (
            self.offsets
            - lengths_to_offsets(stops - starts)[np.searchsorted(starts, self.offsets)]
        )
        return TextBatch(
            b"".join([self.data[start:stop] for start, stop in kept_ranges]), offsets
        )


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, each followed by exactly one space in `data`.

    `bounds` holds the byte offset of each word in `data`, and `offsets` holds the word index at
    which each text starts. `sources` holds the byte offset of each word in its original text.
    """

    data: bytes
    bounds: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, table: bytes) -> WordBatch:
        """Split texts on the bytes that `table` (see `make_translation_table`) maps to spaces."""
        texts = TextBatch.of(
            pc.binary_join_element_wise(column.cast(pa.binary()), b"", b" ")
        )
        symbols = np.frombuffer(texts.data.translate(table), np.uint8)
        in_word = symbols != SPACE
        prev_in_word = np.roll(in_word, 1)
        starts = np.flatnonzero(in_word & ~prev_in_word)
        offsets = np.searchsorted(starts, texts.offsets)
        starts -= np.repeat(texts.offsets[:-1], np.diff(offsets))
        symbols = symbols[in_word | prev_in_word]
        bounds = np.concatenate([[0], np.flatnonzero(symbols == SPACE) + 1])
        return cls(symbols.tobytes(), bounds, offsets, starts)

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        hasher = RollingHash(np.frombuffer(self.data, np.uint8))
        return hasher.of(self.bounds[:-1], self.bounds[1:])

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        return self.bounds[positions]

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words in this batch. Entries include the trailing space."""
        return TextBatch(self.data, self.bounds).numbered()

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text offsets into the `width`-word shingles, and each one's start and stop.

        A non-empty text with fewer than `width` words produces a single shingle.
        """
        n_words = np.diff(self.offsets)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        stops = np.minimum(starts + width, np.repeat(self.offsets[1:], counts))
        return lengths_to_offsets(counts), starts, stops


def build_list_array(
    row_ids: np.ndarray, n_rows: int, values: pa.Array | np.ndarray | Mapping
) -> pa.Array:
    """Group `values` into one list per row by sorted `row_ids`. A mapping produces structs."""
    if isinstance(values, Mapping):
        values = pa.record_batch(values).to_struct_array()
    offsets = np.searchsorted(row_ids, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
