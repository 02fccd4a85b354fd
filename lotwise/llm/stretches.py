"""Split texts into chunks (super-k-mers) so that identical windows get the same shuffle key.

A window's anchor is its minimiser: the short n-gram within it that has the smallest hash.
Consecutive windows usually share an anchor and form one chunk, which is stored and shuffled as a
single string. Keys are derived from the anchor hashes. A slot is a range of consecutive keys, and
a bucket is a range of consecutive slots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from lotwise.llm.arrays import (
    RollingHash,
    batches,
    run_start_mask,
    lengths_to_offsets,
    segment_ids_at,
    sliding_window_argmin,
)
from lotwise.llm.documents import HASH_BATCH_BYTES
from lotwise.llm.texts import TextBatch, WordBatch

KEYS_PER_SLOT = 2**16
SLOTS_PER_BUCKET = 32
_HEADER_COLUMNS = ("key", "rank", "variant", "start", "length", "n_anchors")
CHUNK_SCHEMA = ", ".join(f"{name} LONG" for name in _HEADER_COLUMNS) + ", text BINARY"
SHUFFLE_BLOCK_SCHEMA = "bucket INT, headers BINARY, texts BINARY"
BUCKET_SIZE_SCHEMA = "bucket LONG, n_bytes ARRAY<LONG>"

_PACK_BUFFER_BYTES = 24 * 2**20
_SLOTS_PER_BATCH = 2**15
# Periodic text never changes anchor, so split it into identical chunks of about this many windows.
_WINDOWS_PER_CHUNK = 1024


@dataclass(frozen=True)
class Chunker:
    """Splits document fragments (`rank`, `variant`, `start`, `text`) into chunks.

    `width`, `anchor`, `start` and `length` are in the units produced by `split`: bytes or words.
    """

    split: Callable[[pa.Array], TextBatch | WordBatch]
    width: int
    anchor: int
    n_buckets: int

    def loads(self, fragments: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the number of bytes this task would send to each slot of each bucket."""
        slots, totals = np.empty((2, 0), np.int64)
        for batch in fragments:
            slot_sizes = [
                (header["key"] // KEYS_PER_SLOT, b - a)
                for header, _, a, b in self._cuts(batch)
            ]
            all_slots, sizes = map(np.concatenate, zip((slots, totals), *slot_sizes))
            slots, inverse = np.unique(all_slots, return_inverse=True)
            totals = np.bincount(inverse, sizes).astype(np.int64)
        for start in range(0, len(slots), _SLOTS_PER_BATCH):
            batch_slice = slice(start, start + _SLOTS_PER_BATCH)
            buckets, row = np.unique(
                slots[batch_slice] // SLOTS_PER_BUCKET, return_inverse=True
            )
            n_bytes = np.zeros((len(buckets), SLOTS_PER_BUCKET), np.int64)
            n_bytes[row, slots[batch_slice] % SLOTS_PER_BUCKET] = totals[batch_slice]
            yield pa.record_batch({"bucket": buckets, "n_bytes": list(n_bytes)})

    def stretches(
        self,
        fragments: Iterable[pa.RecordBatch],
        slots: np.ndarray,
        invert: bool = False,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the chunks in `slots` (must be sorted), or in all other slots if `invert`."""
        for batch in fragments:
            for header, data, start, stop in self._cuts(batch):
                slot = header["key"] // KEYS_PER_SLOT
                in_slots = np.searchsorted(slots, slot, "right") > np.searchsorted(
                    slots, slot
                )
                rows = np.flatnonzero(in_slots != invert)
                texts = [
                    data[a:b] for a, b in zip(start[rows].tolist(), stop[rows].tolist())
                ]
                columns = {name: header[name][rows] for name in _HEADER_COLUMNS}
                yield pa.record_batch(columns | {"text": pa.array(texts, pa.binary())})

    def parcels(
        self, fragments: Iterable[pa.RecordBatch], crowded: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """The stretches outside the crowded slots, packed for their buckets."""
        buffer, n_bytes = [], 0
        for chunks in self.stretches(fragments, crowded, invert=True):
            buffer.append(chunks)
            n_bytes += chunks.nbytes
            if n_bytes >= _PACK_BUFFER_BYTES:
                yield _pack_chunks(pa.Table.from_batches(buffer))
                buffer, n_bytes = [], 0
        if any(len(chunks) for chunks in buffer):
            yield _pack_chunks(pa.Table.from_batches(buffer))

    def _cuts(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[dict, bytes, np.ndarray, np.ndarray]]:
        """Yield chunk headers, a shared text buffer, and each chunk's start and stop within it."""
        batch_bytes = min(
            HASH_BATCH_BYTES,
            int(_PACK_BUFFER_BYTES / 4 / expansion_factor(self.width, self.anchor)),
        )
        n_keys = np.uint64(self.n_buckets * SLOTS_PER_BUCKET * KEYS_PER_SLOT)
        for rows in batches(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), batch_bytes
        ):
            sub_batch = batch[rows]
            units = self.split(sub_batch["text"])
            if np.diff(units.offsets).max() < self.width:
                continue
            hashes, begin, end, n_anchors = self._runs(units.symbols(), units.offsets)
            row = segment_ids_at(begin, units.offsets)
            header = {
                "key": (hashes % n_keys).astype(np.int64),
                "rank": sub_batch["rank"].to_numpy()[row],
                "variant": sub_batch["variant"].to_numpy()[row],
                "start": sub_batch["start"].to_numpy()[row]
                + begin
                - units.offsets[row],
                "length": end - begin,
                "n_anchors": n_anchors,
            }
            yield header, units.data, units.byte_at(begin), units.byte_at(end)

    def _runs(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each chunk's anchor hash, start and stop in units, and anchor position count."""
        ngram_hashes = RollingHash(symbols).grams(self.anchor)
        anchor_pos = sliding_window_argmin(ngram_hashes, self.width - self.anchor + 1)
        is_boundary = np.append(run_start_mask(anchor_pos), True)
        has_windows = np.diff(offsets) >= self.width
        is_boundary[offsets[:-1][has_windows]] = True
        is_boundary[offsets[1:][has_windows] - self.width + 1] = True
        bounds = np.flatnonzero(is_boundary)
        row = segment_ids_at(bounds[:-1], offsets)
        valid_runs = np.flatnonzero(bounds[:-1] + self.width <= offsets[row + 1])
        begin = bounds[valid_runs]
        end = bounds[valid_runs + 1]
        hashes = ngram_hashes[anchor_pos[bounds[valid_runs]]]

        is_start = run_start_mask(hashes) | run_start_mask(row[valid_runs])
        is_start |= run_start_mask(
            (begin - np.maximum.accumulate(begin * is_start)) // _WINDOWS_PER_CHUNK
        )
        first_run = np.flatnonzero(is_start)
        n_anchors = np.diff(first_run, append=len(begin))
        return (
            hashes[first_run],
            begin[first_run],
            end[first_run + n_anchors - 1] + self.width - 1,
            n_anchors,
        )


def expansion_factor(width: int, anchor: int) -> float:
    """Return the expected ratio of total chunk length to input text length."""
    return 1 + 2 * (width - 1) / (width - anchor + 2)


def _pack_chunks(chunks: pa.Table) -> pa.RecordBatch:
    """Serialise chunks into one compressed shuffle block per bucket.

    Headers are transposed into byte planes, which are mostly zeros and so compress well.
    """
    chunks = chunks.take(np.argsort(chunks["key"].to_numpy()))
    texts = TextBatch.of(chunks["text"])
    columns = [chunks[name].to_numpy() for name in _HEADER_COLUMNS] + [
        np.diff(texts.offsets)
    ]
    headers = np.column_stack(columns).astype("<i8", copy=False).view(np.uint8)
    bucket = columns[0] // (KEYS_PER_SLOT * SLOTS_PER_BUCKET)
    bucket_starts = np.flatnonzero(run_start_mask(bucket))
    row_ranges = list(zip(bucket_starts, [*bucket_starts[1:], len(bucket)]))
    compress = zstandard.ZstdCompressor().compress
    blocks = {
        "bucket": bucket[bucket_starts].astype(np.int32),
        "headers": [compress(headers[a:b].T.tobytes()) for a, b in row_ranges],
        "texts": [
            compress(texts.data[texts.offsets[a] : texts.offsets[b]])
            for a, b in row_ranges
        ],
    }
    return pa.record_batch(blocks)


def iter_shards(blocks: pa.Table, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's chunks in shards of about `shard_bytes`, never splitting a key.

    Keys with only one anchor position in the corpus are skipped, as their windows cannot repeat.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(compressed), np.uint8).reshape(
            8 * (len(_HEADER_COLUMNS) + 1), -1
        )
        for compressed in blocks["headers"].to_pylist()
    ]
    *columns, sizes = np.ascontiguousarray(np.hstack(byte_planes).T).view("<i8").T
    header = dict(zip(_HEADER_COLUMNS, columns))
    texts = TextBatch(
        b"".join(map(decompress, blocks["texts"].to_pylist())),
        lengths_to_offsets(sizes),
    )
    chunks = pa.record_batch(header | {"text": texts.to_arrow()})

    order = np.argsort(header["key"])
    group_ids = np.cumsum(run_start_mask(header["key"][order]))
    order = order[np.bincount(group_ids, header["n_anchors"][order])[group_ids] > 1]
    bounds = np.append(np.flatnonzero(run_start_mask(header["key"][order])), len(order))
    for key_range in batches(lengths_to_offsets(sizes[order])[bounds], shard_bytes):
        yield chunks.take(order[bounds[key_range.start] : bounds[key_range.stop]])
