"""Per-task kernels for near-duplicate detection: MinHash sketching and matching within a tile."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from lotwise.llm.arrays import (
    RollingHash,
    batches,
    run_start_mask,
    mix_bits,
    segment_ids,
)
from lotwise.llm.documents import BATCH_BYTES
from lotwise.llm.texts import TextBatch, WordBatch, make_translation_table

SKETCH_SCHEMA = "n_shingles LONG, digest BINARY, signature BINARY"
POSTING_SCHEMA = "shingle LONG, node LONG, label LONG"
MULTIPLE_LABELS = -1
BYTES_PER_HASH = 2
_TRANSLATION_TABLE = make_translation_table(rb"[\x20\x09-\x0D]", lower_case=True)


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair exactly at the `threshold` shares no band with probability (1 - threshold^rows)^bands,
    2.3 in a million by default, and pairs above it are missed far more rarely. Signatures are then
    compared `batch` hashes at a time, with `miss_probability` split evenly across those stages.
    """

    shingle: int = 5
    threshold: float = 0.75
    bands: int = 48
    rows: int = 5
    batch: int = 40
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.miss_probability < 1):
            raise ValueError("the threshold and the miss probability are shares of 1")
        if min(self.shingle, self.bands, self.rows, self.batch) < 1:
            raise ValueError("shingles, bands and batches need a positive size")

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def looks(self) -> list[tuple[int, int]]:
        """Return (hashes compared, minimum matches to keep a pair) for each BayesLSH pruning stage.

        Under a uniform prior, the posterior probability that m matches of n come from a similarity
        of at least t is that of at most m successes in n + 1 trials with success probability t.
        """
        stage_ends = [*range(self.batch, self.n_hashes, self.batch), self.n_hashes]
        t = self.exact_threshold
        min_posterior = self.miss_probability / len(stage_ends)

        def compute_min_matches(n: int) -> int:
            terms = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(posterior < min_posterior for posterior in accumulate(terms))

        return [(n, compute_min_matches(n)) for n in stage_ends]

    def sketch(self, texts: pa.Array) -> dict:
        """Compute each text's distinct shingle count, shingle set digest and MinHash signature."""
        offsets, hashes = self._hashed_shingles(texts)
        sorted_hashes = [
            np.sort(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        shingle_sets = [
            doc_hashes[run_start_mask(doc_hashes)].astype("<u8")
            for doc_hashes in sorted_hashes
        ]

        non_empty = np.flatnonzero(np.diff(offsets))
        signatures = np.zeros((len(texts), self.n_hashes), f"<u{BYTES_PER_HASH}")
        if len(non_empty):
            odd_hashes = (hashes >> 32).astype(np.uint32) | 1
            starts = offsets[non_empty]
            factors = mix_bits(
                mix_bits(np.arange(1, self.n_hashes + 1, dtype=np.uint64))
            ).astype(np.uint32)
            minhashes = np.array(
                [
                    np.minimum.reduceat(odd_hashes * factor, starts)
                    for factor in factors | 1
                ]
            )
            signatures[non_empty] = (minhashes.T >> 1).astype(signatures.dtype)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
            ],
            "signature": [signature.tobytes() for signature in signatures],
        }

    def holders(
        self, node_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield postings that map each `shingle` hash to every `node` and `label` containing it.

        A shingle shared by several labels within a batch is collapsed to a single row, with `node`
        and `label` set to `MULTIPLE_LABELS`.
        """
        for batch in node_batches:
            for rows in batches(TextBatch.of(batch["text"]).offsets, BATCH_BYTES // 4):
                offsets, hashes = self._hashed_shingles(batch["text"][rows])
                order = np.argsort(hashes, kind="stable")
                hashes, row_ids = (
                    hashes[order].view(np.int64),
                    segment_ids(offsets)[order],
                )
                node, label = (
                    batch[name][rows].to_numpy()[row_ids] for name in ("node", "label")
                )
                is_first = run_start_mask(hashes)
                shingle_ids = np.cumsum(is_first)
                is_shared = (
                    np.bincount(shingle_ids, run_start_mask(label) & ~is_first)[
                        shingle_ids
                    ]
                    > 0
                )
                node[is_shared] = label[is_shared] = MULTIPLE_LABELS
                postings = pa.record_batch(
                    {"shingle": hashes, "node": node, "label": label}
                )
                yield postings.filter(is_first | (run_start_mask(row_ids) & ~is_shared))

    def _hashed_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(texts, _TRANSLATION_TABLE)
        offsets, starts, stops = words.shingles(self.shingle)
        return offsets, RollingHash(words.symbols()).of(starts, stops)

    def link(self, tile: pa.Table, stages: list[tuple[int, int]]) -> pa.Table:
        """Return a spanning forest of edges (a, b) between the labels of a tile's near-duplicates."""
        signatures = np.frombuffer(
            TextBatch.of(tile["signature"]).data, f"<u{BYTES_PER_HASH}"
        )
        bands = RollingHash(signatures).grams(self.rows)[:: self.rows].copy()
        bands = bands.reshape(-1, self.bands)
        signatures = signatures.reshape(-1, self.n_hashes)
        labels = tile["label"].to_numpy()
        roots = labels.copy()
        sets = None
        threshold = self.exact_threshold
        for row in range(1, len(labels)):
            candidates = np.flatnonzero(roots[:row] != roots[row])
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            candidates = prune_candidates(signatures, row, candidates, stages)
            if len(candidates):
                sets = sets or ShingleSets(
                    WordBatch.of(tile["text"], _TRANSLATION_TABLE), self.shingle
                )
                matched_roots = roots[
                    np.append(sets.alike(row, candidates, threshold), row)
                ]
                roots[np.isin(roots, matched_roots)] = matched_roots.min()
        _, first_rows = np.unique(labels, return_index=True)
        merged_rows = first_rows[labels[first_rows] != roots[first_rows]]
        return pa.table({"a": roots[merged_rows], "b": labels[merged_rows]})


def prune_candidates(
    signatures: np.ndarray,
    row: int,
    candidates: np.ndarray,
    stages: list[tuple[int, int]],
) -> np.ndarray:
    """Return the candidates that pass every stage. Pruned candidates skip the remaining hashes."""
    matches = np.zeros(len(candidates), np.int64)
    start = 0
    for end, min_matches in stages:
        if not len(candidates):
            break
        matches += (
            signatures[candidates, start:end] == signatures[row, start:end]
        ).sum(axis=1)
        candidates = candidates[matches >= min_matches]
        matches = matches[matches >= min_matches]
        start = end
    return candidates


class ShingleSets:
    """Exact shingle sets of a small batch, stored as bitsets over shingles in two or more texts."""

    def __init__(self, words: WordBatch, width: int):
        offsets, starts, stops = words.shingles(width)
        positions = starts[:, None] + np.arange(width)
        word_ids = words.numbered()[0].take(positions, mode="clip")
        word_ids[positions >= stops[:, None]] = -1
        byte_offsets = np.arange(len(starts) + 1) * width * word_ids.itemsize
        shingle_ids, _ = TextBatch(word_ids.tobytes(), byte_offsets).numbered()

        pairs = np.sort((segment_ids(offsets) << 32) | shingle_ids)
        row, shingle = np.divmod(pairs[run_start_mask(pairs)], 2**32)
        self._sizes = np.bincount(row)
        is_shared = np.bincount(shingle) > 1
        shared_mask = is_shared[shingle]
        row = row[shared_mask]
        bit = (np.cumsum(is_shared) - 1)[shingle[shared_mask]]
        self._bits = np.zeros((len(self._sizes), is_shared.sum() // 64 + 1), np.uint64)
        flat_index = row * self._bits.shape[1] + (bit >> 6)
        np.add.at(
            self._bits.ravel(), flat_index, np.uint64(1) << (bit & 63).astype(np.uint64)
        )

    def alike(
        self, row: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        intersection = np.bitwise_count(self._bits[candidates] & self._bits[row]).sum(
            axis=1, dtype=np.int64
        )
        union = self._sizes[candidates] + self._sizes[row] - intersection
        return candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
