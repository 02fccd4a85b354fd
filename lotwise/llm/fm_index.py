"""An FM-index (Ferragina and Manzini 2000) over one shard's symbols, with vectorised queries."""

from __future__ import annotations

import numpy as np

from lotwise.llm.arrays import run_start_mask, lengths_to_offsets
from lotwise.llm.suffixes import suffix_array_by_doubling


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_bits = self._words[positions >> 6] & (self._bit(positions) - np.uint64(1))
        return self._ones[positions >> 6] + np.bitwise_count(lower_bits)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """Counts a symbol's occurrences in any prefix, using one bit-vector rank query per symbol bit.

    The nodes of a level share one bit vector, as in the wavelet matrix (Claude and Navarro 2012).
    """

    def __init__(self, symbols: np.ndarray):
        max_symbol = int(symbols.max())
        self._levels = []
        for bit in range(max_symbol.bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf = np.zeros(max_symbol + 1, np.int64)
        self._leaf[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the sequence."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, positions, (symbols >> bit) & 1)
        return positions - self._leaf[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self._levels):
            is_set = level.get(positions)
            symbols |= is_set.astype(np.int64) << bit
            positions = self._descend(level, positions, is_set)
        return symbols, positions - self._leaf[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, go_right: np.ndarray
    ) -> np.ndarray:
        n_ones = level.rank(positions)
        return np.where(go_right, level.n_zeros + n_ones, positions - n_ones)


class FMIndex:
    """An FM-index of positive integers. The suffix array is sampled every `sample_rate` positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = suffix_array_by_doubling(text)
        self._first_row = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and match count of each pattern `symbols[start:stop]`.

        Uses backward search. Every symbol in a pattern must exist in the index.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._first_row[-1])
        pending = np.arange(len(starts))
        cursors = stops.copy()
        while len(pending):
            cursors[pending] -= 1
            symbol = symbols[cursors[pending]]
            for bound in (low, high):
                rank = self._preceding.rank(symbol, bound[pending])
                bound[pending] = self._first_row[symbol] + rank
            pending = pending[
                (cursors[pending] > starts[pending]) & (low[pending] < high[pending])
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            positions[pending] += 1
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
        return positions
