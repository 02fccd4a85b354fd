"""Vectorised NumPy helpers for variable-length sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The odd integer nearest to 2^64 divided by the golden ratio, as in Fibonacci hashing.
_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_HALF = np.uint64(2**32 - 1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each of `positions`."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every window of `width` elements that fits within a single sequence."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given a `run_start_mask`, return a mask of all elements in runs of length two or more."""
    is_singleton = is_run_start.copy()
    is_singleton[:-1] &= is_run_start[1:]
    return ~is_singleton


def batches(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences with at most `max_elements` elements in total.

    A sequence longer than the limit gets its own batch.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(segment_ids_at(offsets[start] + max_elements, offsets)), start + 1
        )
        yield slice(start, stop)
        start = stop


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each group. The result is sorted."""
    group_offsets = group_ids.astype(np.int64) << 32
    order = np.argsort(group_offsets + starts, kind="stable")
    starts = (group_offsets + starts)[order]
    max_stops = np.maximum.accumulate((group_offsets + stops)[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_stops[:-1]
    group_ids, starts = np.divmod(starts[is_new_span], 2**32)
    return group_ids, starts, max_stops[np.roll(is_new_span, -1)] % 2**32


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values in place."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(_MULTIPLIER)
    values ^= values >> np.uint64(29)
    return values


class RollingHash:
    """Karp-Rabin hashes of arbitrary slices of a sequence, computed from prefix sums."""

    def __init__(self, symbols: np.ndarray):
        terms = symbols.astype(np.uint64)
        terms += np.uint64(1)
        terms *= _powers(_MULTIPLIER, len(symbols))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._rewind = _powers(pow(_MULTIPLIER, -1, 2**64), len(symbols) + 1)

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        hashes = self._sums[stops] - self._sums[starts]
        hashes *= self._rewind[starts]
        return mix_bits(hashes)

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of `length` symbols."""
        return self.of(slice(-length), slice(length, None))


def _powers(base: int, count: int) -> np.ndarray:
    def geometric_sequence(factor: int, n: int) -> np.ndarray:
        return np.cumprod(np.array([1] + [factor] * (n - 1), np.uint64))

    block_powers = geometric_sequence(pow(base, 1024, 2**64), count // 1024 + 1)
    return np.outer(block_powers, geometric_sequence(base, 1024)).ravel()[:count]


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of `width` hashes, the rightmost on ties.

    Only the upper 32 bits are compared, because the lower 32 are used to encode the position.
    """
    minima = hashes | _LOW_HALF
    minima -= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (~minima & _LOW_HALF).view(np.int64)
