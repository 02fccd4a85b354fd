"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lotwise.llm.arrays import (
    duplicate_run_mask,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from lotwise.llm.texts import TextBatch


def suffix_array_by_doubling(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative integers by prefix doubling.

    Each pass re-sorts only the suffixes that are still tied.
    """
    n = len(symbols)
    order, keys, depth = _sort_by_leading_symbols(symbols)
    rank = np.zeros(n + 1, np.int32)
    positions = np.arange(n, dtype=np.int32)
    tied = order.copy()
    while len(tied):
        is_group_start = run_start_mask(keys)
        rank[tied] = np.maximum.accumulate(positions * is_group_start) + 1
        is_tied = duplicate_run_mask(is_group_start)
        resolved = np.flatnonzero(~is_tied)
        order[positions[resolved]] = tied[resolved]
        positions = positions[is_tied]
        tied = tied[is_tied]
        keys = (rank[tied].astype(np.int64) << 32) | rank.take(
            tied + depth, mode="clip"
        )
        sort_idx = np.argsort(keys, kind="stable")
        tied = tied[sort_idx]
        keys = keys[sort_idx]
        depth = 2 * depth
    return order


def _sort_by_leading_symbols(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort suffixes by as many leading symbols as fit in an int64 alongside the position.

    Returns the sorted positions, their sort keys and the number of symbols compared.
    """
    n = len(symbols)
    position_bits = n.bit_length()
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = (63 - position_bits) // symbol_bits
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    keys = np.arange(n)
    for i in range(depth):
        keys |= padded[i : i + n] << (position_bits + symbol_bits * (depth - 1 - i))
    keys.sort()
    return keys & (2**position_bits - 1), keys >> position_bits, depth


def suffix_array_two_stage(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of bytes using the two-stage sort of Itoh and Tanaka (1999).

    Only S-type suffixes (those smaller than their successors) are sorted directly. They fill the
    end of each first-byte bucket, and one scan of the buckets induces the order of the L-type
    suffixes that come before them.
    """
    if not len(text):
        return np.empty(0, np.int64)
    run_starts = np.flatnonzero(run_start_mask(text))
    run_lengths = np.diff(run_starts, append=len(text))
    run_bytes = text[run_starts]
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    s_suffixes = _sort_s_type_suffixes(text, np.flatnonzero(is_s_type))
    return _induced_sort(
        text, s_suffixes, np.repeat(run_starts.astype(np.int32), run_lengths)
    )


def _sort_s_type_suffixes(text: np.ndarray, s_suffixes: np.ndarray) -> np.ndarray:
    """Sort S-type suffixes by first byte, then by the substrings between S-type positions.

    A substring that is a prefix of another sorts after it, because it ends at an S-type position.
    """
    if not len(s_suffixes):
        return s_suffixes
    data = text.tobytes()
    codes, dictionary = TextBatch(data, s_suffixes + 1).numbered()
    substrings = [substring + b"\xff" for substring in dictionary.to_numpy(False)] + [
        data[s_suffixes[-1] + 1 :]
    ]
    ranks = np.empty(len(substrings), np.int64)
    ranks[sorted(range(len(substrings)), key=substrings.__getitem__)] = np.arange(
        len(substrings)
    )
    s_suffixes = s_suffixes[
        suffix_array_by_doubling(np.append(ranks[codes], ranks[-1]))
    ]
    return s_suffixes[np.argsort(text[s_suffixes], kind="stable")]


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, run_start: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted S-type suffixes.

    Once a bucket is complete, the predecessors of its suffixes that start with a greater byte are
    appended, in order, to the later buckets.
    """
    s_offsets = lengths_to_offsets(np.bincount(text[s_suffixes], minlength=256))
    induced = [[np.empty(0, np.int64)] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(text)).tolist():
        l_suffixes = _expand_runs(np.concatenate(induced[byte]), run_start)
        bucket = np.concatenate(
            [l_suffixes, s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]]
        )
        buckets.append(bucket)
        prev = bucket - 1
        prev = prev.compress((text[prev] > byte) & (prev >= 0))
        prev = prev[np.argsort(text[prev], kind="stable")]
        for group in np.split(prev, np.flatnonzero(run_start_mask(text[prev])))[1:]:
            induced[text[group[0]]].append(group)
    return np.concatenate(buckets)


def _expand_runs(run_ends: np.ndarray, run_start: np.ndarray) -> np.ndarray:
    """Expand run ends into all positions in their runs, ordered by distance from the run end.

    This accounts for the L-type suffixes that a bucket induces into itself.
    """
    lengths = run_ends - run_start[run_ends]
    long_runs = np.flatnonzero(lengths > 0)
    distances = concat_ranges(np.ones(len(long_runs), np.int64), lengths[long_runs])
    positions = np.repeat(run_ends[long_runs], lengths[long_runs]) - distances
    return np.concatenate([run_ends, positions[np.argsort(distances, kind="stable")]])


def build_lcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in `order` with the previous one, or 0 for the first.

    If the same byte precedes both suffixes, the LCP is one less than at the previous text position,
    so only irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi 2009).
    """
    prev_bytes = text[order - 1].astype(np.int16)
    prev_bytes[order == 0] = -1
    irreducible = np.flatnonzero(run_start_mask(prev_bytes))[1:]
    match_ends = np.arange(len(text))
    match_ends[order[irreducible]] += _match_lengths(
        text, order[irreducible], order[irreducible - 1]
    )
    return np.maximum.accumulate(match_ends)[order] - order


def _match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    padded = np.concatenate([text, np.zeros(len(text) + 16, np.uint8)])
    max_lengths = len(text) - np.maximum(left, right)
    lengths = max_lengths.copy()
    pending = np.arange(len(left))
    offset = 0
    block_size = 16
    while len(pending):
        blocks = sliding_window_view(padded[offset:], block_size)
        mismatches = blocks[left[pending]] != blocks[right[pending]]
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(pending)), first_mismatch]
        lengths[pending[has_mismatch]] = offset + first_mismatch[has_mismatch]
        offset = block_size = offset + block_size
        pending = pending[~has_mismatch & (max_lengths[pending] > offset)]
    return np.minimum(lengths, max_lengths)
