"""Bin packing on a histogram of item sizes, so the cost is independent of the number of items."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

# The contents of one bin as (item size, item count) pairs.
BinPattern = tuple[tuple[int, int], ...]


def plan_bins(histogram: np.ndarray) -> Counter[BinPattern]:
    """Return the number of bins to fill with each pattern.

    `histogram[size]` is the number of items of that size, and its last index is the bin capacity.
    """
    fixed_bins, remaining_counts = fix_dominant_sets(histogram)
    return fixed_bins + best_fit_decreasing(remaining_counts)


def fix_dominant_sets(histogram: np.ndarray) -> tuple[Counter[BinPattern], np.ndarray]:
    """Apply the reduction procedure of Martello and Toth (1990).

    Returns bins that belong to some optimal packing, and the histogram of the remaining items.

    A set is dominant if any other items that could share a bin with its first item can be swapped
    for its members. Removing items preserves dominance, so each set is fixed as often as possible.
    """
    counts, fixed_bins = histogram.copy(), Counter()
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (complement := _find_dominant_complement(counts, size)) is not None
            ):
                bin_items = Counter((size, *complement))
                n_bins = min(
                    int(counts[item_size]) // n for item_size, n in bin_items.items()
                )
                for item_size, n in bin_items.items():
                    counts[item_size] -= n * n_bins
                fixed_bins[tuple(sorted(bin_items.items(), reverse=True))] += n_bins
                changed = True
    return fixed_bins, counts


def _find_dominant_complement(counts: np.ndarray, size: int) -> tuple[int, ...] | None:
    """Return up to two sizes that are provably optimal to pack with an item of `size`, or None.

    The largest candidate dominates if it fills the bin, or if no three candidates fit and no
    feasible pair sums to more than it. Otherwise, if no three fit, it dominates together with the
    largest size that is the smaller item of a feasible pair, provided both fit.
    """
    free_space = len(counts) - 1 - size
    available_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available_counts, 3))
    if not len(candidates):
        return ()
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return (largest,)
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    partner_idx = np.searchsorted(candidates, free_space - candidates, "right") - 1
    smaller_idx = np.flatnonzero(partner_idx > np.arange(len(candidates)))
    if (
        candidates[smaller_idx] + candidates[partner_idx[smaller_idx]]
    ).max() <= largest:
        return (largest,)
    second_size = int(candidates[smaller_idx[-1]])
    return (largest, second_size) if largest + second_size <= free_space else None


def best_fit_decreasing(histogram: np.ndarray) -> Counter[BinPattern]:
    """Place each item, largest first, in the fullest bin that fits it, updating equal bins in bulk."""
    capacity = len(histogram) - 1
    bins_by_free_space: dict[int, list[tuple[BinPattern, int]]] = defaultdict(list)
    bins_by_free_space[capacity].append(((), int(histogram.sum())))
    for size in np.flatnonzero(histogram)[::-1].tolist():
        n_items, free_space = int(histogram[size]), size
        while n_items:
            while not bins_by_free_space.get(free_space):
                free_space += 1
            pattern, n_bins = bins_by_free_space[free_space].pop()
            items_per_bin = min(free_space // size, n_items)
            n_filled = min(n_bins, n_items // items_per_bin)
            bins_by_free_space[free_space - items_per_bin * size].append(
                ((*pattern, (size, items_per_bin)), n_filled)
            )
            if n_filled < n_bins:
                bins_by_free_space[free_space].append((pattern, n_bins - n_filled))
            n_items -= items_per_bin * n_filled
    return Counter(
        {
            pattern: n
            for bins in bins_by_free_space.values()
            for pattern, n in bins
            if pattern
        }
    )
