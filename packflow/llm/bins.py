"""Bin packing within a single task: best-fit decreasing and a lower bound to check its quality."""

from bisect import bisect_left, insort

import numpy as np

_ROUNDING_STEPS = 12


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the tightest-fitting bin and return zero-based bin ids."""
    order = np.argsort(-lengths, kind="stable")
    free_spaces = []
    bins_by_free_space = {}
    num_bins = 0
    assignments = []
    for length in lengths[order].tolist():
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        bucket = bins_by_free_space.setdefault(free_space - length, [])
        if not bucket:
            insort(free_spaces, free_space - length)
        bucket.append(bin_id)
        assignments.append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function maps lengths so that items which fit in one bin still do, so the sum of
    the mapped lengths bounds the bin count. This takes the best bound from composing two families
    by Fekete and Schepers, "New classes of fast lower bounds for bin packing problems" (2001).
    First, items below a cutoff map to zero, and items leaving less free space than the cutoff map
    to a full bin. Then lengths are rounded to multiples of 1/k of a bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    cutoffs = np.arange(capacity // 2 + 1)
    num_large_items = len(lengths) - np.cumsum(counts)[capacity - cutoffs]
    roundings = [(sizes, capacity)]
    for k in range(1, _ROUNDING_STEPS + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        roundings.append(
            (np.where(remainder == 0, sizes * k, steps * capacity), k * capacity)
        )
    best_bound = min(len(lengths), 1)
    for mapped_sizes, scaled_capacity in roundings:
        prefix_sums = np.concatenate([[0], np.cumsum(mapped_sizes * counts)])
        medium_totals = prefix_sums[capacity - cutoffs + 1] - prefix_sums[cutoffs]
        best_bound = max(
            best_bound, (num_large_items - (-medium_totals // scaled_capacity)).max()
        )
    return int(best_bound)
