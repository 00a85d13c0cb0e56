"""Bin packing within a single partition, with a lower bound on the number of bins needed."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the fullest bin they fit. Return zero-based bin ids."""
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    residual_capacities: list[int] = []
    assignments = np.empty(len(sizes), np.int64)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        best_fit_idx = bisect_left(residual_capacities, size)
        if best_fit_idx == len(residual_capacities):
            bin_id = num_bins
            residual = capacity
            num_bins = num_bins + 1
        else:
            residual = residual_capacities[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residual_capacities[best_fit_idx]
        assignments[item_idx] = bin_id
        if new_residual := residual - size:
            if not bins_by_residual[new_residual]:
                insort(residual_capacities, new_residual)
            bins_by_residual[new_residual].append(bin_id)
    return assignments


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins, following Fekete and Schepers (2001).

    A dual feasible function transforms sizes so that any items that fit in a bin still do, so the
    transformed total is also a bound. Returns the tightest of two families, in exact arithmetic.
    """
    size, count = np.unique(sizes.astype(np.int64), return_counts=True)

    # Items below the threshold count as zero; items above capacity - threshold count as a full bin.
    threshold = np.arange(capacity // 2 + 1)
    cum_size = np.append(0, np.cumsum(size * count))
    cum_count = np.append(0, np.cumsum(count))
    lo = size.searchsorted(threshold)
    hi = size.searchsorted(capacity - threshold, "right")
    threshold_lb = (
        cum_count[-1] - cum_count[hi] + _ceil_div(cum_size[hi] - cum_size[lo], capacity)
    )

    # An item strictly between j / (k + 1) and (j + 1) / (k + 1) of a bin counts as j / k of a bin.
    k = np.arange(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1)[:, None]
    j, rem = np.divmod(size * (k + 1), capacity)
    staircase_lb = _ceil_div(
        np.where(rem, j * capacity, size * k) @ count, capacity * k[:, 0]
    )
    return int(max(threshold_lb.max(), staircase_lb.max()))


def _ceil_div(dividend: np.ndarray, divisor: np.ndarray | int) -> np.ndarray:
    return -(-dividend // divisor)
