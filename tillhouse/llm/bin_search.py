"""Bin packing for a single shard: best-fit decreasing, improved by swap-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the fullest bin with enough free space. Return each item's bin index."""
    bins = np.empty(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def improve_packing(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Swap items between underfull bins while the sum of squared loads increases. Item sizes must be positive.

    This shifts load from lighter bins to fuller ones until they are empty. The search stops at a local optimum or
    when the bin count reaches its lower bound. Return each item's bin index, renumbered consecutively from 0.
    """
    bins = bins.copy()
    loads = np.bincount(bins, sizes).astype(np.int64)
    min_bins = -(-sizes.sum() // capacity)
    improved = True
    while improved and np.count_nonzero(loads) > min_bins:
        improved = False
        for source_bin in np.argsort(loads, kind="stable").tolist():
            while 0 < loads[source_bin] < capacity and _apply_best_swap(
                source_bin, sizes, bins, loads, capacity
            ):
                improved = True
    return np.unique(bins, return_inverse=True)[1]


def _apply_best_swap(
    source_bin: int,
    sizes: np.ndarray,
    bins: np.ndarray,
    loads: np.ndarray,
    capacity: int,
) -> bool:
    """Apply the best improving swap, if any, of one or two items in `source_bin` for at most one in another bin."""
    is_eligible = (loads > 0) & (loads < capacity)
    is_eligible[source_bin] = False
    target_items = np.flatnonzero(is_eligible[bins])
    if not len(target_items):
        return False
    # Each eligible bin has one candidate per item it could swap out, plus one for a one-way move.
    target_bins = np.concatenate([bins[target_items], np.flatnonzero(is_eligible)])
    incoming_sizes = np.zeros(len(target_bins), np.int64)
    incoming_sizes[: len(target_items)] = sizes[target_items]

    subset_sizes, subsets = _get_swap_candidates(
        np.flatnonzero(bins == source_bin), sizes
    )
    target_loads = loads[target_bins]
    # The gain is convex in the net load moved, so only the largest and smallest feasible subsets can be optimal.
    cumulative_counts = np.cumsum(np.bincount(subset_sizes, minlength=capacity + 1))
    largest = cumulative_counts[incoming_sizes + capacity - target_loads] - 1
    smallest = cumulative_counts[
        np.maximum(incoming_sizes - (capacity - loads[source_bin]) - 1, 0)
    ]
    choices = np.stack([largest, smallest])
    load_deltas = subset_sizes.take(choices, mode="clip") - incoming_sizes
    gains = (
        load_deltas
        * (target_loads - loads[source_bin] + load_deltas)
        * (smallest <= largest)
    )
    best_choice, best_target = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best_choice, best_target] <= 0:
        return False

    bins[subsets[choices[best_choice, best_target]]] = target_bins[best_target]
    if best_target < len(target_items):
        bins[target_items[best_target]] = source_bin
    loads[source_bin] -= load_deltas[best_choice, best_target]
    loads[target_bins[best_target]] += load_deltas[best_choice, best_target]
    return True


def _get_swap_candidates(
    items: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct totals of one or two items, and an item pair for each. A single item is `(i, i)`."""
    items = items[np.argsort(sizes[items], kind="stable")]
    # Keep at most two items of each size, since a third adds no new totals.
    keep_mask = np.ones(len(items), bool)
    keep_mask[2:] = sizes[items[2:]] != sizes[items[:-2]]
    items = items[keep_mask]
    totals = sizes[items, None] + sizes[items] - np.diag(sizes[items])
    distinct_totals, first_indices = np.unique(totals, return_index=True)
    return (
        distinct_totals,
        items[np.stack(np.divmod(first_indices, len(items)), axis=1)],
    )
