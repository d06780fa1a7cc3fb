"""Bin packing over a histogram of item sizes.

Items of the same size are interchangeable, so each step processes identical bins in bulk. Time and memory depend only
on the capacity, so this scales to billions of items with the same quality as packing them sequentially on one machine.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class SlotRange(NamedTuple):
    """Bin assignment for the items of one size whose ranks are in ``[first_rank, end_rank)``.

    Items fill consecutive bins starting at ``first_bin``, ``per_bin`` in each, contiguously from ``first_offset``.
    """

    size: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Pack ``counts[size]`` items of each size from 1 to ``capacity``.

    The Martello-Toth reduction ("Lower bounds and reduction procedures for the bin packing problem", 1990) first fixes
    bins that are guaranteed to be part of an optimal packing. The remaining items are packed with best-fit decreasing.
    """
    plan = _PackingPlan(counts, capacity)
    sizes = sorted(counts, reverse=True)
    for size in sizes:
        while plan.left[size] and (
            items := find_dominant_bin(plan.left, size, capacity)
        ):
            plan.fix(items)
    for size in sizes:
        while plan.left[size]:
            plan.fit_best(size)
    return plan.slots


def find_dominant_bin(counts: np.ndarray, size: int, capacity: int) -> list[int] | None:
    """Return the item sizes of a bin that provably dominates all other bins with an item of ``size``, or None.

    Bin A dominates bin B if B's items can be partitioned into groups that each fit in place of one of A's items.
    Swapping them converts any packing into one that contains A, without increasing the bin count.
    """
    free_space = capacity - size
    sizes = np.arange(free_space + 1)
    candidates = np.repeat(
        sizes, np.minimum(counts[: free_space + 1] - (sizes == size), 3)
    )
    if not len(candidates):
        return [size]
    largest = int(candidates[-1])
    if largest == free_space:
        return [size, largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None
    # At most two more items fit. Pair each candidate with the largest preceding one that fits alongside it, if any.
    n_partners = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    partners = np.append(0, candidates)[n_partners]
    if (candidates + partners).max() <= largest:
        return [size, largest]
    return (
        [size, largest, int(partners[-1])] if partners[-1] == partners.max() else None
    )


class _PackingPlan:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts, self.capacity = counts, capacity
        self.left = np.array([counts.get(size, 0) for size in range(capacity + 1)])
        self.slots: list[SlotRange] = []
        self.n_bins = 0
        # Runs of partially filled bins as (free space, first bin, bin count), sorted ascending.
        self.open_runs: list[tuple[int, int, int]] = []

    def fix(self, items: list[int]) -> None:
        """Fill and close as many bins as possible with these item sizes. Removing other items preserves dominance."""
        item_counts, offset = Counter(items), 0
        n_bins = min(
            int(self.left[size]) // per_bin for size, per_bin in item_counts.items()
        )
        for size, per_bin in item_counts.items():
            self._place(size, self.n_bins, n_bins, per_bin, offset)
            offset += size * per_bin
        self.n_bins += n_bins

    def fit_best(self, size: int) -> None:
        """Assign items of ``size`` to the fullest run of bins that can hold them, opening new bins if none can."""
        n_items = int(self.left[size])
        best_run_idx = bisect_left(self.open_runs, (size,))
        if best_run_idx < len(self.open_runs):
            free_space, first_bin, n_bins = self.open_runs.pop(best_run_idx)
        else:
            free_space = self.capacity
            first_bin = self.n_bins
            n_bins = max(1, n_items // (self.capacity // size))
            self.n_bins += n_bins
        per_bin = min(free_space // size, n_items)
        n_used = min(n_bins, n_items // per_bin)
        self._place(size, first_bin, n_used, per_bin, self.capacity - free_space)
        if free_space > per_bin * size:
            insort(self.open_runs, (free_space - per_bin * size, first_bin, n_used))
        if n_bins > n_used:
            insort(self.open_runs, (free_space, first_bin + n_used, n_bins - n_used))

    def _place(
        self, size: int, first_bin: int, n_bins: int, per_bin: int, offset: int
    ) -> None:
        first_rank = self.counts[size] - int(self.left[size])
        self.slots.append(
            SlotRange(
                size,
                first_rank,
                first_rank + n_bins * per_bin,
                first_bin,
                per_bin,
                offset,
            )
        )
        self.left[size] -= n_bins * per_bin
