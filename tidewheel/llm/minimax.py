"""Minimax partitioning of a sequence, using only summary statistics of its key ranges."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple


class GroupRange(NamedTuple):
    """Summary of the consecutive atomic groups whose keys differ only in the low ``shift`` bits."""

    first_key: int
    shift: int
    size: int
    largest: int
    n_groups: int
    n_rows: int


class MinimaxPartition:
    """Find the minimum capacity that fits the ranges into ``n_parts`` contiguous partitions.

    A range with multiple groups is assumed to be splittable at any offset, so ``capacity`` is a
    lower bound. It is the exact optimum once ``undecided`` is empty.

    Attributes:
        undecided: indices of the ranges that a partition boundary would split.
    """

    def __init__(self, ranges: Sequence[GroupRange], n_parts: int) -> None:
        self._stretches, self._n_parts = ranges, n_parts
        self._starts = [0, *accumulate(group_range.size for group_range in ranges)]
        self._total = self._starts[-1]
        max_group_size = max(group_range.largest for group_range in ranges)
        capacities = range(max_group_size, self._total + 1)
        self.capacity = capacities[bisect_left(capacities, True, key=self._is_feasible)]
        boundaries = (
            (end, self._stretch_at(end)) for end in self._fill_greedily(self.capacity)
        )
        self.undecided = [
            index for end, index in boundaries if end > self._starts[index]
        ]

    def cuts(self) -> list[int]:
        """Return the starting range index of every partition after the first.

        Greedy packing leaves all spare capacity in the last partitions, and can leave them empty
        after a very large group. Each cut is therefore placed as close to an even split as the
        capacity allows.
        """
        starts = self._starts
        min_cuts = [len(self._stretches)]
        for _ in range(self._n_parts - 1):
            min_cuts.append(bisect_left(starts, starts[min_cuts[-1]] - self.capacity))
        cuts = [0]
        for n_remaining in reversed(range(1, self._n_parts)):
            start = starts[cuts[-1]]
            target = start + (self._total - start) / (n_remaining + 1)
            hi = self._stretch_at(start + self.capacity)
            lo = min(max(min_cuts[n_remaining], cuts[-1] + 1), hi)
            hi = max(min(hi, len(self._stretches) - n_remaining), lo)
            index = bisect_left(starts, target, lo, hi)
            cuts.append(
                min(
                    max(index - 1, lo), index, key=lambda cut: abs(starts[cut] - target)
                )
            )
        return cuts[1:]

    def _is_feasible(self, capacity: int) -> bool:
        return self._fill_greedily(capacity)[-1] == self._total

    def _fill_greedily(self, capacity: int) -> list[int]:
        """Return each partition's end offset when packed greedily up to ``capacity``."""
        ends = [0]
        for _ in range(self._n_parts):
            end = min(ends[-1] + capacity, self._total)
            index = self._stretch_at(end)
            is_atomic = end < self._total and self._stretches[index].n_groups == 1
            ends.append(self._starts[index] if is_atomic else end)
        return ends[1:]

    def _stretch_at(self, offset: int) -> int:
        return bisect_right(self._starts, offset) - 1
