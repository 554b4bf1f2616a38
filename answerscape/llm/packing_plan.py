"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

The cost depends on the sequence capacity, not on the number of pieces: each combination is
applied in bulk, as many times as its scarcest length allows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """An ordered layout of piece lengths shared by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use each of the ``counts[length]`` pieces exactly once.

    Pieces are matched, longest first, with one piece that exactly fills the remaining space. Later
    passes try two pieces, then three. Any leftovers are packed with best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    inventory = _PieceInventory(counts, capacity)
    patterns = [inventory.consume((capacity,))] if inventory.available[capacity] else []
    for find_exact_fit in (inventory.single, inventory.pair, inventory.triple):
        for length in sorted(counts, reverse=True):
            while inventory.available[length] and (
                lengths := find_exact_fit(capacity - length, (length,))
            ):
                patterns.append(inventory.consume(lengths))
    return patterns + _best_fit_decreasing(inventory.available, capacity)


class _PieceInventory:
    """Unassigned pieces, indexed by the total length of one, two or three pieces.

    Index entries are built lazily and pruned as combinations are exhausted. Balanced combinations
    are tried first, which saves short pieces for small gaps. Each lookup takes the lengths
    ``selected`` so far and returns them extended with lengths that fill the gap exactly.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.available = np.zeros(capacity + 1, np.int64)
        self.available[list(counts)] = list(counts.values())
        self._shorter_by_pair_sum: dict[int, np.ndarray] = {}
        self._longest_by_triple_sum: dict[int, int] = {}

    def single(self, gap: int, selected: tuple[int, ...]) -> tuple[int, ...] | None:
        return self._if_in_stock((*selected, gap))

    def pair(self, gap: int, selected: tuple[int, ...]) -> tuple[int, ...] | None:
        shorter = self._shorter_by_pair_sum.get(gap)
        if shorter is None:
            shorter = np.arange(gap // 2, 0, -1, dtype=np.int32)
        if len(shorter):
            shorter = shorter[
                (self.available[shorter] > 0) & (self.available[gap - shorter] > 0)
            ]
        self._shorter_by_pair_sum[gap] = shorter
        candidates = ((*selected, gap - length, length) for length in map(int, shorter))
        return next(filter(self._if_in_stock, candidates), None)

    def triple(self, gap: int, selected: tuple[int, ...]) -> tuple[int, ...] | None:
        lower_bound = self._longest_by_triple_sum.get(gap, -(-gap // 3))
        for longest in (
            lower_bound + np.flatnonzero(self.available[lower_bound:gap])
        ).tolist():
            if lengths := self.pair(gap - longest, (*selected, longest)):
                self._longest_by_triple_sum[gap] = longest
                return lengths
        return None

    def consume(self, lengths: tuple[int, ...]) -> PackingPattern:
        repeats = self._repeats(lengths)
        np.subtract.at(self.available, list(lengths), repeats)
        return PackingPattern(lengths, repeats)

    def _repeats(self, lengths: tuple[int, ...]) -> int:
        return min(
            int(self.available[length]) // uses
            for length, uses in Counter(lengths).items()
        )

    def _if_in_stock(self, lengths: tuple[int, ...]) -> tuple[int, ...] | None:
        return lengths if self._repeats(lengths) else None


def _best_fit_decreasing(available: np.ndarray, capacity: int) -> list[PackingPattern]:
    """Assign pieces, longest first, to the smallest gap that fits, batching equal lengths."""
    bins_by_gap: list[tuple[int, PackingPattern]] = []
    for length in np.flatnonzero(available)[::-1].tolist():
        remaining = int(available[length])
        while remaining:
            index = bisect_left(bins_by_gap, (length,))
            gap, target = (
                bins_by_gap.pop(index)
                if index < len(bins_by_gap)
                else (capacity, PackingPattern((), remaining))
            )
            per_bin = min(gap // length, remaining)
            n_bins = min(target.repeats, remaining // per_bin)
            insort(
                bins_by_gap,
                (
                    gap - per_bin * length,
                    PackingPattern(target.lengths + (length,) * per_bin, n_bins),
                ),
            )
            if target.lengths and n_bins < target.repeats:
                insort(
                    bins_by_gap,
                    (gap, PackingPattern(target.lengths, target.repeats - n_bins)),
                )
            remaining -= per_bin * n_bins
    return [pattern for _, pattern in bins_by_gap]
