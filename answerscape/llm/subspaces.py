"""Pigeonhole filter for vector similarity joins, with grid partitioning of each subspace.

Unit vectors with cosine similarity of at least ``c`` have a squared distance of at most ``2 - 2c``.
That distance is a sum over ``m`` blocks of coordinates, so at least one block contributes no more
than ``(2 - 2c) / m``. Vectors are rotated first to spread their norm evenly across the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from answerscape.llm.arrays import owners, concat_ranges

BLOCK_WIDTH = 8

# Coordinates are quantised to multiples of 1/1024. Squared distances are then integers that
# float32 represents exactly, so every task makes the same decision for a given pair.
_SCALE = 1024
_LEAF_ROWS = 256
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class Subspaces:
    """Splits vectors of roughly ``dimensions`` components into fixed-width blocks."""

    dimensions: int
    min_cosine: float

    @property
    def blocks(self) -> int:
        """The number of blocks, rounded up to a power of two as the rotation requires."""
        return 1 << (math.ceil(self.dimensions / BLOCK_WIDTH) - 1).bit_length()

    @property
    def budget(self) -> int:
        """The per-block squared distance threshold, including a margin for quantisation error."""
        radius = _SCALE * math.sqrt((2 - 2 * self.min_cosine) / self.blocks)
        return math.ceil((radius + math.sqrt(BLOCK_WIDTH)) ** 2) + 1

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, rotate and quantise vectors into a (block, vector, coordinate) array.

        The rotation is a Hadamard transform with random signs. Shorter vectors are zero-padded and
        longer ones are truncated, which can only reduce the distance between them.
        """
        width = self.blocks * BLOCK_WIDTH
        rotated = np.zeros((width, len(vectors)))
        normalised = vectors / np.sqrt(np.square(vectors).sum(axis=1))[:, None]
        rotated[: vectors.shape[1]] = normalised.T[:width]
        rotated *= np.random.default_rng(0).choice([-1.0, 1.0], (width, 1))
        for level in range(width.bit_length() - 1):
            halves = rotated.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
        rounded = np.rint(rotated * (_SCALE / math.sqrt(width))).astype(np.float32)
        return np.ascontiguousarray(
            rounded.reshape(self.blocks, BLOCK_WIDTH, -1).swapaxes(1, 2)
        )

    def range_join(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (left, right) index pairs within the distance threshold in one block."""
        targets = np.column_stack([points, -np.square(points).sum(axis=1) / 2])
        for leaf, candidates in self._leaves(points, left, right):
            queries = np.column_stack([points[leaf], np.ones(len(leaf), np.float32)])
            thresholds = -targets[leaf, -1:] - self.budget / 2
            for start in range(0, len(candidates), _ROWS_PER_BATCH):
                batch = candidates[start : start + _ROWS_PER_BATCH]
                matches = np.flatnonzero(
                    queries @ targets.take(batch, axis=0).T >= thresholds
                )
                yield leaf[matches // len(batch)], batch[matches % len(batch)]

    def within_budget(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the index pairs that are within the distance threshold in one block."""
        diffs = points[left] - points[right]
        return np.einsum("ij,ij->i", diffs, diffs) <= self.budget

    def _leaves(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each k-d tree leaf of ``left`` with the ``right`` points near its bounding box."""
        if not len(left) or not len(right):
            return
        coords = points.take(left, axis=0).T.copy()
        diffs = points.take(right, axis=0).T.copy()
        diffs -= diffs.clip(
            coords.min(axis=1, keepdims=True), coords.max(axis=1, keepdims=True)
        )
        candidates = right[np.einsum("ij,ij->j", diffs, diffs) <= self.budget]
        if len(left) <= _LEAF_ROWS:
            yield left, candidates
        else:
            for half in np.array_split(
                left[coords[coords.var(axis=1).argmax()].argsort()], 2
            ):
                yield from self._leaves(points, half, candidates)


@dataclass(frozen=True)
class Grid:
    """A grid partitioning of one block, defined by the cell boundaries along each axis."""

    borders: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, min_cells: int) -> Grid:
        """Fit a grid that targets at least ``min_cells`` cells, split at sample quantiles."""
        bins = [1] * BLOCK_WIDTH
        while math.prod(bins) < min_cells:
            bins[bins.index(min(bins))] += 1
        quantiles = (
            np.quantile(axis, np.arange(1, n) / n) for axis, n in zip(sample.T, bins)
        )
        return cls(tuple(np.unique(np.floor(splits)) for splits in quantiles))

    def place(
        self, points: np.ndarray, budget: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each point to its primary cell and replicate it to nearby higher-numbered cells.

        A cell is nearby if its squared distance from the point is at most ``budget``. Returns the
        point indices, cell ids and a mask of primary assignments. Two points within ``budget``
        share exactly one cell that is primary for at least one of them: the higher-numbered of
        their primary cells.
        """
        row_ids = np.arange(len(points))
        primary_cells, cells = np.zeros((2, len(points)), np.int64)
        slack = np.full(len(points), float(budget))
        for axis, splits in zip(points.T.astype(np.float64), self.borders):
            primary_cells = primary_cells * (len(splits) + 1) + np.searchsorted(
                splits, axis
            )
            coords, radius = axis[row_ids], np.sqrt(slack) + 1
            first_bin = np.searchsorted(splits, coords - radius)
            num_bins = np.searchsorted(splits, coords + radius) - first_bin + 1
            bins = concat_ranges(first_bin, num_bins)
            source = owners(num_bins)
            edges = np.concatenate([[-np.inf], splits, [np.inf]])
            coords = coords[source]
            slack = slack[source] - np.square(
                coords - coords.clip(edges[bins], edges[bins + 1])
            )
            in_range = slack >= 0
            cells = (cells[source] * (len(splits) + 1) + bins)[in_range]
            row_ids = row_ids[source][in_range]
            slack = slack[in_range]
        mask = cells >= primary_cells[row_ids]
        return row_ids[mask], cells[mask], (cells == primary_cells[row_ids])[mask]
