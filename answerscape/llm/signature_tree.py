"""Join two collections of sets by Jaccard similarity, using a signature tree for each side.

A set's signature is a bitmap of its tokens. Each node stores the bitwise OR of its descendants'
signatures and their minimum and maximum set sizes. The overlap of two nodes' bitmaps is an upper
bound on the overlap of any two sets below them, so most subtree pairs are pruned without traversal.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from answerscape.llm.arrays import owners

_FAN_OUT = 4
_WORDS_PER_BATCH = 1 << 18


class _Level(NamedTuple):
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _Level:
        first_child = np.arange(0, len(self.bitmaps), _FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, first_child),
            np.minimum.reduceat(self.smallest, first_child),
            np.maximum.reduceat(self.largest, first_child),
        )


def find_similar_sets(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find index pairs from ``left`` and ``right`` whose sets meet the Jaccard threshold.

    Returns the left indices, right indices and intersection sizes, excluding self-pairs.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    bitmaps = _build_signatures(sets, sizes)
    left, right = (side[np.argsort(sizes[side])] for side in (left, right))
    levels = [
        tuple(_Level(bitmaps[side], sizes[side], sizes[side]) for side in (left, right))
    ]
    while max(len(level.bitmaps) for level in levels[-1]) > _FAN_OUT:
        levels.append(tuple(level.parents() for level in levels[-1]))

    left_idx = right_idx = np.zeros(1, np.int64)
    left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    for left_level, right_level in reversed(levels):
        left_idx = (left_idx[:, None] * _FAN_OUT + left_offsets).ravel()
        right_idx = (right_idx[:, None] * _FAN_OUT + right_offsets).ravel()
        in_bounds = (left_idx < len(left_level.bitmaps)) & (
            right_idx < len(right_level.bitmaps)
        )
        left_idx = left_idx[in_bounds]
        right_idx = right_idx[in_bounds]
        overlap = _overlap_upper_bound(left_level, left_idx, right_level, right_idx)
        min_size_sum = left_level.smallest[left_idx].clip(
            overlap
        ) + right_level.smallest[right_idx].clip(overlap)
        may_match = 100 * overlap >= min_percent * (min_size_sum - overlap)
        left_idx = left_idx[may_match]
        right_idx = right_idx[may_match]
        overlap = overlap[may_match]

    is_distinct = left[left_idx] != right[right_idx]
    return (
        left[left_idx][is_distinct],
        right[right_idx][is_distinct],
        overlap[is_distinct],
    )


def _build_signatures(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build bitmaps with one bit per shared token, so the overlap bound is exact for leaves."""
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    bit_idx = (np.cumsum(is_shared) - 1)[token_ids][is_shared[token_ids]]
    n_words = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(sets) * n_words, np.uint64)
    masks = np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    np.add.at(
        bitmaps, owners(sizes)[is_shared[token_ids]] * n_words + bit_idx // 64, masks
    )
    return bitmaps.reshape(len(sets), n_words)


def _overlap_upper_bound(
    left_level: _Level, left_idx: np.ndarray, right_level: _Level, right_idx: np.ndarray
) -> np.ndarray:
    overlap = np.minimum(left_level.largest[left_idx], right_level.largest[right_idx])
    batch_size = _WORDS_PER_BATCH // left_level.bitmaps.shape[1] + 1
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(left_idx), batch_size)
    ):
        shared_bits = (
            left_level.bitmaps[left_idx[batch]] & right_level.bitmaps[right_idx[batch]]
        )
        overlap[batch] = overlap[batch].clip(
            max=np.bitwise_count(shared_bits).sum(axis=1, dtype=np.int64)
        )
    return overlap
