"""NumPy helpers for ragged arrays and 64-bit hashes, used inside tasks."""

from __future__ import annotations

import numpy as np

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any key differs from its previous value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection where each bit depends on all input bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    combined = first * GOLDEN_RATIO_64
    combined ^= combined >> np.uint64(29)
    combined += second
    combined *= _FIRST
    return combined


def uint64_windows(data: bytes) -> np.ndarray:
    """Read the eight bytes at every offset as a little-endian uint64, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes in O(log width) passes."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    span = min(width, 8)
    hashes = mix(uint64_windows(data) << np.uint64(64 - 8 * span))
    while span < width:
        step = min(span, width - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span += step
    return hashes[: len(data) - width + 1]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every sliding window of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


class HashSet:
    """A sorted set of 64-bit hashes, optimised for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        bits = min(len(self.hashes).bit_length() + 5, 24)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self.hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that are in the set, and their ranks in it."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        ranks = np.searchsorted(self.hashes, hashes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        found = self.hashes[ranks] == hashes[candidates]
        return candidates[found], ranks[found]
