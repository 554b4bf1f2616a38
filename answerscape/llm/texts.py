"""Batches of texts stored in a single UTF-8 buffer for vectorised processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from answerscape.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    uint64_windows,
    mix,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
)

SPACE = ord(" ")

# ``bytes.translate`` table that lowercases A-Z and maps ASCII whitespace to a space.
LOWER_CASE_WORDS = bytes(
    SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        if not len(values):
            return cls(b"", np.zeros(1, np.int64))
        values = values.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        """A ``uint8`` view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each buffer position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def to_arrow(self, kind: pa.DataType = pa.large_binary()) -> pa.Array:
        """Return the texts as a zero-copy Arrow array with 64-bit offsets."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(kind, len(self), buffers)

    def cut(self, split_mask: np.ndarray) -> tuple[Texts, np.ndarray]:
        """Split before each flagged byte. Return the segments and each text's offset into them."""
        boundaries = np.append(split_mask, True)
        boundaries[self.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return Texts(self.data, boundaries), np.searchsorted(boundaries, self.offsets)


@dataclass(frozen=True)
class Terms:
    """Hashed words or n-grams. The terms of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def words(cls, texts: Texts, translation_table: bytes = LOWER_CASE_WORDS) -> Terms:
        """Apply ``translation_table`` to the bytes, split on spaces and hash each word."""
        data = texts.data.translate(translation_table)
        non_space = np.frombuffer(data, np.uint8) != SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = non_space[1:] & non_space[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(non_space & ~continues_word[:-1])
        lengths = np.flatnonzero(non_space & ~continues_word[1:]) + 1 - starts
        return cls(
            _hash_slices(data, starts, lengths), np.searchsorted(starts, texts.offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of terms in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each term belongs to."""
        return owners(self.counts)

    def of_text(self, index: int) -> np.ndarray:
        """Return the term hashes of the text at ``index``."""
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    def ngrams(self, size: int) -> Terms:
        """Return the hashed n-grams of ``size`` terms within each text."""
        hashes = self.hashes
        for step in range(1, size):
            hashes = combine_hashes(hashes[:-1], self.hashes[step:])
        counts = (self.counts - size + 1).clip(min=0)
        return Terms(
            hashes[concat_ranges(self.offsets[:-1], counts)], lengths_to_offsets(counts)
        )

    def distinct(self) -> Terms:
        """Return each text's terms, deduplicated and in ascending hash order."""
        hashes = self.hashes.copy()
        for start, end in pairwise(self.offsets.tolist()):
            hashes[start:end].sort()
        unique_indices = run_starts(self.owners, hashes)
        return Terms(
            hashes[unique_indices], np.searchsorted(unique_indices, self.offsets)
        )


class SegmentCache:
    """Caches the results of an expensive function for short text segments, such as words.

    Segments and values are stored in two Arrow arrays, which are cleared on exceeding ``MAX_BYTES``.
    """

    MAX_BYTES = 32 << 20
    SEGMENTS_PER_CALL = 256

    def __init__(
        self, func: Callable[[list[str]], Sequence], kind: pa.DataType
    ) -> None:
        self._compute, self._kind = func, kind
        self._segments = pa.array([], pa.large_string())
        self._values = pa.array([], kind)

    def __call__(self, segments: Texts) -> pa.Array:
        """Return the value for each segment, computing it on a cache miss."""
        if self._segments.nbytes + self._values.nbytes > self.MAX_BYTES:
            self._segments, self._values = self._segments[:0], self._values[:0]
        encoded = segments.to_arrow(pa.large_string()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._segments, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        misses = encoded.dictionary.filter(cache_indices < 0)
        step = self.SEGMENTS_PER_CALL
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        batches = (
            np.asarray(misses[i : i + step]).tolist()
            for i in range(0, len(misses), step)
        )
        computed = (pa.array(self._compute(batch), self._kind) for batch in batches)
        self._values = pa.concat_arrays([self._values, *computed])
        self._segments = pa.concat_arrays([self._segments, misses])
        return self._values.take(cache_indices).take(encoded.indices)


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty slices in 8-byte blocks. Most words fit in the first block."""
    blocks = uint64_windows(data)

    def hash_blocks(indices: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (8 * (8 - remaining).clip(min=0)).view(np.uint64)
        return mix(
            (blocks[indices] << unused_bits)
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_ids = np.repeat(long_words, extra_blocks)
    offsets = 8 * concat_ranges(1, extra_blocks)
    np.add.at(
        hashes,
        word_ids,
        hash_blocks(starts[word_ids] + offsets, lengths[word_ids] - offsets),
    )
    return hashes
