"""Assign each text window an anchor, a fingerprint that depends only on its bytes (winnowing).

Identical windows have the same anchor regardless of position, and adjacent windows usually share
one. A text thus has far fewer anchors than windows, and a window whose anchor occurs once is unique.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from answerscape.llm.arrays import mix, run_starts, sliding_minimum, window_hashes
from answerscape.llm.texts import Texts

# Number of windows hashed per chunk, sized to keep the working arrays in the CPU cache.
_CHUNK_SIZE = 1 << 15
_HALF_WORD_BITS = np.uint64(32)
# Shorter anchors reduce shuffle size. A collision only causes a window to be sorted unnecessarily.
_DROPPED_BITS = np.uint64(16)


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of windows sharing an anchor, with each run's text index, offset and window count."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int, gram: int) -> AnchorRuns:
        """Anchor each window at its minimum-hash n-gram of ``gram`` bytes, the leftmost on ties."""
        changes, anchors = _find_anchor_changes(texts.data, width, gram)
        window_ends = np.maximum(texts.offsets[1:] - width + 1, texts.offsets[:-1])
        boundaries = np.sort(np.concatenate([changes, texts.offsets, window_ends]))
        starts = boundaries[:-1]
        run_lengths = np.diff(boundaries)
        starts = starts[run_lengths > 0]
        run_lengths = run_lengths[run_lengths > 0]
        text_idx = texts.text_at(starts)
        in_bounds = starts < window_ends[text_idx]
        starts = starts[in_bounds]
        run_lengths = run_lengths[in_bounds]
        text_idx = text_idx[in_bounds]
        run_anchors = anchors[np.searchsorted(changes, starts, side="right") - 1]
        return cls(text_idx, starts - texts.offsets[text_idx], run_lengths, run_anchors)


def _find_anchor_changes(
    data: bytes, width: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buffer offsets of the windows where the anchor changes, and each new anchor."""
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    positions = np.arange(_CHUNK_SIZE + width, dtype=np.uint64)
    prev_anchor_pos = -1
    for chunk_start in range(0, len(data) - width + 1, _CHUNK_SIZE):
        gram_hashes = window_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + width - 1], gram
        )
        keys = (
            gram_hashes >> _HALF_WORD_BITS << _HALF_WORD_BITS
            | positions[: len(gram_hashes)]
        )
        min_keys = sliding_minimum(keys, width - gram + 1)
        chunk_changes = run_starts(min_keys)
        anchor_positions = min_keys[chunk_changes].astype(np.uint32).astype(np.int64)
        carried_over = int(chunk_start + anchor_positions[0] == prev_anchor_pos)
        prev_anchor_pos = chunk_start + anchor_positions[-1]
        changes.append(chunk_start + chunk_changes[carried_over:])
        anchors.append(gram_hashes[anchor_positions[carried_over:]])
    return np.concatenate(changes), (
        mix(np.concatenate(anchors)) >> _DROPPED_BITS
    ).view(np.int64)
