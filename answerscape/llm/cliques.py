"""Detect large cliques of near-duplicates that need no pairwise comparison.

Two vectors within half the threshold angle of a centre are within the full angle of each other. So
all vectors in such a ball are pairwise connected, and each one's degree within the ball equals the
number of other members.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from answerscape.llm.arrays import normalise_rows

# Minimum number of sampled vectors a group needs to be assigned a ball.
_MIN_SAMPLED = 16
# Safety margin so that rounding errors cannot admit vectors just outside a ball.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Unit-length ball centres, and the minimum cosine similarity to a centre for membership."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, cosine_threshold: float) -> Cliques:
        """Centre a ball on each dense region of the sample. Missing one only affects performance."""
        sample, centres = normalise_rows(sample), []
        adjacency = np.array([sample @ vector >= cosine_threshold for vector in sample])
        while (
            neighbours := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= _MIN_SAMPLED:
            centres.append(sample[neighbours].mean(axis=0))
            adjacency[:, neighbours] = False
        half_angle = math.acos(cosine_threshold) / 2
        centres = normalise_rows(np.reshape(centres, (-1, sample.shape[1])))
        return cls(centres, math.cos(half_angle) + _MARGIN)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of a ball containing each vector, or -1 if there is none."""
        if not len(self.centres) or vectors.shape[1] != self.centres.shape[1]:
            return np.full(len(vectors), -1)
        cosines = normalise_rows(vectors) @ self.centres.T
        return np.where(
            cosines.max(axis=1) >= self.min_cosine, cosines.argmax(axis=1), -1
        )
