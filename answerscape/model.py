"""A clustering model: a small set of integer centres and their training state."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np

from answerscape.settings import FitSettings


def total_centre_shift(old_centres: np.ndarray, new_centres: np.ndarray) -> float:
    """Sum the squared distance that each slot's centre moved, including duplicate centres."""
    return float(np.square(new_centres - old_centres, dtype=np.float64).sum())


@dataclass(frozen=True, eq=False)
class Model:
    """Cluster centres in the (language, score) plane.

    Multiple slots may hold the same centre. They form a single cluster, identified by its lowest
    slot, and are updated together.

    Attributes:
        name: Identifies the model among those fitted or scored in the same pass.
        slots: Centre ids in ascending order.
        centres: One ``(x, y)`` row per slot.
        settings: Spread and stopping criteria.
        k: Number of centres per language, if the model specifies one.
        iterations: Number of completed iterations, including earlier runs.
        converged: Whether the total centre shift of the last iteration was below ``settings.eta``.
        history: The centres before each iteration of this run.
    """

    name: str
    slots: np.ndarray = field(repr=False)
    centres: np.ndarray = field(repr=False)
    settings: FitSettings = FitSettings()
    k: int | None = None
    iterations: int = 0
    converged: bool = False
    history: tuple[np.ndarray, ...] = field(default=(), repr=False)

    @classmethod
    def of(cls, name: str, centres: Iterable[tuple[int, int, int]], **kwargs) -> Model:
        """Build a model from ``(slot, x, y)`` triples in any order."""
        table = np.array(sorted(set(centres)), dtype=np.int64).reshape(-1, 3)
        if np.any(np.diff(table[:, 0]) == 0):
            raise ValueError(f"model {name!r} has two different centres in one slot")
        return cls(name, table[:, 0], table[:, 1:], **kwargs)

    @cached_property
    def clusters(self) -> dict[tuple[int, int], int]:
        """A mapping from each distinct centre to its lowest slot."""
        slot_by_centre: dict[tuple[int, int], int] = {}
        for slot, (x, y) in zip(self.slots.tolist(), self.centres.tolist()):
            slot_by_centre.setdefault((x, y), slot)
        return slot_by_centre

    @property
    def start(self) -> np.ndarray:
        """The initial centres of this run."""
        return self.history[0] if self.history else self.centres

    @property
    def finished(self) -> bool:
        """Whether the fit has converged or reached the iteration limit."""
        return self.steps_left() == 0

    def steps_left(self, pause_after: int | None = None) -> int:
        """Return the number of remaining iterations, optionally up to iteration ``pause_after``."""
        max_iter = self.settings.max_iter
        if pause_after is not None:
            max_iter = min(max_iter, pause_after)
        return 0 if self.converged else max(max_iter - self.iterations, 0)

    def stepped(self, centres: np.ndarray) -> Model:
        """Return a copy advanced by one iteration, with the updated ``centres``."""
        return replace(
            self,
            centres=centres,
            iterations=self.iterations + 1,
            converged=total_centre_shift(self.centres, centres) < self.settings.eta,
            history=(*self.history, self.centres),
        )

    def restarted(self) -> Model:
        """Return a copy with the same centres and its training state reset."""
        return replace(self, iterations=0, converged=False, history=())
