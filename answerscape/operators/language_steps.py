"""Run multiple k-means iterations in one Spark job, parallelized by model and language.

If every centre lies on a language's x coordinate and every point is less than ``spread`` from a
centre of its own language, no point can be assigned to another language's centre. The iteration
then decomposes into one independent problem per language. Each task updates its language's centres
for as long as it can verify that condition. Only the convergence check needs all languages, because
it sums their centre movements; it is applied afterwards to the recorded trajectories.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Row
from pyspark.sql.functions import array_contains, col, explode

from answerscape.functions.constants import typed_literal
from answerscape.model import Model
from answerscape.operators.points import Histogram

_GROUP_KEYS = ["model_name", "lang_index"]
_TRAJECTORY_SCHEMA = (
    "model_name string, lang_index int, proven_steps int, heights binary"
)
_TRAJECTORY_ARROW_SCHEMA = pa.schema(
    {
        "model_name": pa.string(),
        "lang_index": pa.int32(),
        "proven_steps": pa.int32(),
        "heights": pa.binary(),
    }
)


def is_language_aligned(model: Model) -> bool:
    """Return whether every centre's x coordinate is a multiple of the language spread."""
    return not np.any(model.centres[:, 0] % model.settings.spread)


def advance_by_language(
    histogram: Histogram, models: Sequence[Model], pause_after: int | None = None
) -> list[Model]:
    """Iterate each model until it stops or may no longer be separable, possibly zero times.

    The caller must check that the models are language-aligned and that each language's cells fit in
    task memory. If the cells have a ``model_name`` column, each applies only to that model.
    """
    params_by_model = {
        m.name: (
            m.centres,
            m.settings.spread,
            m.settings.medians,
            m.steps_left(pause_after),
        )
        for m in models
    }

    def compute_trajectory(group: pa.Table) -> pa.Table:
        group_key = group.select(_GROUP_KEYS).slice(0, 1).to_pylist()[0]
        centres, spread, use_medians, max_steps = params_by_model[
            group_key["model_name"]
        ]
        initial_ys = centres[centres[:, 0] == group_key["lang_index"] * spread, 1]
        prefix_sums = _ScorePrefixSums(
            group["y"].to_numpy(), group["weight"].to_numpy()
        )
        verified_steps, trajectory = prefix_sums.walk(
            initial_ys, max_steps, spread, use_medians
        )
        result = {
            "proven_steps": verified_steps,
            "heights": np.array(trajectory, dtype=np.int64).tobytes(),
        }
        return pa.Table.from_pylist([group_key | result], _TRAJECTORY_ARROW_SCHEMA)

    cells = histogram.cells
    model_names = typed_literal(list(params_by_model), "array<string>")
    if "model_name" in cells.columns:
        cells = cells.filter(array_contains(model_names, col("model_name")))
    else:
        cells = cells.withColumn("model_name", explode(model_names))
    # The cost depends on the iterations rather than the data size. An explicit partition count
    # stops AQE from coalescing the small partitions.
    partition_count = min(
        len(models) * len(histogram.sizes),
        histogram.spark.sparkContext.defaultParallelism,
    )
    groups = cells.repartition(max(partition_count, 1), *_GROUP_KEYS).groupBy(
        *_GROUP_KEYS
    )

    # Collects only one row per model and language.
    trajectories = defaultdict(list)
    for row in groups.applyInArrow(compute_trajectory, _TRAJECTORY_SCHEMA).collect():
        trajectories[row.model_name].append(row)
    return [
        _apply_verified_steps(model, trajectories[model.name], pause_after)
        for model in models
    ]


def _apply_verified_steps(
    model: Model, trajectories: Sequence[Row], pause_after: int | None
) -> Model:
    """Replay the iterations verified for every language, stopping early on convergence."""
    verified_steps = min(
        (row.proven_steps for row in trajectories),
        default=model.steps_left(pause_after),
    )
    updates = []
    for row in trajectories:
        if row.heights:
            indices = np.flatnonzero(
                model.centres[:, 0] == row.lang_index * model.settings.spread
            )
            updates.append(
                (
                    indices,
                    np.frombuffer(row.heights, dtype=np.int64).reshape(
                        -1, len(indices)
                    ),
                )
            )
    for step in range(verified_steps):
        centres = model.centres.copy()
        for indices, centre_ys in updates:
            if step < len(centre_ys):
                centres[indices, 1] = centre_ys[step]
        model = model.stepped(centres)
        if model.converged:
            break
    return model


class _ScorePrefixSums:
    """Prefix sums over one language's cells, sorted by score, to avoid a scan per iteration."""

    def __init__(self, scores: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(scores)
        self.scores = scores[order]
        weights = weights[order]
        self.points_before = np.concatenate(([0], np.cumsum(weights)))
        # Use Python integers because the sum of scores may overflow int64.
        self.total_before = np.concatenate(
            ([0], np.cumsum(self.scores.astype(object) * weights))
        )

    def walk(
        self, centre_ys: np.ndarray, max_steps: int, spread: int, use_medians: bool
    ) -> tuple[int, list[np.ndarray]]:
        """Return the number of verified iterations and the centres' y coordinates after each.

        The trajectory ends early at a fixed point, in which case all ``max_steps`` are verified.
        """
        trajectory = []
        while len(trajectory) < max_steps:
            new_ys = (
                self._step(centre_ys, spread, use_medians) if len(centre_ys) else None
            )
            if new_ys is None:
                return len(trajectory), trajectory
            if np.array_equal(new_ys, centre_ys):
                break
            trajectory.append(centre_ys := new_ys)
        return max_steps, trajectory

    def _step(
        self, centre_ys: np.ndarray, spread: int, use_medians: bool
    ) -> np.ndarray | None:
        """Return updated y coordinates, or None if a point may be assigned to another language."""
        unique_ys, lowest_slot, inverse_indices = np.unique(
            centre_ys, return_index=True, return_inverse=True
        )
        upper_wins_tie = lowest_slot[1:] < lowest_slot[:-1]
        boundaries = (unique_ys[:-1] + unique_ys[1:] - upper_wins_tie) // 2
        split_indices = np.searchsorted(self.scores, boundaries, side="right")
        start = np.append(0, split_indices)
        stop = np.append(split_indices, len(self.scores))
        non_empty = stop > start
        start = start[non_empty]
        stop = stop[non_empty]
        ys = unique_ys[non_empty]
        if (
            max((ys - self.scores[start]).max(), (self.scores[stop - 1] - ys).max())
            >= spread
        ):
            return None

        sizes = self.points_before[stop] - self.points_before[start]
        if use_medians:
            ranks = self.points_before[start] + np.stack(((sizes - 1) // 2, sizes // 2))
            middle_scores = self.scores[
                np.searchsorted(self.points_before, ranks, side="right") - 1
            ]
            total, count = middle_scores.sum(axis=0), 2
        else:
            total = self.total_before[stop] - self.total_before[start]
            count = sizes
        unique_ys[non_empty] = np.sign(total) * (np.abs(total) // count)
        return unique_ys[inverse_indices]
