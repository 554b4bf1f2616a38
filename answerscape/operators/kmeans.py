"""Integer k-means and k-medians on a score histogram, fitting multiple models at once.

Each iteration assigns every point to its nearest centre, then updates each centre to the truncated
mean (or median) of its points. Duplicate centres get the same update, and empty clusters keep their
centre.

An iteration is one Spark aggregation over the cells, shared by all unfinished models. While a
model is provably separable by language, ``language_steps`` runs multiple iterations in a single job
instead. Both strategies produce the same centres.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from answerscape.bounded import collect_bounded, create_local_df
from answerscape.functions.arithmetic import truncated_mean
from answerscape.model import Model
from answerscape.operators.assignment import label, label_cells
from answerscape.operators.language_steps import (
    advance_by_language,
    is_language_aligned,
)
from answerscape.operators.points import Histogram
from answerscape.operators.quantiles import median, with_cumulative_weight

_log = logging.getLogger(__name__)

# Maximum number of cells per language that a task may hold in memory (about 100 MB).
MAX_CELLS_PER_TASK = 1_000_000

CLUSTER = ("model_name", "slot")


def fit(histogram: Histogram, model: Model) -> Model:
    """Fit one model until it converges or reaches its iteration limit."""
    return fit_all(histogram, [model])[0]


def fit_all(
    histogram: Histogram,
    models: Sequence[Model],
    pause_after: int | None = None,
    max_cells_per_task: int = MAX_CELLS_PER_TASK,
) -> list[Model]:
    """Fit multiple models in shared passes, with the same results as fitting each separately.

    Args:
        histogram: The points to fit.
        models: Newly initialized models, or paused models to resume.
        pause_after: Pause a model once its total iteration count reaches this value.
        max_cells_per_task: If any language has more cells, every iteration runs as an aggregation.
    """
    models_by_name = {model.name: model for model in models}
    if len(models_by_name) != len(models):
        raise ValueError("models that are fitted together need different names")
    fits_in_memory = histogram.widest <= max_cells_per_task
    # Models that may be separable by language: initially all, then those the last iteration found.
    candidates = set(models_by_name)
    while pending := [
        model for model in models_by_name.values() if model.steps_left(pause_after)
    ]:
        separable = [
            m for m in pending if m.name in candidates and is_language_aligned(m)
        ]
        if separable and fits_in_memory:
            updated = advance_by_language(histogram, separable, pause_after)
            # Any model that is still unfinished needs an iteration across all languages next.
            candidates = set()
        else:
            batch = [
                m for m in pending if m.settings.medians == pending[0].settings.medians
            ]
            updated, candidates = _run_shared_iteration(
                label_cells(histogram, batch), batch
            )
        models_by_name.update((model.name, model) for model in updated)
    for model in models_by_name.values():
        outcome = "converged" if model.converged else "stopped"
        _log.info("model %s %s after %d steps", model.name, outcome, model.iterations)
    return list(models_by_name.values())


def compute_cluster_centres(
    labelled: DataFrame, use_medians: bool = False
) -> DataFrame:
    """Compute each cluster's updated centre from the labelled cells.

    Returns ``model_name, slot, members, new_cx, new_cy`` and ``reach``, the maximum Manhattan
    distance from the cluster's current centre to any of its points.
    """
    if use_medians:
        labelled = with_cumulative_weight(labelled, CLUSTER, "x", "y")
    centre_agg = median if use_medians else truncated_mean
    return labelled.groupBy(*CLUSTER).agg(
        F.sum("weight").alias("members"),
        centre_agg("x").alias("new_cx"),
        centre_agg("y").alias("new_cy"),
        expr("max(abs(dx) + abs(dy)) AS reach"),
    )


def update_centroids(
    cells: DataFrame, models: Sequence[Model], language_count: int
) -> DataFrame:
    """Return one k-means update as ``model_name, slot, cx, cy, members, new_cx, new_cy``."""
    slots = create_local_df(
        cells.sparkSession,
        [
            (model.name, slot, model.clusters[cx, cy], cx, cy)
            for model in models
            for slot, (cx, cy) in zip(model.slots.tolist(), model.centres.tolist())
        ],
        "model_name string, slot bigint, cluster bigint, cx bigint, cy bigint",
    )
    new_centres = compute_cluster_centres(label(cells, models, language_count))
    return slots.join(
        new_centres.withColumnRenamed("slot", "cluster"),
        ["model_name", "cluster"],
        "left",
    ).select(
        "model_name",
        "slot",
        "cx",
        "cy",
        coalesce("members", lit(0)).alias("members"),
        coalesce("new_cx", "cx").alias("new_cx"),
        coalesce("new_cy", "cy").alias("new_cy"),
    )


def run_iteration(
    cells: DataFrame, model: Model, language_count: int
) -> tuple[Model, int]:
    """Run one iteration in a single scan of the cells. Return the updated model and point count."""
    labelled = label(cells, [model], language_count)
    clusters = collect_bounded(
        compute_cluster_centres(labelled, model.settings.medians), "centres"
    )
    return _apply_centre_updates(model, clusters), sum(
        cluster.members for cluster in clusters
    )


def _run_shared_iteration(
    labelled: DataFrame, models: Sequence[Model]
) -> tuple[list[Model], set[str]]:
    """Run one iteration for all ``models``.

    Returns the updated models and the names of those that may be separable by language, meaning
    every point was less than ``spread`` from its assigned centre.
    """
    clusters = defaultdict(list)
    for row in collect_bounded(
        compute_cluster_centres(labelled, models[0].settings.medians), "centres"
    ):
        clusters[row.model_name].append(row)
    candidates = {
        model.name
        for model in models
        if all(
            cluster.reach < model.settings.spread for cluster in clusters[model.name]
        )
    }
    return [
        _apply_centre_updates(model, clusters[model.name]) for model in models
    ], candidates


def _apply_centre_updates(model: Model, clusters: Sequence[Row]) -> Model:
    updates = {cluster.slot: (cluster.new_cx, cluster.new_cy) for cluster in clusters}
    centres = [
        updates.get(model.clusters[cx, cy], (cx, cy))
        for cx, cy in model.centres.tolist()
    ]
    return model.stepped(np.array(centres, dtype=np.int64).reshape(-1, 2))
