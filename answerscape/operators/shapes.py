"""K-means clustering of thread shapes: question score, best answer score and answer count."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from answerscape.bounded import collect_bounded, coalesce_by_row_count, create_local_df
from answerscape.errors import ConvergenceError
from answerscape.functions.arithmetic import weighted_mean
from answerscape.operators.threads import answered, summarise_threads_with_counts
from answerscape.session import checkpoint

SHAPE_COLUMNS = ("question_score", "high_score", "answers")
SHAPE_MODEL_SCHEMA = (
    "cluster_no int, centre array<double>, means array<double>, scales array<double>"
)

_FEATURE_COLUMNS = tuple(f"log_{name}" for name in SHAPE_COLUMNS)

Vector = tuple[float, ...]


@dataclass(frozen=True)
class ShapeModel:
    """Cluster centres of signed-log features, and the scaling used to compute distances.

    A scaled feature is ``(feature - mean) * scale``; the scale of a constant feature is 0.
    """

    means: Vector = (0.0,) * len(SHAPE_COLUMNS)
    scales: Vector = (0.0,) * len(SHAPE_COLUMNS)
    centres: Mapping[int, Vector] = field(default_factory=dict)

    def label(self, shapes: DataFrame) -> DataFrame:
        """Add the ``cluster_no`` of the nearest centre. The input must have ``SHAPE_COLUMNS``."""
        return (
            _with_features(shapes)
            .withColumn("cluster_no", _nearest_centre(self))
            .drop(*_FEATURE_COLUMNS)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with ``SHAPE_MODEL_SCHEMA``."""
        rows = [
            (cluster_no, centre, self.means, self.scales)
            for cluster_no, centre in self.centres.items()
        ]
        return create_local_df(spark, rows, SHAPE_MODEL_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> ShapeModel:
        """Load a model from the output of ``to_table``."""
        rows = collect_bounded(table, "shape centres")
        if not rows:
            return cls()
        centres = {row.cluster_no: tuple(row.centre) for row in rows}
        return cls(tuple(rows[0].means), tuple(rows[0].scales), centres)


def compute_thread_shapes(postings: DataFrame) -> DataFrame:
    """Return ``qid`` and the ``SHAPE_COLUMNS`` for each answered question."""
    return answered(summarise_threads_with_counts(postings)).select(
        "qid", *SHAPE_COLUMNS
    )


def fit_shapes(
    shapes: DataFrame, tolerance: float = 0.005, max_iter: int = 300
) -> ShapeModel:
    """Fit up to eight k-means clusters to the distinct shapes, weighted by their counts.

    The initial clusters are the eight octants (each feature above or below its mean), so the fit is
    deterministic and can only improve on that grouping. It converges when another iteration would
    reassign at most a ``tolerance`` fraction of the questions, and raises ``ConvergenceError``
    after ``max_iter`` iterations.
    """
    cells = checkpoint(
        _with_features(shapes.groupBy(*SHAPE_COLUMNS).agg(count("*").alias("weight")))
    )
    cells = coalesce_by_row_count(cells, cells.count())
    scaler = _fit_scaler(cells)
    aggregations = (
        F.sum("weight").alias("size"),
        F.sum(when(col("no") != col("previous"), col("weight"))).alias("arrivals"),
        array(*(weighted_mean(col(feature)) for feature in _FEATURE_COLUMNS)).alias(
            "centre"
        ),
    )

    def update_centres(
        previous_labels: Column, labels: Column
    ) -> tuple[ShapeModel, bool]:
        """Return the model with centres recomputed from ``labels``, and a convergence flag."""
        labelled = cells.withColumns({"previous": previous_labels, "no": labels})
        clusters = collect_bounded(
            labelled.groupBy("no").agg(*aggregations), "shape centres"
        )
        reassigned_count = sum(cluster.arrivals or 0 for cluster in clusters)
        converged = reassigned_count <= tolerance * sum(
            cluster.size for cluster in clusters
        )
        centres = {cluster.no: tuple(cluster.centre) for cluster in sorted(clusters)}
        return replace(scaler, centres=centres), converged

    octant = _octant(scaler)
    model, _ = update_centres(octant, octant)
    next_model, _ = update_centres(octant, _nearest_centre(model))
    for _ in range(max_iter):
        updated_model, converged = update_centres(
            _nearest_centre(model), _nearest_centre(next_model)
        )
        if converged:
            return model
        model, next_model = next_model, updated_model
    raise ConvergenceError(
        f"the shape clusters have not settled after {max_iter} steps"
    )


def _with_features(shapes: DataFrame) -> DataFrame:
    signed_logs = (
        signum(name) * log1p(F.abs(col(name).cast("double"))) for name in SHAPE_COLUMNS
    )
    return shapes.withColumns(dict(zip(_FEATURE_COLUMNS, signed_logs)))


def _fit_scaler(cells: DataFrame) -> ShapeModel:
    moments = [
        struct(
            weighted_mean(value),
            weighted_mean(value * value),
            F.min(value) < F.max(value),
        )
        for value in map(col, _FEATURE_COLUMNS)
    ]
    means, scales = [], []
    for mean, mean_square, has_variance in cells.agg(*moments).first():
        variance = mean_square - mean**2 if has_variance else 0.0
        means.append(mean or 0.0)
        scales.append(1 / math.sqrt(variance) if variance > 0 else 0.0)
    return ShapeModel(tuple(means), tuple(scales))


def _octant(model: ShapeModel) -> Column:
    scaling_params = zip(_FEATURE_COLUMNS, model.means, model.scales)
    return sum(
        ((col(feature) - mean) * scale > 0).cast("int") * 2**position
        for position, (feature, mean, scale) in enumerate(scaling_params)
    )


def _nearest_centre(model: ShapeModel) -> Column:
    """Return the nearest cluster's number. Distances are inlined because lambdas lack codegen."""

    def distance_struct_sql(cluster_no: int, centre: Vector) -> str:
        axes = zip(_FEATURE_COLUMNS, centre, model.scales)
        distance = " + ".join(
            f"pow(({name} - {coord}D) * {scale}D, 2)" for name, coord, scale in axes
        )
        return f"struct({distance} AS distance, {cluster_no} AS no)"

    if not model.centres:
        return lit(None).cast("int")
    return expr(
        f"array_min(array({', '.join(starmap(distance_struct_sql, model.centres.items()))})).no"
    )
