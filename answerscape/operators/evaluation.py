"""Clustering evaluation metrics, computed from histogram cells without pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
)

from answerscape.bounded import broadcast_if_small, create_local_df
from answerscape.functions.arithmetic import (
    as_decimal,
    ratio,
    squared_norm,
    weighted_mean,
)
from answerscape.model import Model
from answerscape.operators.assignment import cell_squared_error, label, label_cells
from answerscape.operators.kmeans import CLUSTER
from answerscape.operators.model_tables import build_model_table
from answerscape.operators.points import Histogram
from answerscape.session import get_shuffle_partitions


def compute_silhouette_scores(
    histogram: Histogram, models: Sequence[Model]
) -> DataFrame:
    """Return ``build_model_table`` with each model's ``clusters`` and exact mean ``silhouette``.

    Uses squared Euclidean distance. A point's mean squared distance to a cluster's points equals
    its squared distance to the cluster mean plus the cluster variance, so three statistics per
    cluster replace pairwise comparisons. The silhouette is null with fewer than two clusters.
    """

    def mean(column: str) -> Column:
        return ratio(F.sum(as_decimal(column) * col("weight")), F.sum("weight"))

    def mean_sq_distance(cluster: Column) -> Column:
        return (
            squared_norm(col("x") - cluster.x, col("y") - cluster.y) + cluster.variance
        )

    labelled = label_cells(histogram, models)
    # Moments about the centre are small, which avoids catastrophic cancellation.
    variance = ratio(F.sum(cell_squared_error()), F.sum("weight")) - squared_norm(
        mean("dx"), mean("dy")
    )
    moments = (
        labelled.groupBy(*CLUSTER)
        .agg(
            F.sum("weight").alias("size"),
            mean("x").alias("x"),
            mean("y").alias("y"),
            variance.alias("variance"),
        )
        .groupBy("model_name")
        .agg(
            collect_list(struct("slot", "size", "x", "y", "variance")).alias("moments")
        )
    )
    own_cluster = col("own")
    a = col("a")
    b = col("b")
    other_distances = transform(
        "moments", lambda c: when(c.slot != col("slot"), mean_sq_distance(c))
    )
    silhouette = coalesce(ratio(b - a, greatest(a, b)), lit(0.0))
    scores = (
        labelled.repartition(get_shuffle_partitions(histogram.spark), "lang_index", "y")
        .join(
            broadcast_if_small(moments, sum(len(model.slots) for model in models)),
            "model_name",
        )
        .withColumn("own", F.filter("moments", lambda c: c.slot == col("slot"))[0])
        .withColumn(
            "a",
            ratio(
                mean_sq_distance(own_cluster) * own_cluster["size"],
                own_cluster["size"] - 1,
            ),
        )
        .withColumn("b", array_min(other_distances))
        .groupBy("model_name", size("moments").cast("bigint").alias("clusters"))
        .agg(weighted_mean(silhouette).alias("silhouette"))
        .withColumn("silhouette", when(col("clusters") > 1, col("silhouette")))
    )
    all_models = build_model_table(histogram.spark, models)
    return all_models.join(scores, "model_name", "left").fillna(0, ["clusters"])


def compute_cluster_overlaps(
    histogram: Histogram, models_a: Sequence[Model], models_b: Sequence[Model]
) -> DataFrame:
    """Count the points shared by each cluster pair: ``model_a, slot_a, model_b, slot_b, shared``.

    ``model_a`` comes from ``models_a`` and ``model_b`` from ``models_b``.
    """
    labelled_a = label_cells(histogram, models_a).select(
        col("model_name").alias("model_a"),
        col("slot").alias("slot_a"),
        *histogram.cells.columns,
    )
    return (
        label(labelled_a, models_b, histogram.language_count)
        .withColumnsRenamed({"model_name": "model_b", "slot": "slot_b"})
        .groupBy("model_a", "slot_a", "model_b", "slot_b")
        .agg(F.sum("weight").alias("shared"))
    )


def adjusted_rand(histogram: Histogram, models: Sequence[Model]) -> DataFrame:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) for each pair of models.

    Returns ``model_a, model_b, adjusted_rand``. Question pair counts are derived from the
    contingency table of cluster overlaps and its marginals.
    """
    model_keys = ["model_a", "model_b"]

    def count_pairs(by_a: bool, by_b: bool) -> Column:
        in_grouping_set = (col("slot_a").isNotNull() == by_a) & (
            col("slot_b").isNotNull() == by_b
        )
        return F.sum(when(in_grouping_set, as_decimal("size") * (col("size") - 1)))

    in_a = count_pairs(True, False)
    in_b = count_pairs(False, True)
    in_both = count_pairs(True, True)
    total_pairs = count_pairs(False, False)
    # Subtract as exact decimals first: the products need doubles, which would lose the differences.
    both, only_a, only_b, neither = (
        count.cast("double")
        for count in (
            in_both,
            in_a - in_both,
            in_b - in_both,
            total_pairs - in_a - in_b + in_both,
        )
    )
    ari = ratio(
        2 * (both * neither - only_a * only_b),
        (both + only_a) * (only_a + neither) + (both + only_b) * (only_b + neither),
    )
    grouping_sets = [
        [*model_keys, "slot_a", "slot_b"],
        [*model_keys, "slot_a"],
        [*model_keys, "slot_b"],
        model_keys,
    ]
    scores = (
        compute_cluster_overlaps(histogram, models, models)
        .filter(col("model_a") < col("model_b"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.sum("shared").alias("size"))
        .groupBy(*model_keys)
        .agg(ari.alias("adjusted_rand"))
    )
    name_pairs = combinations(sorted(model.name for model in models), 2)
    model_pairs = create_local_df(
        histogram.spark, name_pairs, "model_a string, model_b string"
    )
    return model_pairs.join(scores, model_keys, "left").fillna(1.0, ["adjusted_rand"])


def compute_holdout_errors(
    train_cells: DataFrame,
    holdout_cells: DataFrame,
    models: Sequence[Model],
    language_count: int,
) -> DataFrame:
    """Return ``build_model_table`` with point counts and MSE for the training and holdout sets."""
    cells = train_cells.withColumn("part", lit("train")).unionByName(
        holdout_cells.withColumn("part", lit("holdout"))
    )
    errors = (
        label(cells, models, language_count)
        .groupBy("model_name")
        .pivot("part", ["train", "holdout"])
        .agg(
            F.sum("weight").alias("points"),
            ratio(F.sum(cell_squared_error()), F.sum("weight")).alias("mse"),
        )
    )
    all_models = build_model_table(cells.sparkSession, models)
    return all_models.join(errors, "model_name", "left").fillna(
        0, ["train_points", "holdout_points"]
    )
