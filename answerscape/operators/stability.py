"""Cluster-wise stability under the bootstrap (Hennig, 2007)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, posexplode

from answerscape.functions.arithmetic import weighted_mean
from answerscape.functions.constants import typed_literal
from answerscape.functions.draws import random_poisson
from answerscape.model import Model
from answerscape.operators.evaluation import compute_cluster_overlaps
from answerscape.operators.kmeans import fit, fit_all
from answerscape.operators.model_tables import build_centre_table
from answerscape.operators.points import Histogram
from answerscape.settings import SEED

# Conventional thresholds for the Jaccard similarity of a cluster and its best match in a refit.
MIN_RECOVERED_SIMILARITY = 0.75
MAX_DISSOLVED_SIMILARITY = 0.5


def resample_cells(
    cells: DataFrame, model_names: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Draw one bootstrap resample of the cells per model, identified by ``model_name``.

    The Poisson bootstrap samples each point Poisson(1) times. A cell of ``w`` points therefore gets
    a Poisson(``w``) weight, so resampling does not need the individual points.
    """
    resamples = posexplode(typed_literal(list(model_names), "array<string>")).alias(
        "resample", "model_name"
    )
    resampled_weight = random_poisson(
        col("weight"), seed, "resample", "lang_index", "y"
    )
    return (
        cells.select("*", resamples)
        .select("model_name", "lang_index", "y", resampled_weight.alias("weight"))
        .filter(col("weight") > 0)
    )


def compute_cluster_stability(
    histogram: Histogram,
    initial_model: Model,
    num_resamples: int = 30,
    seed: int = SEED,
) -> DataFrame:
    """Measure cluster stability by fitting ``initial_model`` to all points and to each resample.

    Each cluster of the full fit is matched with the most similar cluster of each refit, by the
    Jaccard similarity of their sets of points.

    Returns:
        One row per cluster: ``slot, cx, cy, size``; ``resamples``; ``mean_jaccard`` and
        ``min_jaccard`` of the best matches; the number of refits in which it was ``recovered`` or
        ``dissolved``; and ``stable``, whether ``mean_jaccard`` meets the recovery threshold.
    """
    initial_models = [
        replace(initial_model, name=f"resample{index}")
        for index in range(num_resamples)
    ]
    resampled = resample_cells(
        histogram.cells, [model.name for model in initial_models], seed
    )
    refits = fit_all(Histogram.of_cells(resampled), initial_models)
    full_fit = fit(histogram, initial_model)

    size_a = F.sum("shared").over(Window.partitionBy("model_b", "slot_a"))
    size_b = F.sum("shared").over(Window.partitionBy("model_b", "slot_b"))
    jaccard = col("jaccard")
    match_stats = (
        compute_cluster_overlaps(histogram, [full_fit], refits)
        .repartition("model_b")
        .withColumn("size", size_a)
        .withColumn("jaccard", col("shared") / (col("size") + size_b - col("shared")))
        .groupBy(col("slot_a").alias("slot"), "size", "model_b")
        .agg(F.max(jaccard).alias("jaccard"))
        .groupBy("slot", "size")
        .agg(
            count("*").alias("resamples"),
            weighted_mean(jaccard, lit(1)).alias("mean_jaccard"),
            F.min(jaccard).alias("min_jaccard"),
            count_if(jaccard >= MIN_RECOVERED_SIMILARITY).alias("recovered"),
            count_if(jaccard <= MAX_DISSOLVED_SIMILARITY).alias("dissolved"),
        )
        .withColumn("stable", col("mean_jaccard") >= MIN_RECOVERED_SIMILARITY)
    )
    centres = build_centre_table(histogram.spark, [full_fit]).select("slot", "cx", "cy")
    return centres.join(match_stats, "slot")
