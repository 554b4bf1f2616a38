"""Cluster summary statistics, computed from labelled histogram cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
)

from answerscape.functions.arithmetic import as_decimal, ratio, whole_percent
from answerscape.functions.languages import language_name
from answerscape.model import Model
from answerscape.operators.assignment import cell_squared_error, label_cells
from answerscape.operators.kmeans import CLUSTER
from answerscape.operators.model_tables import build_centre_table, build_model_table
from answerscape.operators.points import Histogram
from answerscape.operators.quantiles import median, percentile, with_cumulative_weight

PROFILE_COLUMNS = ("size", "language", "language_pct", "median_score")


def compute_cluster_sizes(labelled_cells: DataFrame) -> DataFrame:
    """Return ``model_name, slot, size`` for each non-empty cluster."""
    return labelled_cells.groupBy(*CLUSTER).agg(F.sum("weight").alias("size"))


def compute_cluster_profiles(
    labelled_cells: DataFrame, languages: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Profile each non-empty cluster, per group of ``by`` columns, in one shuffle.

    Returns:
        ``model_name, slot, size``; the most frequent ``language``, with ties broken by list order;
        ``language_pct``, its share as an integer percentage; the exact ``median_score``; and
        ``error``, the cluster's exact sum of squared distances.
    """
    group_cols = (*by, *CLUSTER)
    language_weight = F.sum("weight").over(
        Window.partitionBy(*group_cols, "lang_index")
    )
    return (
        with_cumulative_weight(labelled_cells, group_cols, "y")
        .withColumn("language_weight", language_weight)
        .groupBy(*group_cols, "size")
        .agg(
            F.min(struct(-col("language_weight"), "lang_index")).alias("leader"),
            F.max("language_weight").alias("leader_weight"),
            median("y").alias("median_score"),
            F.sum(cell_squared_error()).alias("error"),
        )
        .select(
            *group_cols,
            "size",
            language_name(languages, "leader.lang_index").alias("language"),
            whole_percent("leader_weight", "size").alias("language_pct"),
            "median_score",
            "error",
        )
    )


def compute_slot_profiles(
    histogram: Histogram, models: Sequence[Model], languages: Sequence[str]
) -> DataFrame:
    """Extend ``build_centre_table`` with each slot's profile and ``error`` and the model's ``sse``.

    A slot with no assigned points has size 0, error 0 and a null language, percentage and median.
    """
    profiles = compute_cluster_profiles(label_cells(histogram, models), languages)
    sse = F.sum("error").over(Window.partitionBy("model_name"))
    return (
        build_centre_table(histogram.spark, models)
        .join(profiles, list(CLUSTER), "left")
        .withColumns({name: coalesce(name, lit(0)) for name in ("size", "error")})
        .withColumns({"sse": sse.cast("double"), "error": col("error").cast("double")})
    )


def rank_clusters(
    profiles: DataFrame, report: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Drop empty clusters and add ``report_rank``, ordered by descending median score."""
    window = Window.partitionBy(*report).orderBy(desc("median_score"), "slot")
    return profiles.filter(col("size") > 0).withColumn(
        "report_rank", row_number().over(window)
    )


def compute_language_mix(
    labelled_cells: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Compute ``questions``, ``language_pct`` and a ``dominant`` flag per cluster and language."""
    window = Window.partitionBy(*CLUSTER)
    rank = row_number().over(window.orderBy(desc("questions"), "lang_index"))
    return (
        labelled_cells.groupBy(*CLUSTER, "lang_index")
        .agg(F.sum("weight").alias("questions"))
        .select(
            *CLUSTER,
            language_name(languages).alias("language"),
            "questions",
            whole_percent("questions", F.sum("questions").over(window)).alias(
                "language_pct"
            ),
            (rank == 1).alias("dominant"),
        )
    )


def compute_score_bands(labelled_cells: DataFrame) -> DataFrame:
    """Compute each cluster's score range, quartiles and mean, and its share of the model's SSE."""
    model_sse = F.sum("sse").over(Window.partitionBy("model_name"))
    return (
        with_cumulative_weight(labelled_cells, CLUSTER, "y")
        .groupBy(*CLUSTER, "size")
        .agg(
            F.min("y").alias("min_score"),
            percentile("y", 25).alias("p25"),
            percentile("y", 75).alias("p75"),
            F.max("y").alias("max_score"),
            ratio(F.sum(as_decimal("y") * col("weight")), "size").alias("mean_score"),
            F.sum(cell_squared_error()).alias("sse"),
        )
        .withColumn("sse_share", ratio("sse", model_sse))
        .withColumn("sse", col("sse").cast("double"))
    )


def compute_model_errors(
    labelled_cells: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Extend ``build_model_table`` with ``points`` and ``sse``, both 0 if a model has no points."""
    totals = labelled_cells.groupBy("model_name").agg(
        F.sum("weight").alias("points"),
        F.sum(cell_squared_error()).cast("double").alias("sse"),
    )
    model_table = build_model_table(labelled_cells.sparkSession, models)
    return model_table.join(totals, "model_name", "left").fillna(0, ["points", "sse"])


def compute_model_purity(
    labelled_cells: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Measure how well each model's clusters separate the languages.

    Returns:
        The ``build_model_table`` columns plus ``clusters``; ``mixed_clusters``, the number with
        several languages; ``purity``, the fraction of points in their cluster's dominant language;
        and ``sse``.
    """
    totals = (
        labelled_cells.groupBy(*CLUSTER, "lang_index")
        .agg(
            F.sum("weight").alias("questions"),
            F.sum(cell_squared_error()).alias("error"),
        )
        .groupBy(*CLUSTER)
        .agg(
            count("*").alias("languages"),
            F.max("questions").alias("dominant"),
            F.sum("questions").alias("size"),
            F.sum("error").alias("error"),
        )
        .groupBy("model_name")
        .agg(
            count("*").alias("clusters"),
            count_if(col("languages") > 1).alias("mixed_clusters"),
            ratio(F.sum("dominant"), F.sum("size")).alias("purity"),
            F.sum("error").cast("double").alias("sse"),
        )
    )
    model_table = build_model_table(labelled_cells.sparkSession, models)
    return model_table.join(totals, "model_name", "left").fillna(
        0, ["clusters", "mixed_clusters", "sse"]
    )
