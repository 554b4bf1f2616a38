"""Random sampling of points and approximate aggregation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from answerscape.operators import sampling, seeding, sketches
from answerscape.operators.points import with_language_axis
from answerscape.queries.inputs import QueryInputs
from answerscape.settings import CENTRES_PER_LANGUAGE

_SAMPLE_COLUMNS = ("language", "draw", "qid", "x", "y")


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 45 questions without replacement from each language that has at least 45.

    Returns one row per language and ``draw``. Sampling is uniform within each language.
    """
    inputs = QueryInputs(spark, folder)
    sample_df = sampling.stratified_sample(inputs.points(), CENTRES_PER_LANGUAGE)
    return with_language_axis(sample_df, inputs.languages).select(*_SAMPLE_COLUMNS)


def stratified_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Bring each rare language up to the average size by drawing with replacement.

    One row per language and ``draw``. A question may come several times or not at all; languages of
    average size or more give no rows.
    """
    inputs = QueryInputs(spark, folder)
    sample_df = sampling.stratified_oversample(inputs.points(), len(inputs.languages))
    return with_language_axis(sample_df, inputs.languages).select(*_SAMPLE_COLUMNS)


def seed_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 45 questions per language as the initial cluster centres.

    Returns one row per ``slot``, with the sampled question's id. Fails if a language has no points.
    """
    inputs = QueryInputs(spark, folder)
    num_centres = CENTRES_PER_LANGUAGE * len(inputs.languages)
    seeds_df = seeding.seed_centroids(inputs.points(), inputs.languages, num_centres)
    return with_language_axis(seeds_df, inputs.languages).select(
        "slot", "language", "qid", col("x").alias("cx"), col("y").alias("cy")
    )


def approx_cluster_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper score quantiles of each cluster.

    Points are assigned to the default model's initial centres. Returns one row per cluster, with
    its exact ``size`` and approximate ``p50, p90, p99``.
    """
    inputs = QueryInputs(spark, folder)
    return sketches.estimate_cluster_quantiles(
        inputs.label(inputs.points(), [inputs.default_start()])
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct post, thread and tag counts for each post type.

    Returns one row per ``kind`` plus an ``all`` row. Useful for cheaply profiling the input before
    a run.
    """
    return sketches.estimate_distinct_counts(QueryInputs(spark, folder).postings)


def approx_hot_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Find questions that account for at least 0.1% of all answers.

    There are no false negatives, but questions slightly below the threshold may be included. These
    are the hot keys that would skew a join.
    """
    return sketches.estimate_hot_threads(QueryInputs(spark, folder).postings)


def sampled_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cluster sizes for the stored centres from a 10% sample of threads.

    Returns one row per slot of the default model, with the ``sampled`` point count and the
    ``estimated_size``.
    """
    inputs = QueryInputs(spark, folder)
    return sketches.sampled_cluster_sizes(
        inputs.postings, inputs.languages, inputs.default_start()
    )
