"""Alternatives to the default k-means clustering of questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from answerscape.functions.arithmetic import truncated_div
from answerscape.functions.languages import language_name
from answerscape.operators.kmeans import fit, fit_all
from answerscape.operators.minibatch import (
    BATCH_FRACTION,
    fit_minibatch,
    sample_nested_batches,
)
from answerscape.operators.mixture import fit_score_mixtures
from answerscape.operators.model_tables import build_centre_table
from answerscape.operators.points import Histogram, encode_language
from answerscape.operators.profiles import compute_slot_profiles
from answerscape.operators.seeding import SeedingRequest, sample_initial_models
from answerscape.operators.spread_start import build_greedy_initial_model
from answerscape.operators.statistics import find_top_tags, count_tag_cells
from answerscape.operators.threads import compute_high_scores
from answerscape.operators.tiers import build_score_tiers
from answerscape.plans import models
from answerscape.queries.inputs import DEFAULT_MODEL, QueryInputs
from answerscape.session import checkpoint
from answerscape.settings import CENTRES_PER_LANGUAGE, AnalysisSettings, FitSettings
from answerscape.sources.model_store import ModelStore

WELL_SPREAD_CENTRE_COUNT = 150
TOP_TAG_COUNT = 20

_CENTRE_COLUMNS = ("start_x", "start_y", "cx", "cy")


def best_of_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit from five random initialisations and save the model with the lowest SSE.

    Returns one row per ``run_no`` and slot, with the initial and fitted centres, the run's SSE and
    an ``is_best`` flag.
    """
    inputs = QueryInputs(spark, folder)
    store = ModelStore(spark, inputs.scratch("model"))
    runs = models.best_of_restarts(
        inputs.histogram(), store, AnalysisSettings(inputs.languages)
    )
    return runs.select("run_no", "slot", *_CENTRE_COLUMNS, "sse", "is_best")


def well_spread_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit from 150 distinct initial centres, chosen greedily to reduce SSE.

    Returns one row per slot. Random initialisation puts most centres on the same few low scores;
    greedy initialisation reaches a lower SSE with fewer centres.
    """
    inputs = QueryInputs(spark, folder)
    histogram = inputs.histogram()
    model = fit(
        histogram,
        build_greedy_initial_model(histogram, "well_spread", WELL_SPREAD_CENTRE_COUNT),
    )
    slot_profiles = compute_slot_profiles(histogram, [model], inputs.languages)
    return slot_profiles.select(
        "slot", *_CENTRE_COLUMNS, "size", col("error").alias("sse")
    )


def top_tag_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster by the 20 most frequent tags in the data instead of the configured languages.

    Returns one row per slot, with the tag it was seeded from, its initial and fitted centres, size
    and median score.
    """
    cells = checkpoint(
        count_tag_cells(compute_high_scores(QueryInputs(spark, folder).postings))
    )
    tags = find_top_tags(cells, TOP_TAG_COUNT)
    histogram = Histogram.of_cells(encode_language(cells, tags).drop("tag"))
    fitted_models = fit_all(
        histogram,
        sample_initial_models(
            histogram, [SeedingRequest("top_tags", CENTRES_PER_LANGUAGE)]
        ),
    )
    start_tag = language_name(tags, truncated_div("slot", "k")).alias("start_tag")
    slot_profiles = compute_slot_profiles(histogram, fitted_models, tags)
    return slot_profiles.select(
        "slot", start_tag, *_CENTRE_COLUMNS, "size", "median_score"
    )


def kmedians_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the default model with k-medians, which is robust to high-score outliers.

    Uses Manhattan distance and returns the same columns as ``kmeans_fit``.
    """
    inputs = QueryInputs(spark, folder)
    model = fit(
        inputs.histogram(), inputs.start_model(DEFAULT_MODEL, FitSettings(medians=True))
    )
    return build_centre_table(spark, [model]).select(
        "slot", "cx", "cy", "iterations", "converged"
    )


def minibatch_kmeans(
    spark: SparkSession, folder: str, share: float = BATCH_FRACTION
) -> DataFrame:
    """Fit the default model on random mini-batches of threads and estimate cluster statistics.

    Returns one row per slot, with its centre. Size and SSE are extrapolated to all questions from
    the largest batch, whose sampling fraction is reported as ``batch_share``.
    """
    inputs = QueryInputs(spark, folder)
    batches = list(sample_nested_batches(inputs.postings, inputs.languages, share))
    model = fit_minibatch(batches, inputs.default_start())
    slot_profiles = compute_slot_profiles(batches[-1], [model], inputs.languages)
    renames = {"size": "estimated_size", "error": "estimated_sse"}
    batch_share = lit(float(share)).alias("batch_share")
    return slot_profiles.select(
        "slot", "cx", "cy", *renames, batch_share
    ).withColumnsRenamed(renames)


def bisecting_score_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Bisect each language's scores into a hierarchy of up to 16 tiers.

    Returns one row per language and ``node``. Node 1 is the root and holds all of the language's
    questions. Node n splits into 2n and 2n + 1 at the threshold that minimises SSE.
    """
    inputs = QueryInputs(spark, folder)
    return inputs.by_language(build_score_tiers(inputs.cells()))


def score_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Gaussian mixture of low, medium and high log-scaled scores for each language.

    Returns one row per language and ``component``: a normal distribution of ``ln(1 + y)`` and its
    weight. Languages with fewer than three points are excluded.
    """
    inputs = QueryInputs(spark, folder)
    return inputs.by_language(fit_score_mixtures(inputs.histogram()))


def thread_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster questions by score, highest answer score and answer count, regardless of tag.

    Returns one row per answered question, with the three features and a ``cluster_no`` from 0 to 7.
    """
    inputs = QueryInputs(spark, folder)
    return models.cluster_thread_shapes(inputs.postings, inputs.scratch("shapes"))
