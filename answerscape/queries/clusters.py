"""Queries that evaluate, fit and report on the stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerscape.model import Model
from answerscape.operators import kmeans, profiles
from answerscape.operators.assignment import dist2, label_cells
from answerscape.operators.examples import find_exemplars, find_outliers
from answerscape.operators.kmeans import CLUSTER
from answerscape.operators.model_tables import build_centre_table, build_trace_table
from answerscape.operators.points import Histogram, with_language_axis
from answerscape.queries.inputs import QueryInputs
from answerscape.session import checkpoint
from answerscape.settings import FitSettings
from answerscape.sources.outputs import write_reports


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every question to the nearest of the default model's stored centres.

    Returns one row per point, with its assigned ``slot`` and ``dist2``, the squared distance to
    that centre.
    """
    inputs = QueryInputs(spark, folder)
    labelled = inputs.label(inputs.points(), [inputs.default_start()])
    return labelled.select("qid", "x", "y", "slot", dist2().alias("dist2"))


def update_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Run one k-means iteration for every stored model.

    Returns one row per model and slot: the stored centre, the cluster size (``members``) and the
    truncated mean of the cluster's points.
    """
    inputs = QueryInputs(spark, folder)
    return kmeans.update_centroids(
        inputs.cells(), inputs.start_models(), len(inputs.languages)
    )


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the default model from its stored initial centres.

    Returns one row per slot with its final centre. ``converged`` is false if the fit reached the
    iteration limit first.
    """
    _, model = QueryInputs(spark, folder).default_fit()
    return build_centre_table(spark, [model]).select(
        "slot", "cx", "cy", "iterations", "converged"
    )


def kmeans_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each centre's movement while fitting the default model.

    Returns one row per ``iteration`` and slot. ``total_shift`` is the value used in the convergence
    check.
    """
    _, model = QueryInputs(spark, folder).default_fit()
    return build_trace_table(spark, [model]).drop("model_name")


def clustering_sse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sum of squared errors (SSE) of every stored model.

    Returns one row per model, evaluated with its stored centres and its own spread.
    """
    inputs = QueryInputs(spark, folder)
    models = inputs.start_models()
    errors = profiles.compute_model_errors(inputs.label(inputs.cells(), models), models)
    return errors.select("model_name", "points", "sse")


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the clusters of every stored model and rank them by median score.

    Returns one row per model and non-empty cluster, with its size, dominant language, that
    language's share and the median score.
    """
    ranked = profiles.rank_clusters(_profile_stored_models(QueryInputs(spark, folder)))
    return ranked.select(*CLUSTER, "report_rank", *profiles.PROFILE_COLUMNS)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the questions in each cluster of every stored model.

    Returns ``model_name, slot, size`` for non-empty clusters.
    """
    inputs = QueryInputs(spark, folder)
    return profiles.compute_cluster_sizes(
        inputs.label(inputs.cells(), inputs.start_models())
    )


def cluster_dominant_language(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent language in each cluster of every stored model.

    Returns ``model_name, slot, language``. Ties go to the language listed first.
    """
    return _profile_stored_models(QueryInputs(spark, folder)).select(
        *CLUSTER, "language"
    )


def cluster_language_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dominant language's share of each cluster of every stored model.

    Returns ``model_name, slot, language_pct``. The percentage is truncated, so 2 of 3 is 66.
    """
    return _profile_stored_models(QueryInputs(spark, folder)).select(
        *CLUSTER, "language_pct"
    )


def cluster_median_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median score of each cluster of every stored model.

    Returns ``model_name, slot, median_score``. For even-sized clusters, the median is the truncated
    mean of the two middle scores.
    """
    return _profile_stored_models(QueryInputs(spark, folder)).select(
        *CLUSTER, "median_score"
    )


def cluster_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's language distribution with a spread of 10, which lets languages mix.

    Returns one row per fitted cluster and language in it, with the language's question count, share
    and ``dominant`` flag.
    """
    inputs = QueryInputs(spark, folder)
    histogram = inputs.histogram()
    model = kmeans.fit(
        histogram, inputs.start_model("spread10", FitSettings(spread=10))
    )
    language_mix = profiles.compute_language_mix(
        label_cells(histogram, [model]), inputs.languages
    )
    return language_mix.drop("model_name")


def write_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fitted default model's report as a table and as text, and return the text lines.

    The text has three header lines, then one line per cluster in descending order of median score.
    Only the table includes the language percentage.
    """
    inputs = QueryInputs(spark, folder)
    histogram, model = inputs.default_fit()
    slot_profiles = profiles.compute_slot_profiles(histogram, [model], inputs.languages)
    return write_reports(
        profiles.rank_clusters(slot_profiles), inputs.scratch("report")
    )


def cluster_score_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the score range and quartiles for each cluster of the fitted default model.

    Returns one row per cluster. ``sse_share`` is the cluster's fraction of the total SSE.
    """
    histogram, model = QueryInputs(spark, folder).default_fit()
    return profiles.compute_score_bands(label_cells(histogram, [model])).drop(
        "model_name"
    )


def cluster_exemplars(spark: SparkSession, folder: str) -> DataFrame:
    """Select the three questions nearest to each centre of the fitted default model.

    These are representative examples for interpreting a cluster. Ties are broken by lowest
    question id.
    """
    inputs = QueryInputs(spark, folder)
    exemplars = with_language_axis(
        find_exemplars(*_fit_default_model(inputs)), inputs.languages
    )
    return exemplars.select("slot", "exemplar_rank", "qid", "language", "y", "dist2")


def cluster_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 100 questions farthest from their assigned centre in the fitted default model.

    Questions are ranked by squared distance. ``error_share`` is the question's fraction of the
    total SSE.
    """
    inputs = QueryInputs(spark, folder)
    outliers = with_language_axis(
        find_outliers(*_fit_default_model(inputs)), inputs.languages
    )
    return outliers.select(
        "outlier_rank", "qid", "language", "y", "slot", "dist2", "error_share"
    )


def _profile_stored_models(inputs: QueryInputs) -> DataFrame:
    labelled = inputs.label(inputs.cells(), inputs.start_models())
    return profiles.compute_cluster_profiles(labelled, inputs.languages)


def _fit_default_model(inputs: QueryInputs) -> tuple[DataFrame, Histogram, Model]:
    points = checkpoint(inputs.points())
    histogram = Histogram.of_points(points)
    return points, histogram, kmeans.fit(histogram, inputs.default_start())
