"""Model comparison queries for selecting k and other hyperparameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerscape.operators import evaluation, selection
from answerscape.operators.assignment import label_cells
from answerscape.operators.kmeans import fit_all
from answerscape.operators.profiles import compute_model_errors, compute_model_purity
from answerscape.operators.stability import compute_cluster_stability
from answerscape.queries.inputs import K_SWEEP, TUNING, QueryInputs


def sse_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the stored model for each k and compute its sum of squared errors (SSE).

    Returns one row per model. SSE may not decrease monotonically with k, since each fit ends in a
    local optimum.
    """
    histogram, models = QueryInputs(spark, folder).study_fits(K_SWEEP)
    return compute_model_errors(label_cells(histogram, models), models).drop("points")


def select_k(spark: SparkSession, folder: str) -> DataFrame:
    """Select k from the SSE curve using each of the two elbow rules.

    Returns one row per ``rule``, with the selected ``k`` and its SSE.
    """
    inputs = QueryInputs(spark, folder)
    initial_models = inputs.start_models(K_SWEEP)
    selection.require_enough_models(len(initial_models))
    histogram = inputs.histogram()
    models = fit_all(histogram, initial_models)
    return selection.find_elbow(
        compute_model_errors(label_cells(histogram, models), models)
    ).drop("model_name")


def settings_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare spread values and stopping criteria by SSE and cluster purity.

    Returns one row per model in the tuning study. ``purity`` is the fraction of questions that
    match their cluster's dominant language.
    """
    histogram, models = QueryInputs(spark, folder).study_fits(TUNING)
    return compute_model_purity(label_cells(histogram, models), models).drop("k")


def silhouette_by_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact mean silhouette score over all questions for each k.

    Returns one row per model. A score near 1 means questions are much closer to their own cluster
    than to any other.
    """
    scores_df = evaluation.compute_silhouette_scores(
        *QueryInputs(spark, folder).study_fits(K_SWEEP)
    )
    return scores_df.select("model_name", "k", "clusters", "silhouette")


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the agreement between cluster assignments for different values of k.

    Returns one row per pair of models, with their adjusted Rand index: 1 for identical clusterings
    and about 0 for independent ones.
    """
    return evaluation.adjusted_rand(*QueryInputs(spark, folder).study_fits(K_SWEEP))


def holdout_sse(spark: SparkSession, folder: str) -> DataFrame:
    """Compare training and holdout error for each k, using the raw dump as the holdout set.

    Returns one row per model, with the mean squared error on each dataset. A large gap indicates
    overfitting.
    """
    inputs = QueryInputs(spark, folder)
    histogram, models = inputs.study_fits(K_SWEEP)
    holdout_df = inputs.dump_cells()
    errors_df = evaluation.compute_holdout_errors(
        histogram.cells, holdout_df, models, len(inputs.languages)
    )
    return errors_df.select(
        "model_name", "k", "train_points", "holdout_points", "train_mse", "holdout_mse"
    )


def bootstrap_cluster_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure cluster stability by refitting the default model on 30 bootstrap samples.

    Returns one row per cluster, with how closely and how often the refitted models recover it.
    """
    inputs = QueryInputs(spark, folder)
    return compute_cluster_stability(inputs.histogram(), inputs.default_start())
