"""Queries that update stored posts, points and models as the data changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from answerscape.functions.arithmetic import squared_norm
from answerscape.operators import changes, drift
from answerscape.operators.kmeans import fit
from answerscape.operators.model_tables import build_centre_table
from answerscape.operators.points import Histogram, vectorize
from answerscape.plans import export, maintenance, models
from answerscape.queries.inputs import K_SWEEP, QueryInputs
from answerscape.session import checkpoint
from answerscape.sources.model_store import ModelStore


def merge_posting_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the posts to a table, merge the change feed into it and return the result.

    The latest change for each id is applied as an upsert or delete, superseding all stored rows
    for that id. Other ids are unchanged.
    """
    inputs = QueryInputs(spark, folder)
    postings_table = maintenance.open_postings_table(spark, inputs.scratch("postings"))
    postings_table.replace(inputs.postings)
    maintenance.merge_changes(postings_table, inputs.posting_changes)
    return postings_table.read()


def export_posting_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Export the updated posts as raw dump files that can be ingested in strict mode.

    Returns one row per post, with its ``id`` and either its ``line_text`` or a rejection
    ``reason``.
    """
    inputs = QueryInputs(spark, folder)
    return export.export_dump(inputs.changed_postings(), inputs.scratch("export"))


def refresh_points(spark: SparkSession, folder: str) -> DataFrame:
    """Write the points to a table, refresh it from the change feed and return the differences.

    Returns one row per question whose point was added, removed or moved, with its old and new
    coordinates.
    """
    inputs = QueryInputs(spark, folder)
    points_table = maintenance.open_points_table(spark, inputs.scratch("points"))
    points_table.replace(vectorize(inputs.points(), inputs.languages))
    return maintenance.refresh_points(
        points_table, inputs.postings, inputs.posting_changes, inputs.languages
    )


def refit_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the default model, refit it on the updated posts and measure centre drift.

    Returns one row per slot, with the saved centre, the refitted centre and their squared distance.
    """
    inputs = QueryInputs(spark, folder)
    store = ModelStore(spark, inputs.scratch("model"))
    models.train(inputs.histogram(), inputs.default_start(), inputs.languages, store)
    refitted = models.refit(Histogram.of_points(inputs.changed_points()), store)
    squared_drift = squared_norm(col("cx") - col("start_x"), col("cy") - col("start_y"))
    return build_centre_table(spark, refitted).select(
        "slot",
        col("start_x").alias("old_cx"),
        col("start_y").alias("old_cy"),
        "cx",
        "cy",
        squared_drift.alias("drift"),
        "iterations",
    )


def cluster_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count question migrations between clusters after applying the change feed.

    Returns one row per ``old_slot`` and ``new_slot``, where -1 means the question has no point.
    The default model's fitted centres are held fixed.
    """
    inputs = QueryInputs(spark, folder)
    transitions_df = checkpoint(
        changes.count_cell_transitions(inputs.points(), inputs.changed_points())
    )
    model = fit(
        Histogram.of_cells(changes.cells_before(transitions_df)), inputs.default_start()
    )
    return changes.count_cluster_migrations(
        transitions_df, model, len(inputs.languages)
    )


def backfill_cluster_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill end-of-day cluster snapshots for every day of the change feed.

    Returns one row per UTC ``report_date`` and non-empty cluster. Changes take effect on their
    event date, however late they were logged. The default model's fitted centres are held fixed.
    """
    inputs = QueryInputs(spark, folder)
    _, model = inputs.default_fit()
    return maintenance.backfill_history(
        inputs.postings,
        inputs.posting_changes,
        inputs.languages,
        model,
        inputs.scratch("history"),
    )


def resume_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the k sweep after ten iterations, then resume it using only the saved checkpoint.

    Returns one row per model and slot, with the checkpointed and final centres. The final centres
    match those of an uninterrupted fit.
    """
    inputs = QueryInputs(spark, folder)
    sweep_args = (inputs.postings, inputs.start_models(K_SWEEP), inputs.languages)
    checkpoint_dir = inputs.scratch("sweep")
    models.resumable_fit(*sweep_args, checkpoint_dir, stop_after=10)
    return build_centre_table(
        spark, models.resumable_fit(*sweep_args, checkpoint_dir)
    ).select(
        "model_name",
        "slot",
        col("start_x").alias("saved_cx"),
        col("start_y").alias("saved_cy"),
        "cx",
        "cy",
        "iterations",
        "converged",
    )


def label_new_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the default model, then label the raw dump's questions with the saved model.

    Returns one row per point in the dump, with its cluster and that cluster's training profile.
    """
    inputs = QueryInputs(spark, folder)
    store = ModelStore(spark, inputs.scratch("model"))
    models.train(inputs.histogram(), inputs.default_start(), inputs.languages, store)
    with inputs.dump() as dump:
        labels_df = models.label_dump(spark, dump, inputs.scratch("labels"), store)
    return labels_df.drop("model_name")


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Test for score drift between the stored questions and the dump before reusing a model.

    Returns one row per language that has points, with the ``distance`` between the two score
    distributions and a ``drifted`` flag.
    """
    inputs = QueryInputs(spark, folder)
    return inputs.by_language(
        drift.compute_score_drift(inputs.cells(), inputs.dump_cells())
    )
