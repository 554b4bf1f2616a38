"""Apply a change feed to stored posts, points and reports. Every job is safe to rerun."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from answerscape import schemas
from answerscape.functions.posts import thread_id
from answerscape.model import Model
from answerscape.operators.assignment import label
from answerscape.operators.changes import (
    ChangeSet,
    ThreadFilter,
    get_latest_changes,
    diff_vectors,
)
from answerscape.operators.history import compute_daily_cells
from answerscape.operators.points import build_question_points, vectorize
from answerscape.operators.profiles import PROFILE_COLUMNS, compute_cluster_profiles
from answerscape.session import checkpoint
from answerscape.settings import FitSettings
from answerscape.sources.outputs import write_table
from answerscape.sources.versioned import VersionedTable


def open_postings_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned posts table at ``path``."""
    return VersionedTable(spark, path, schemas.POSTINGS_SCHEMA, key=["id"])


def open_points_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned points table at ``path``, with columns ``qid, language, x, y``."""
    return VersionedTable(spark, path, schemas.VECTORS_SCHEMA, key=["qid"])


def merge_changes(posts_table: VersionedTable, changes: DataFrame) -> None:
    """Upsert or delete stored posts according to the latest change for each id."""
    posts_table.upsert(get_latest_changes(changes), deleted=col("deleted"))


def refresh_points(
    points_table: VersionedTable,
    postings: DataFrame,
    changes: DataFrame,
    languages: Sequence[str],
    spread: int = FitSettings.spread,
) -> DataFrame:
    """Recompute the stored points for the threads affected by ``changes``.

    Args:
        points_table: The table to update.
        postings: The snapshot of posts the table was built from, before the changes.
        changes: The change feed since that snapshot.

    Returns:
        ``qid, change_kind, old_x, old_y, new_x, new_y`` for each point that changed in the table.
    """
    change_set = ChangeSet(get_latest_changes(changes))
    old_points = points_table.read()
    current_posts = change_set.apply(postings)
    if change_set.is_small:
        # A change affects the post's current thread and any thread it previously belonged to.
        thread_filter = ThreadFilter(
            change_set.replaced(postings).unionByName(change_set.live_posts)
        )
        old_points = thread_filter.narrow(old_points, col("qid"))
        current_posts = thread_filter.narrow(current_posts, thread_id())
    new_points = vectorize(
        build_question_points(current_posts, languages), languages, spread
    )
    point_changes = checkpoint(diff_vectors(old_points, new_points))
    points_table.upsert(
        point_changes.withColumnsRenamed(
            {"new_language": "language", "new_x": "x", "new_y": "y"}
        ),
        deleted=col("change_kind") == "removed",
    )
    return point_changes.drop("new_language")


def backfill_history(
    postings: DataFrame,
    changes: DataFrame,
    languages: Sequence[str],
    model: Model,
    output: str,
) -> DataFrame:
    """Write end-of-day cluster profiles to the ``history`` table for each day of the change feed.

    Returns:
        ``report_date, slot`` and the profile of each cluster that is non-empty on that date.
    """
    labelled_cells = label(
        compute_daily_cells(postings, changes, languages), [model], len(languages)
    )
    profiles = compute_cluster_profiles(labelled_cells, languages, by=["report_date"])
    return write_table(
        profiles.select("report_date", "slot", *PROFILE_COLUMNS), output, "history"
    )
