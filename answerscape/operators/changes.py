"""Apply a change data capture (CDC) feed to posts and compute its effect on question points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from answerscape.functions.posts import in_thread, thread_id
from answerscape.model import Model
from answerscape.operators.assignment import nearest_slot
from answerscape.operators.skew import MAX_BROADCAST_KEYS, KeySet
from answerscape.schemas import POST_COLUMNS
from answerscape.session import checkpoint

NO_SLOT = -1


def get_latest_changes(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest change per id: post columns, ``change_id``, ``changed_at`` and ``deleted``.

    Takes the maximum by ``changed_at``, then ``change_id``, so out-of-order and duplicate delivery
    do not affect the result. Also supports streaming DataFrames. Columns in ``by`` are additional
    grouping keys and are included in the output.
    """
    deleted = (col("op") == "delete").alias("deleted")
    value_columns = [name for name in POST_COLUMNS if name != "id"]
    return (
        changes.groupBy("id", *by)
        .agg(
            F.max(struct("changed_at", "change_id", deleted, *value_columns)).alias(
                "latest"
            )
        )
        .select("id", *by, "latest.*")
        .select(*POST_COLUMNS, "change_id", "changed_at", "deleted", *by)
    )


def live_posts(latest: DataFrame) -> DataFrame:
    """Return the non-deleted posts from the output of ``get_latest_changes``."""
    return latest.filter(~col("deleted")).select(*POST_COLUMNS)


class ThreadFilter:
    """Filters rows to the threads that appear in ``posts``, at scan time where possible.

    Use it to avoid recomputing unchanged threads. If there are too many thread keys to broadcast,
    the scan-time filter would cost more than it saves, so it passes every row through.

    Attributes:
        keys: Checkpointed DataFrame of distinct ``thread`` ids.
    """

    def __init__(
        self, posts: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> None:
        thread_ids = (
            posts.filter(in_thread()).select(thread_id().alias("thread")).distinct()
        )
        self.keys = checkpoint(thread_ids)
        self._threads = KeySet(self.keys, max_broadcast_keys)

    def narrow(self, df: DataFrame, qid: Column) -> DataFrame:
        """Filter by ``qid`` if the thread keys can be broadcast; otherwise return all rows."""
        if not self._threads.is_small:
            return df
        return self._threads.keep(df.withColumn("thread", qid)).drop("thread")

    def finish(self, df: DataFrame, qid: Column) -> DataFrame:
        """Drop any unmatched threads left by ``narrow``. Call once each thread has few rows.

        The semi join shuffles by ``qid``; a subsequent aggregation by it reuses that partitioning.
        """
        if self._threads.is_small:
            return df
        return df.join(self.keys, qid == self.keys["thread"], "left_semi")


class ChangeSet:
    """Checkpointed and counted output of ``get_latest_changes``, ready to merge into posts."""

    def __init__(
        self, latest: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> None:
        self.latest = latest = checkpoint(latest)
        self._ids = KeySet(latest.select("id"), max_broadcast_keys)
        self.live_posts = live_posts(latest)

    @property
    def is_small(self) -> bool:
        """Whether the changed ids can be broadcast, avoiding a shuffle of the stored posts."""
        return self._ids.is_small

    def replaced(self, postings: DataFrame) -> DataFrame:
        """Return the stored rows that the changes update or delete."""
        return self._ids.keep(postings)

    def apply(self, postings: DataFrame) -> DataFrame:
        """Apply upserts and deletes. Unchanged ids keep all their rows, including duplicates."""
        return self._ids.drop(postings).unionByName(self.live_posts)


def diff_vectors(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two DataFrames with columns ``qid, language, x, y``.

    Returns:
        ``qid, change_kind, old_x, old_y, new_x, new_y, new_language`` for each point that was
        ``added``, ``removed`` or ``moved``.
    """
    change_kind = (
        when(col("old_x").isNull(), "added")
        .when(col("new_x").isNull(), "removed")
        .when((col("old_x") != col("new_x")) | (col("old_y") != col("new_y")), "moved")
    )
    old = old.select("qid", "x", "y").toDF("qid", "old_x", "old_y")
    new = new.select("qid", "x", "y", "language").toDF(
        "qid", "new_x", "new_y", "new_language"
    )
    return (
        old.join(new, "qid", "full")
        .select(
            "qid", change_kind.alias("change_kind"), *old.columns[1:], *new.columns[1:]
        )
        .filter(col("change_kind").isNotNull())
    )


def count_cell_transitions(old_points: DataFrame, new_points: DataFrame) -> DataFrame:
    """Count questions for each pair of old and new histogram cells.

    Returns:
        ``old, new, weight``. Each cell is a ``lang_index, y`` struct, or null for a missing point.
    """
    cell = struct("lang_index", "y")
    return (
        old_points.select("qid", cell.alias("old"))
        .join(new_points.select("qid", cell.alias("new")), "qid", "full")
        .groupBy("old", "new")
        .agg(count("*").alias("weight"))
    )


def cells_before(transitions: DataFrame) -> DataFrame:
    """Reconstruct the old histogram cells from the output of ``count_cell_transitions``."""
    return (
        transitions.filter(col("old").isNotNull())
        .groupBy("old.lang_index", "old.y")
        .agg(F.sum("weight").alias("weight"))
    )


def count_cluster_migrations(
    transitions: DataFrame, model: Model, language_count: int
) -> DataFrame:
    """Aggregate the output of ``count_cell_transitions`` to ``old_slot, new_slot, questions``.

    A missing point is assigned ``NO_SLOT``.
    """

    def assign_slot(cell: str) -> Column:
        nearest = nearest_slot(model, language_count, f"{cell}.lang_index", f"{cell}.y")
        return coalesce(nearest, lit(NO_SLOT)).alias(f"{cell}_slot")

    return transitions.groupBy(assign_slot("old"), assign_slot("new")).agg(
        F.sum("weight").alias("questions")
    )
