"""Track changes in an append-only ledger without rewriting the stored posts.

A ledger entry is a post with a signed multiplicity, ``copies``, which is 1 for every stored row. A
change retracts the rows it replaces and appends the new version, so the current posts are those
whose ``copies`` sum to more than 0. Partial aggregation before the shuffle keeps changes cheap even
in very large threads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from answerscape.functions.posts import in_thread, is_question, thread_id
from answerscape.operators.changes import ChangeSet, ThreadFilter
from answerscape.operators.points import build_question_points
from answerscape.operators.skew import MAX_BROADCAST_KEYS
from answerscape.schemas import POST_COLUMNS


def to_ledger_entries(postings: DataFrame) -> DataFrame:
    """Convert posts to ledger entries with ``copies`` set to 1."""
    return postings.select(*POST_COLUMNS, lit(1).cast("bigint").alias("copies"))


def build_correction_entries(
    entries: DataFrame, changes: ChangeSet, looked_up: DataFrame | None = None
) -> DataFrame:
    """Build the ledger entries that apply ``changes``. Replaying a change produces no entries.

    ``looked_up`` holds additional entries known to have a changed id; they are not filtered again.
    """
    replaced = changes.replaced(entries)
    if looked_up is not None:
        replaced = replaced.unionByName(looked_up)
    retractions = replaced.withColumn("copies", -col("copies"))
    return (
        retractions.unionByName(to_ledger_entries(changes.live_posts))
        .groupBy(*POST_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") != 0)
    )


def build_dated_correction_entries(entries: DataFrame, changes: ChangeSet) -> DataFrame:
    """Like ``build_correction_entries``, for a ledger that records change ids and timestamps.

    A change is applied only if it is newer than the current version. Deletes are stored as
    tombstones so that an older, late-arriving change cannot restore the post.
    """
    version_fields = ("changed_at", "change_id", "deleted", *POST_COLUMNS)
    version = struct(*version_fields)
    return (
        changes.replaced(entries.filter(col("copies") > 0))
        .unionByName(changes.latest, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max(when(col("copies") > 0, version)).alias("old"),
            F.max(version).alias("new"),
        )
        .filter(~col("old.change_id").eqNullSafe(col("new.change_id")))
        .selectExpr("stack(2, -1L, old, 1L, new) AS (copies, version)")
        .filter(col("version").isNotNull())
        .select("version.*", "copies")
    )


def apply_cell_corrections(
    cells: DataFrame,
    entries: DataFrame,
    new_entries: DataFrame,
    languages: Sequence[str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    threads: ThreadFilter | None = None,
) -> DataFrame:
    """Incrementally update ``cells``, built from ``entries``, with materialized ``new_entries``.

    Only threads with a new entry are recomputed: their old points are retracted with weight -1 and
    their new points are added. Pass ``threads`` to reuse an existing filter for those threads.
    """
    threads = threads or ThreadFilter(new_entries, max_broadcast_keys)
    affected_entries = threads.narrow(entries, thread_id())
    # Answers only need their parent and score, so nulling these lets them aggregate to a few rows.
    question_only_columns = {
        name: when(is_question(), col(name))
        for name in ("id", "accepted_answer", "tag")
    }
    net_copies = (
        affected_entries.withColumn("copies_before", col("copies"))
        .unionByName(new_entries.withColumn("copies_before", lit(0)))
        .filter(in_thread())
        .withColumns(question_only_columns)
        .groupBy(*POST_COLUMNS)
        .agg(F.sum("copies_before").alias("before"), F.sum("copies").alias("after"))
    )
    versions = (
        threads.finish(net_copies, thread_id())
        .selectExpr(*POST_COLUMNS, "stack(2, -1, before, 1, after) AS (weight, copies)")
        .filter(col("copies") > 0)
    )
    return (
        cells.unionByName(
            build_question_points(versions, languages, by=["weight"]).drop("qid")
        )
        .groupBy("lang_index", "y")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") > 0)
    )
