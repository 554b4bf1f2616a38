"""Queries that run each streaming job over a full archived table.

Each query replays the table in several batches, restarts the job after each batch, and returns the
job's final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from answerscape.queries.inputs import QueryInputs
from answerscape.streaming.activity import LanguageActivity, QuestionAnswers
from answerscape.streaming.clusters import ClusterReport, MonthlyKMeans
from answerscape.streaming.posts import HighScores, IngestPostings, MergePostings
from answerscape.streaming.replay import replay, replay_dump, replay_feed


def stream_ingest_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest dump files exactly once as they arrive in the input directory.

    The final output matches ``parse_postings`` regardless of how the files are batched.
    """
    inputs = QueryInputs(spark, folder)
    job = IngestPostings(spark, inputs.scratch("ingest"))
    replay_dump(inputs.posting_lines, job)
    return job.result()


def stream_merge_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest state of each changed post, handling late and duplicate changes.

    Returns one row per id in the change feed, from its latest change. Deleted posts are retained
    as tombstones with ``deleted`` set.
    """
    inputs = QueryInputs(spark, folder)
    job = MergePostings(spark, inputs.scratch("merge"))
    replay_feed(inputs.posting_changes, job)
    return job.result()


def stream_high_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each question's highest answer score as posts arrive in any order.

    Returns ``qid, tag, high_score`` for each answered question, matching the ``high_score`` query.
    """
    inputs = QueryInputs(spark, folder)
    job = HighScores(spark, inputs.scratch("scores"))
    replay(inputs.postings, job, order=col("id"))
    return job.result()


def stream_question_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Join new questions to the answers they receive within seven days.

    Returns one row per matched pair of inserts, with the ``wait_seconds`` between them. Changes
    logged more than a day after their event time are excluded.
    """
    inputs = QueryInputs(spark, folder)
    job = QuestionAnswers(spark, inputs.scratch("matches"))
    replay_feed(inputs.posting_changes, job)
    return job.result()


def stream_language_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily question inserts, updates and deletes per language.

    Returns one row per UTC day and language with at least one change. Late changes, logged more
    than a day after their event time, are counted separately.
    """
    inputs = QueryInputs(spark, folder)
    job = LanguageActivity(spark, inputs.scratch("activity"), inputs.languages)
    replay_feed(inputs.posting_changes, job)
    return job.result()


def stream_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Update the cluster report for the stored default centres as posts change.

    Returns one profile row per cluster that is non-empty after the last change.
    """
    inputs = QueryInputs(spark, folder)
    job = ClusterReport(
        spark,
        inputs.scratch("report"),
        inputs.postings,
        inputs.languages,
        inputs.default_start(),
    )
    replay_feed(inputs.posting_changes, job)
    return job.result()


def stream_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Update the default centres from the change feed with one k-means iteration per month.

    Returns one row per month and slot, with the centre after that month's iteration and the total
    number of ``points`` at that time.
    """
    inputs = QueryInputs(spark, folder)
    job = MonthlyKMeans(
        spark, inputs.scratch("kmeans"), inputs.languages, inputs.default_start()
    )
    replay_feed(inputs.posting_changes, job)
    job.close_month()
    return job.result()
