"""Joins and aggregations over threads (questions and their answers).

A question id may appear in multiple rows. Deduplication keeps the first row when sorted by
``accepted_answer, parent_id, score, tag`` (nulls first), so the result does not depend on the input
row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, when

from answerscape.errors import DataQualityError
from answerscape.functions.posts import (
    in_thread,
    is_answer,
    is_parentless_answer,
    is_question,
    post_kind,
    thread_id,
)
from answerscape.operators.parsing import PARENTLESS_ANSWER
from answerscape.operators.skew import MIN_HOT_ROWS, skew_join


def select_questions(postings: DataFrame) -> DataFrame:
    """Return ``qid, accepted_answer, question_score, tag`` for every question row."""
    return postings.filter(is_question()).select(
        col("id").alias("qid"),
        "accepted_answer",
        col("score").alias("question_score"),
        "tag",
    )


def select_answers(postings: DataFrame) -> DataFrame:
    """Return ``qid, answer_id, answer_score`` for every answer row with a ``parent_id``."""
    return postings.filter(is_answer() & col("parent_id").isNotNull()).select(
        col("parent_id").alias("qid"),
        col("id").alias("answer_id"),
        col("score").alias("answer_score"),
    )


def require_parents(postings: DataFrame) -> None:
    """Raise ``DataQualityError`` if any answer has a null ``parent_id``."""
    if (
        answer := postings.filter(is_parentless_answer()).select("id").first()
    ) is not None:
        raise DataQualityError(f"answer {answer.id} has no parent_id")


def key_by_question(postings: DataFrame) -> DataFrame:
    """Add ``qid`` and ``kind`` to questions and answers; parentless answers get their own kind."""
    kind = when(is_parentless_answer(), PARENTLESS_ANSWER).otherwise(post_kind())
    return postings.filter(is_question() | is_answer()).select(
        kind.alias("kind"),
        thread_id().alias("qid"),
        "id",
        "accepted_answer",
        "score",
        "tag",
    )


def join_question_answers(
    postings: DataFrame, min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Join questions to their answers, using a skew join to avoid shuffling very large threads."""
    questions = select_questions(postings)
    answers = select_answers(postings)
    return skew_join(questions, answers, ["qid"], min_hot_rows=min_hot_rows)


def question_struct() -> Column:
    """Return a struct of question fields in deduplication sort order, or null for other posts."""
    return when(is_question(), struct("accepted_answer", "parent_id", "score", "tag"))


def summarise_threads(
    postings: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per question id: ``qid, accepted_answer, question_score, tag, best_score``.

    ``best_score`` is the highest answer score, or null for an unanswered question.
    ``group_columns`` are additional grouping keys and are included in the output.

    Uses a single aggregation instead of a self-join. The input is read once, and partial
    aggregation reduces each thread to one row per task before the only shuffle, so large threads
    do not cause skew. Also supports streaming DataFrames.
    """
    answer_score = when(is_answer(), col("score"))
    return (
        postings.filter(in_thread())
        .groupBy(thread_id().alias("qid"), *group_columns)
        .agg(
            F.min(question_struct()).alias("question"),
            F.max(answer_score).alias("best_score"),
        )
        .filter(col("question").isNotNull())
        .select(
            *group_columns,
            "qid",
            "question.accepted_answer",
            col("question.score").alias("question_score"),
            "question.tag",
            "best_score",
        )
    )


def summarise_threads_with_counts(postings: DataFrame) -> DataFrame:
    """Return the ``summarise_threads`` columns plus ``answers``, the count of distinct answer ids.

    The distinct count shuffles by question id and answer id, which distributes a very large thread
    evenly. The join then has one row per question on each side.
    """
    answer_stats = (
        select_answers(postings)
        .groupBy("qid")
        .agg(
            F.max("answer_score").alias("best_score"),
            count_distinct("answer_id").alias("answers"),
        )
    )
    return (
        deduplicate_questions(postings)
        .join(answer_stats, "qid", "left")
        .fillna(0, ["answers"])
    )


def deduplicate_questions(postings: DataFrame) -> DataFrame:
    """Return one row per question id: ``qid, accepted_answer, question_score, tag``."""
    return summarise_threads(postings.filter(is_question())).drop("best_score")


def high_score() -> Column:
    """Return ``best_score`` clamped to a minimum of 0, or null for an unanswered thread."""
    return when(col("best_score") < 0, 0).otherwise(col("best_score"))


def answered(threads: DataFrame) -> DataFrame:
    """Filter thread summaries to those with an answer, and add ``high_score``."""
    return threads.filter(col("best_score").isNotNull()).withColumn(
        "high_score", high_score()
    )


def compute_high_scores(postings: DataFrame) -> DataFrame:
    """Return ``qid, accepted_answer, question_score, tag, high_score`` per answered question."""
    return answered(summarise_threads(postings)).drop("best_score")
