"""Queries that transform the typed ``postings`` table into threads and feature points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerscape.operators import paging, points, threads
from answerscape.operators.integrity import find_integrity_violations
from answerscape.plans import ingest
from answerscape.queries.inputs import QueryInputs
from answerscape.sources.outputs import write_table


def select_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Select question rows, keyed by question id.

    Returns ``qid, accepted_answer, question_score, tag`` without deduplicating.
    """
    return threads.select_questions(QueryInputs(spark, folder).postings)


def select_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Select answer rows, keyed by parent question id.

    Returns ``qid, answer_id, answer_score`` without deduplicating. Answers with a null
    ``parent_id`` are excluded.
    """
    return threads.select_answers(QueryInputs(spark, folder).postings)


def split_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Write questions and answers separately, both keyed by question id.

    Returns one row per stored post, with its ``kind``. Duplicates and orphaned answers are kept.
    """
    inputs = QueryInputs(spark, folder)
    return ingest.split_postings(inputs.postings, inputs.scratch("split"))


def join_question_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join questions to their answers on question id.

    Duplicates on either side multiply the output rows. Unanswered questions and orphaned answers
    are excluded.
    """
    return threads.join_question_answers(QueryInputs(spark, folder).postings)


def group_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Group each answered question with its answers, in pages of 1000.

    Returns one row per question and ``page``, with parallel arrays of answer ids and scores.
    Pagination bounds the row size regardless of thread length.
    """
    return paging.group_threads(QueryInputs(spark, folder).postings)


def score_stored_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Write the grouped threads to a table and score them without rereading the posts.

    Returns the same rows as ``high_score``, with each thread's page count in ``pages``.
    """
    inputs = QueryInputs(spark, folder)
    pages_df = write_table(
        paging.group_threads(inputs.postings), inputs.scratch("pages"), "threads"
    )
    return paging.score_threads(pages_df)


def high_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each answered question's highest answer score, clamped to a minimum of 0.

    Returns one row per question id, regardless of tag. The question's own score and its choice of
    accepted answer do not affect the high score.
    """
    return threads.compute_high_scores(QueryInputs(spark, folder).postings)


def encode_language(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each question's tag as its index in the language list.

    Returns ``qid, tag, lang_index`` for questions whose tag exactly matches a listed language,
    including unanswered questions.
    """
    inputs = QueryInputs(spark, folder)
    questions_df = threads.deduplicate_questions(inputs.postings)
    return points.encode_language(questions_df, inputs.languages).select(
        "qid", "tag", "lang_index"
    )


def question_points(spark: SparkSession, folder: str) -> DataFrame:
    """Build a (language, high score) point for each answered question in a listed language.

    Returns ``qid, language, x, y``, the input to every model fit. Questions with identical
    coordinates remain separate rows.
    """
    inputs = QueryInputs(spark, folder)
    return points.vectorize(inputs.points(), inputs.languages)


def point_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the questions that produce a point, and the excluded questions by reason.

    Always returns four rows: ``point``, ``unanswered``, ``no_tag`` and ``unlisted_tag``. The counts
    sum to the number of distinct question ids.
    """
    inputs = QueryInputs(spark, folder)
    return points.count_question_outcomes(inputs.postings, inputs.languages)


def posting_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids with duplicate or conflicting rows, unsupported post types or invalid references.

    Returns one row per ``id`` and ``fault``, with the number of affected rows.
    """
    return find_integrity_violations(QueryInputs(spark, folder).postings)
