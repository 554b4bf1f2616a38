"""Detect invalid ids and references that would cause failures, dropped rows or double counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, when

from answerscape.functions.posts import (
    in_thread,
    is_answer,
    is_parentless_answer,
    is_question,
    thread_id,
)
from answerscape.operators.skew import KeySet
from answerscape.operators.threads import select_answers
from answerscape.session import checkpoint


def find_integrity_violations(postings: DataFrame) -> DataFrame:
    """Return one ``id, fault, row_count`` row per id and violation type.

    ``repeated``, ``conflicting``
        The id has multiple rows, which are exact duplicates or differ, respectively.
    ``other_type``
        The post is neither a question nor an answer.
    ``no_parent``, ``orphan``
        The answer has no parent id or references a missing question, respectively.
    ``bad_accepted``
        The question's accepted answer is not one of its own answers.
    """
    reference_violations = _find_orphan_answers(postings).unionByName(
        _find_invalid_accepted_answers(postings)
    )
    return _find_row_violations(postings).unionByName(reference_violations)


def _find_row_violations(postings: DataFrame) -> DataFrame:
    """Find violations within each id's own rows. Full rows are compared only for candidate ids."""
    is_other_type = ~is_question() & ~is_answer()
    candidates = (
        postings.groupBy("id")
        .agg(
            (
                (F.count("*") > 1) | bool_or(is_other_type | is_parentless_answer())
            ).alias("suspect")
        )
        .filter(col("suspect"))
    )
    row = struct("posting_type", "accepted_answer", "parent_id", "score", "tag")
    row_count = F.count("*")
    all_identical = F.min(row) == F.max(row)
    violation_counts = {
        "repeated": when((row_count > 1) & all_identical, row_count),
        "conflicting": when(~all_identical, row_count),
        "other_type": count_if(is_other_type),
        "no_parent": count_if(is_parentless_answer()),
    }
    return (
        KeySet(checkpoint(candidates.select("id")))
        .keep(postings)
        .groupBy("id")
        .agg(*(count.alias(violation) for violation, count in violation_counts.items()))
        .unpivot("id", list(violation_counts), "fault", "row_count")
        .filter(col("row_count") > 0)
    )


def _find_orphan_answers(postings: DataFrame) -> DataFrame:
    """Find answers whose parent question does not exist.

    Threads without a question are identified first to avoid shuffling the answers.
    """
    orphan_threads = (
        postings.filter(in_thread())
        .groupBy(thread_id().alias("qid"))
        .agg(bool_or(is_question()).alias("asked"))
        .filter(~col("asked"))
    )
    orphans = KeySet(checkpoint(orphan_threads.select("qid"))).keep(
        select_answers(postings)
    )
    return _count_violations(orphans, "answer_id", "orphan", F.count("*"))


def _find_invalid_accepted_answers(postings: DataFrame) -> DataFrame:
    """Find questions whose accepted answer is not one of their own answers.

    Grouping by the composite key of question id and answer id avoids hot keys.
    """
    answer_id = when(is_question(), col("accepted_answer")).otherwise(col("id"))
    unmatched = (
        postings.filter(in_thread() & answer_id.isNotNull())
        .groupBy(thread_id().alias("qid"), answer_id)
        .agg(F.count("*").alias("claims"), bool_or(is_answer()).alias("answered"))
        .filter(~col("answered"))
    )
    return _count_violations(unmatched, "qid", "bad_accepted", F.sum("claims"))


def _count_violations(
    df: DataFrame, id_column: str, violation: str, row_count: Column
) -> DataFrame:
    counts = df.groupBy(col(id_column).alias("id")).agg(row_count.alias("row_count"))
    return counts.withColumn("fault", lit(violation))
