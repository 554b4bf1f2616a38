"""Column expressions for post type and thread membership."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# The ``posting_type`` values included in the analysis.
QUESTION = 1
ANSWER = 2


def is_question() -> Column:
    """Return whether the post is a question."""
    return col("posting_type") == QUESTION


def is_answer() -> Column:
    """Return whether the post is an answer."""
    return col("posting_type") == ANSWER


def is_parentless_answer() -> Column:
    """Return whether the post is an answer with a null ``parent_id``."""
    return is_answer() & col("parent_id").isNull()


def post_kind() -> Column:
    """Classify the post as ``question``, ``answer`` or ``other``."""
    return (
        when(is_question(), "question").when(is_answer(), "answer").otherwise("other")
    )


def in_thread() -> Column:
    """Return whether ``thread_id`` is not null, in a form that supports predicate pushdown."""
    return is_question() | (is_answer() & col("parent_id").isNotNull())


def thread_id() -> Column:
    """Return ``id`` for a question, ``parent_id`` for an answer, and null for any other post."""
    return when(is_question(), col("id")).when(is_answer(), col("parent_id"))
