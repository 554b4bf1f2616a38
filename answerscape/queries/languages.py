"""Per-language statistics that do not require clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerscape.operators import statistics
from answerscape.operators.threads import compute_high_scores
from answerscape.queries.inputs import QueryInputs


def language_answer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute question counts, answer rates and mean high scores per language.

    Returns one row per listed language, including those with no questions. Duplicate rows are
    counted once.
    """
    inputs = QueryInputs(spark, folder)
    return statistics.compute_answer_stats(inputs.postings, inputs.languages)


def language_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact distribution of highest answer scores for each language.

    Returns one row per language and observed score. Any percentile can be derived from
    ``cumulative_share``.
    """
    inputs = QueryInputs(spark, folder)
    return statistics.compute_score_distribution(inputs.cells(), inputs.languages)


def top_questions_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Find each language's top ten questions by highest answer score, with their best answers.

    Returns one row per language and ``question_rank``. Ties are broken by lowest id for both
    questions and answers.
    """
    inputs = QueryInputs(spark, folder)
    return statistics.find_top_questions(inputs.postings, inputs.languages)


def accepted_versus_best(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often the accepted answer is also the highest-scoring one, per language.

    An accepted answer id counts only if it references an answer to that question. ``mean_gap`` is
    the mean difference between the highest score and the accepted answer's score.
    """
    inputs = QueryInputs(spark, folder)
    return statistics.compare_accepted_to_best(inputs.postings, inputs.languages)


def language_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each language's monthly rank and share of new questions.

    Returns one row per UTC month and listed language, based on inserts in the change feed.
    ``growth`` is the ratio to the previous month's question count.
    """
    inputs = QueryInputs(spark, folder)
    return statistics.compute_monthly_trends(inputs.posting_changes, inputs.languages)


def unlisted_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Find tags missing from the language list and flag variants of listed languages.

    Returns one row per unlisted tag used by an answered question. ``likely_language`` is set when
    the tag differs from a listed language only by case or leading and trailing spaces.
    """
    inputs = QueryInputs(spark, folder)
    return statistics.find_unlisted_tags(
        compute_high_scores(inputs.postings), inputs.languages
    )
