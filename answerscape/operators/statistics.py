"""Statistics per language, and for tags that are not in the language list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    map_from_entries,
    rank,
    struct,
    try_element_at,
    when,
)

from answerscape.bounded import broadcast_if_small, collect_bounded, create_local_df
from answerscape.functions.arithmetic import as_decimal, ratio
from answerscape.functions.dates import utc_month
from answerscape.functions.languages import language_name, likely_language
from answerscape.functions.posts import is_question
from answerscape.operators.points import encode_language, build_question_points
from answerscape.operators.quantiles import with_cumulative_weight
from answerscape.operators.ranking import top_n_per_group
from answerscape.operators.threads import (
    answered,
    high_score,
    select_answers,
    summarise_threads,
    summarise_threads_with_counts,
)


def compute_answer_stats(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return question and answer counts, answer rate and mean high score per listed language."""
    totals = (
        encode_language(summarise_threads_with_counts(postings), languages)
        .groupBy("lang_index")
        .agg(
            count("*").alias("questions"),
            count("best_score").alias("answered"),
            F.sum("answers").alias("answers"),
            ratio(count("best_score"), count("*")).alias("answered_share"),
            ratio(F.sum(as_decimal(high_score())), count("best_score")).alias(
                "mean_high_score"
            ),
        )
    )
    language_lookup = create_local_df(
        postings.sparkSession, enumerate(languages), "lang_index int, language string"
    )
    return (
        language_lookup.join(totals, "lang_index", "left")
        .drop("lang_index")
        .fillna(0, ["questions", "answered", "answers"])
    )


def compute_score_distribution(cells: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return ``language, high_score, questions, cumulative_share`` for each observed score."""
    return with_cumulative_weight(cells, ["lang_index"], "y").select(
        language_name(languages).alias("language"),
        col("y").alias("high_score"),
        col("weight").alias("questions"),
        ratio("up_to_y", "size").alias("cumulative_share"),
    )


def find_top_questions(
    postings: DataFrame, languages: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return each language's top questions by high score, with answer count and best answer id.

    Distinct answers are counted only for the top questions, to avoid shuffling every answer id.
    """
    order_by = [desc("y"), "qid"]
    points = build_question_points(postings, languages)
    top_questions = top_n_per_group(
        points, ["lang_index"], order_by, top_n, "question_rank"
    )
    question_columns = top_questions.columns
    answer_sort_key = struct(-col("answer_score").cast("bigint"), "answer_id")
    return (
        select_answers(postings)
        .join(broadcast_if_small(top_questions, top_n * len(languages)), "qid")
        .groupBy(*question_columns, "answer_id")
        .agg(F.max("answer_score").alias("answer_score"))
        .groupBy(*question_columns)
        .agg(count("*").alias("answers"), F.min(answer_sort_key).alias("best"))
        .select(
            language_name(languages).alias("language"),
            "question_rank",
            "qid",
            col("y").alias("high_score"),
            "answers",
            col("best.answer_id").alias("best_answer_id"),
        )
    )


def compare_accepted_to_best(
    postings: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Compute how often the accepted answer scores highest, and its mean gap to the best score.

    Accepted answers are joined on question id and answer id, a composite key that is never skewed.
    """
    answer_scores = (
        select_answers(postings)
        .groupBy("qid", col("answer_id").alias("accepted_answer"))
        .agg(F.max("answer_score").alias("accepted_score"))
    )
    score_gap = col("best_score").cast("bigint") - col("accepted_score")
    return (
        encode_language(answered(summarise_threads(postings)), languages)
        .join(answer_scores, ["qid", "accepted_answer"], "left")
        .groupBy(language_name(languages).alias("language"))
        .agg(
            count("*").alias("answered"),
            count(score_gap).alias("accepted"),
            count_if(score_gap == 0).alias("accepted_is_best"),
            ratio(F.sum(as_decimal(score_gap)), count(score_gap)).alias("mean_gap"),
        )
    )


def compute_monthly_trends(changes: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each language's new question count, share, rank and growth per month with questions.

    Questions are deduplicated by id, keeping the earliest insert.
    """
    new_questions = (
        changes.filter((col("op") == "insert") & is_question())
        .groupBy("id")
        .agg(F.min(struct("changed_at", "change_id", "tag")).alias("first"))
        .select(utc_month("first.changed_at").alias("month_start"), "first.tag")
    )
    monthly_counts = (
        encode_language(new_questions, languages)
        .groupBy("month_start", "tag")
        .count()
        .groupBy("month_start")
        .agg(map_from_entries(collect_list(struct("tag", "count"))).alias("counts"))
        .withColumn("language", explode(lit(list(languages))))
        .withColumn("questions", coalesce(try_element_at("counts", "language"), lit(0)))
    )
    month_window = Window.partitionBy("month_start")
    language_window = Window.partitionBy("language").orderBy("month_start")
    has_previous_month = lag("month_start").over(language_window) == add_months(
        "month_start", -1
    )
    return monthly_counts.select(
        "month_start",
        "language",
        "questions",
        ratio("questions", F.sum("questions").over(month_window)).alias("share"),
        rank().over(month_window.orderBy(desc("questions"))).alias("month_rank"),
        when(
            has_previous_month,
            ratio("questions", lag("questions").over(language_window)),
        ).alias("growth"),
    )


def find_unlisted_tags(
    scored_questions: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Summarise the tags that are not in ``languages``, with the likely language for each."""
    return (
        scored_questions.filter(col("tag").isNotNull() & ~col("tag").isin(*languages))
        .groupBy("tag")
        .agg(count("*").alias("questions"), F.max("high_score").alias("top_score"))
        .withColumn("likely_language", likely_language(languages))
    )


def count_tag_cells(scored_questions: DataFrame) -> DataFrame:
    """Count questions by tag and score as ``tag, y, weight``, without filtering by language."""
    return (
        scored_questions.filter(col("tag").isNotNull())
        .groupBy("tag", col("high_score").cast("bigint").alias("y"))
        .agg(count("*").alias("weight"))
    )


def find_top_tags(cells: DataFrame, top_n: int) -> tuple[str, ...]:
    """Return the ``top_n`` tags in the output of ``count_tag_cells``, most frequent first."""
    totals = cells.groupBy("tag").agg(F.sum("weight").alias("questions"))
    top_tags = totals.orderBy(desc("questions"), "tag").limit(top_n)
    return tuple(row.tag for row in collect_bounded(top_tags, "tags"))
