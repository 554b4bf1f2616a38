"""Compute end-of-day histogram snapshots from a change feed without a separate pass per day.

Each version of a post has a validity interval of days, ``[since, until)``. A thread's point can
change only at an interval boundary, so it is computed only at those boundaries. Only the aggregated
cells are exploded to one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    array_union,
    arrays_zip,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log2,
    size,
    struct,
    when,
)

from answerscape.bounded import collect_bounded, create_broadcast_df
from answerscape.functions.constants import typed_literal
from answerscape.functions.dates import utc_date
from answerscape.functions.languages import language_index
from answerscape.functions.posts import in_thread, is_answer, is_question, thread_id
from answerscape.operators.changes import get_latest_changes
from answerscape.operators.skew import skew_join
from answerscape.operators.threads import high_score, question_struct
from answerscape.session import checkpoint

_BASELINE_DAY = -1


def compute_daily_cells(
    postings: DataFrame, changes: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return ``report_date, lang_index, y, weight`` for each UTC date in the change feed."""
    dated_changes = changes.withColumn("report_date", utc_date("changed_at"))
    daily_changes = checkpoint(get_latest_changes(dated_changes, by=["report_date"]))
    dates = sorted(
        day
        for (day,) in collect_bounded(
            daily_changes.select("report_date").distinct(), "dates"
        )
    )
    day_lookup = create_broadcast_df(
        daily_changes.sparkSession, enumerate(dates), "since int, report_date date"
    )
    indexed_changes = daily_changes.join(day_lookup, "report_date")
    questions, answers = _versions(postings, indexed_changes, languages, len(dates))

    cell_window = Window.partitionBy("lang_index", "y").orderBy("day")
    calendar = typed_literal([date.isoformat() for date in dates], "array<date>")
    interval_dates = F.slice(calendar, col("day") + 1, col("next_day") - col("day"))
    return (
        _build_point_intervals(
            questions, _build_best_score_intervals(answers, len(dates))
        )
        .selectExpr("lang_index", "y", "stack(2, since, 1, until, -1) AS (day, change)")
        .groupBy("lang_index", "y", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("weight", F.sum("change").over(cell_window))
        .withColumn("next_day", lead("day").over(cell_window))
        .filter(col("weight") > 0)
        .select(
            explode(interval_dates).alias("report_date"), "lang_index", "y", "weight"
        )
    )


def _versions(
    postings: DataFrame,
    daily_changes: DataFrame,
    languages: Sequence[str],
    day_count: int,
) -> tuple[DataFrame, DataFrame]:
    """Return question and answer versions, each valid for the day indices ``[since, until)``.

    The two post types are scanned separately. A question's id is also its thread id, so one shuffle
    co-locates it with both its changes and its answers. Answers need further shuffling, but only
    carry their thread id and score.
    """
    questions = _build_question_versions(postings, daily_changes, languages, day_count)
    answers = _build_answer_versions(postings, daily_changes, day_count)
    return questions.filter("since < until"), answers.filter("since < until")


def _build_question_versions(
    postings: DataFrame,
    daily_changes: DataFrame,
    languages: Sequence[str],
    day_count: int,
) -> DataFrame:
    """Return ``qid, lang_index, since, until`` for ``languages``. Intervals are disjoint per id."""
    baseline = (
        postings.filter(is_question())
        .groupBy("id")
        .agg(
            language_index(languages, F.min(question_struct())["tag"]).alias(
                "lang_index"
            )
        )
        .filter(col("lang_index") >= 0)
        .withColumn("since", lit(_BASELINE_DAY))
    )
    lang_index = when(is_question() & ~col("deleted"), language_index(languages))
    # A union of co-partitioned inputs keeps their partitioning, so the baseline is not reshuffled.
    updates = daily_changes.select(
        "id", lang_index.alias("lang_index"), "since"
    ).repartition("id")
    return (
        baseline.unionByName(updates)
        .withColumn("until", _next_version_day(day_count))
        .filter(col("lang_index") >= 0)
        .selectExpr("id AS qid", "lang_index", "greatest(since, 0) AS since", "until")
    )


def _build_answer_versions(
    postings: DataFrame, daily_changes: DataFrame, day_count: int
) -> DataFrame:
    """Return ``qid, score, since, until`` for answers that have a parent id."""
    is_thread_answer = is_answer() & in_thread()
    answers = postings.filter(is_thread_answer).select(
        "id", thread_id().alias("qid"), "score"
    )
    first_changes = daily_changes.groupBy("id").agg(F.min("since").alias("until"))
    baseline = skew_join(answers, first_changes, ["id"], "left").withColumn(
        "since", lit(0)
    )
    qid = when(is_thread_answer & ~col("deleted"), thread_id())
    updates = (
        daily_changes.select("id", qid.alias("qid"), "score", "since")
        .withColumn("until", _next_version_day(day_count))
        .filter(col("qid").isNotNull())
    )
    return baseline.fillna(day_count, ["until"]).unionByName(updates).drop("id")


def _next_version_day(day_count: int) -> Column:
    """Return the day index of the id's next change, including deletes and post type changes."""
    return lead("since", default=day_count).over(
        Window.partitionBy("id").orderBy("since")
    )


def _build_best_score_intervals(answers: DataFrame, day_count: int) -> DataFrame:
    """Reduce answers to ``qid, since, until, best_score``, preserving each thread's daily max."""
    since, until = col("since"), col("until")
    # Cover each interval that touches neither end of the feed with two of power-of-two length.
    # This caps a thread of any size at about day_count * log2(day_count) distinct intervals.
    block_length = F.pow(2, floor(log2(until - since + 0.5))).cast("int")
    full_interval = array(struct(since, until))
    blocks = array(
        struct(since, (since + block_length).alias("until")),
        struct((until - block_length).alias("since"), until),
    )
    at_boundary = (since == 0) | (until == day_count)
    return (
        answers.withColumn(
            "span", explode(when(at_boundary, full_interval).otherwise(blocks))
        )
        .groupBy("qid", "span.since", "span.until")
        .agg(F.max("score").alias("best_score"))
    )


def _build_point_intervals(questions: DataFrame, scores: DataFrame) -> DataFrame:
    """Return ``lang_index, y, since, until`` for intervals where a thread's point is constant."""
    since, until = col("since"), col("until")
    threads = (
        questions.withColumnsRenamed({"since": "asked", "until": "replaced"})
        .join(scores, "qid")
        .withColumns(
            {"since": greatest(since, "asked"), "until": least(until, "replaced")}
        )
        .filter(since < until)
        .groupBy("qid", "asked", "lang_index")
        .agg(collect_list(struct(since, until, "best_score")).alias("spans"))
    )
    boundaries = array_sort(array_union("spans.since", "spans.until"))
    intervals = arrays_zip(col("days").alias("since"), F.slice("days", 2, size("days")))
    active_spans = F.filter(
        "spans", lambda span: (span["since"] <= since) & (since < span["until"])
    )
    return (
        threads.withColumn("days", boundaries)
        .select("lang_index", "spans", inline(intervals).alias("since", "until"))
        .filter(until.isNotNull())
        .withColumn("best_score", array_max(active_spans["best_score"]))
        .select("lang_index", high_score().cast("bigint").alias("y"), since, until)
        .filter(col("y").isNotNull())
    )
