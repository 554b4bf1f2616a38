"""Nested thread records, paginated so that no single row or task holds a very large thread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from answerscape.bounded import broadcast_if_small
from answerscape.functions.arithmetic import truncated_div
from answerscape.operators.skew import MIN_HOT_ROWS, hot_keys, split_by_hot_keys
from answerscape.operators.threads import (
    deduplicate_questions,
    high_score,
    select_answers,
)
from answerscape.session import checkpoint, get_shuffle_partitions

PAGE_SIZE = 1000
_PAGES_PER_CHUNK = 16
_RANGES_PER_PARTITION = 2
_SORT_COLUMNS = ("answer_id", "answer_score")


def group_threads(
    postings: DataFrame, page_size: int = PAGE_SIZE, min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Return one row per answered question and page of its answers.

    Answers are ordered by id and score, duplicates included, and listed in ``answer_ids`` and
    ``answer_scores``. ``answer_count`` is the total for the whole thread.
    """
    answers = select_answers(postings)
    questions = deduplicate_questions(postings)
    hot_qids = hot_keys(answers, "qid", min_hot_rows)
    if not hot_qids:
        return _build_page_records(
            _paginate_regular_threads(answers, page_size), questions
        )

    hot_answers, regular_answers = split_by_hot_keys(answers, "qid", hot_qids)
    hot_posts, _ = split_by_hot_keys(postings, "id", hot_qids)
    hot_questions = broadcast_if_small(deduplicate_questions(hot_posts), len(hot_qids))
    regular_pages = _build_page_records(
        _paginate_regular_threads(regular_answers, page_size), questions
    )
    hot_pages = _build_page_records(
        _paginate_hot_threads(hot_answers, page_size, len(hot_qids)), hot_questions
    )
    return regular_pages.unionByName(hot_pages)


def score_threads(pages: DataFrame) -> DataFrame:
    """Compute each thread's ``high_score`` and number of ``pages`` from ``group_threads`` output.

    Each page is reduced to its maximum score before the shuffle. Page order and duplicate pages
    don't affect the result.
    """
    thread_cols = ("qid", "accepted_answer", "question_score", "tag")
    return (
        pages.groupBy(*thread_cols)
        .agg(
            count_distinct("page").alias("pages"),
            F.max(array_max("answer_scores")).alias("best_score"),
        )
        .select(*thread_cols, "pages", high_score().alias("high_score"))
    )


def _build_page_records(pages: DataFrame, questions: DataFrame) -> DataFrame:
    return pages.join(questions, "qid").select(
        "qid",
        col("page").cast("int"),
        "accepted_answer",
        "question_score",
        "tag",
        "answer_count",
        col("answers.answer_id").alias("answer_ids"),
        col("answers.answer_score").alias("answer_scores"),
    )


def _paginate_regular_threads(answers: DataFrame, page_size: int) -> DataFrame:
    """Paginate threads that fit in one task. Window, grouping and later join share one shuffle."""
    thread_window = Window.partitionBy("qid").orderBy(*_SORT_COLUMNS)
    full_window = thread_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        answers.select(
            "*",
            truncated_div(row_number().over(thread_window) - 1, lit(page_size)).alias(
                "page"
            ),
            count("*").over(full_window).alias("answer_count"),
        )
        .groupBy("qid", "page", "answer_count")
        .agg(sort_array(collect_list(struct(*_SORT_COLUMNS))).alias("answers"))
    )


def _paginate_hot_threads(
    answers: DataFrame, page_size: int, thread_count: int
) -> DataFrame:
    """Paginate skewed threads that must be distributed across many tasks.

    Duplicate answers are run-length encoded. Each run is split into multi-page chunks before the
    shuffle and into pages after it, so even a single answer repeated a billion times is written
    by many tasks.
    """
    runs = _assign_position_ranges(answers, thread_count)
    chunks = _split_runs(runs, "chunk", page_size * _PAGES_PER_CHUNK).repartition(
        "qid", "chunk"
    )
    copies = array_repeat(
        struct(*_SORT_COLUMNS), (col("stop") - col("start")).cast("int")
    )
    return (
        _split_runs(chunks, "page", page_size)
        .groupBy("qid", "chunk", "page", "answer_count")
        .agg(sort_array(flatten(collect_list(copies))).alias("answers"))
    )


def _assign_position_ranges(answers: DataFrame, thread_count: int) -> DataFrame:
    """Assign each distinct answer the positions ``start`` to ``stop - 1`` within its thread.

    Answers are range-partitioned. A position is the thread's answer count in earlier partitions
    plus a running count within the partition. Range boundaries come from sampling, so the
    checkpoint ensures that both counts use the same partitioning.
    """
    num_partitions = (
        get_shuffle_partitions(answers.sparkSession) * _RANGES_PER_PARTITION
    )
    partitioned = checkpoint(
        answers.groupBy("qid", *_SORT_COLUMNS)
        .agg(count("*").alias("copies"))
        .repartitionByRange(num_partitions, "qid", *_SORT_COLUMNS)
        .withColumn("piece", spark_partition_id())
    )
    thread_window = Window.partitionBy("qid")
    offsets = (
        partitioned.groupBy("qid", "piece")
        .agg(F.sum("copies").alias("size"))
        .select(
            "qid",
            "piece",
            (F.sum("size").over(thread_window.orderBy("piece")) - col("size")).alias(
                "offset"
            ),
            F.sum("size").over(thread_window).alias("answer_count"),
        )
    )
    running_count = F.sum("copies").over(
        Window.partitionBy("qid", "piece").orderBy(*_SORT_COLUMNS)
    )
    # Ranges are contiguous, so each offset starts a partition or a thread, bounding the row count.
    return (
        partitioned.join(
            broadcast_if_small(offsets, num_partitions + thread_count), ["qid", "piece"]
        )
        .withColumn("stop", col("offset") + running_count)
        .withColumn("start", col("stop") - col("copies"))
    )


def _split_runs(runs: DataFrame, index_col: str, segment_size: int) -> DataFrame:
    """Split runs at multiples of ``segment_size`` and store the segment index in ``index_col``."""

    def segment_index(position: Column) -> Column:
        return truncated_div(position, lit(segment_size))

    segments = sequence(segment_index(col("start")), segment_index(col("stop") - 1))
    return runs.withColumn(index_col, explode(segments)).withColumns(
        {
            "start": greatest("start", col(index_col) * segment_size),
            "stop": least("stop", (col(index_col) + 1) * segment_size),
        }
    )
