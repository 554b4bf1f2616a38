"""Event-time views of the change feed.

Lateness depends only on a change's own timestamps, and there is no watermark to drop late data.
Results are therefore independent of delivery order and batch boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, unix_micros, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from answerscape import schemas
from answerscape.bounded import collect_bounded
from answerscape.functions.arithmetic import truncated_div
from answerscape.functions.dates import utc_date
from answerscape.functions.posts import in_thread, is_answer, is_question, thread_id
from answerscape.operators.changes import ThreadFilter
from answerscape.operators.skew import MIN_HOT_ROWS, skew_join
from answerscape.session import checkpoint
from answerscape.sources.folders import Folder
from answerscape.sources.versioned import VersionedTable
from answerscape.streaming.job import GROWING_STATE_SETTINGS, StreamJob, UpsertJob

# A change is late if it is logged more than this long after its event time.
LATE_AFTER = timedelta(hours=24)
ANSWER_WINDOW = timedelta(days=7)

_INSERT_LOG_SCHEMA = f"change_id bigint, changed_at timestamp, {schemas.POSTINGS_SCHEMA}, batch_id bigint"
_MATCHES_SCHEMA = (
    "question_change bigint, answer_change bigint, qid bigint, tag string, "
    "answer_id bigint, answer_score int, wait_seconds bigint"
)


def is_late() -> Column:
    """Return whether a change was logged more than ``LATE_AFTER`` after its event time."""
    return _micros_between("changed_at", "logged_at") > LATE_AFTER // timedelta(
        microseconds=1
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by ``change_id``, keeping every id in state with no time limit."""
    return changes.mapInArrow(_deduplicate_locally, changes.schema).dropDuplicates(
        ["change_id"]
    )


class LanguageActivity(UpsertJob):
    """Count asked, edited and deleted questions per language and UTC day.

    Late changes are counted separately. Because they can still update any day, state is never
    evicted: it holds one row per day and language.
    """

    schema = (
        "activity_date date, language string, "
        "asked bigint, edited bigint, deleted bigint, late_changes bigint"
    )
    key = ("activity_date", "language")
    settings = GROWING_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, folder: str, languages: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        self._languages = languages

    def transform(self, source: DataFrame) -> DataFrame:
        def count_on_time(op: str) -> Column:
            return count_if(~col("late") & (col("op") == op))

        questions = source.filter(is_question() & col("tag").isin(*self._languages))
        return (
            deduplicate_changes(questions.withColumn("late", is_late()))
            .groupBy(
                utc_date("changed_at").alias("activity_date"),
                col("tag").alias("language"),
            )
            .agg(
                count_on_time("insert").alias("asked"),
                count_on_time("update").alias("edited"),
                count_on_time("delete").alias("deleted"),
                count_if("late").alias("late_changes"),
            )
        )


class QuestionAnswers(StreamJob):
    """Join new questions to answers posted within ``ANSWER_WINDOW``, excluding late changes.

    Inserts are appended to a log partitioned by event-time week. Each batch is joined against
    itself and the logged inserts from the same and adjacent weeks, so out-of-order events still
    match. There is no other state, and the answers of a skewed thread stay spread over all tasks.

    Each logged insert records its batch id, so a retried batch sees the same earlier inserts as
    the first attempt and its matches are appended exactly once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_hot_rows: int = MIN_HOT_ROWS
    ) -> None:
        super().__init__(spark, folder)
        self._min_hot_rows = min_hot_rows
        self._log = Folder(spark, f"{folder}/inserts")
        # Append-only deltas are read with a plain scan, so they rarely need compaction.
        self._matches = VersionedTable(
            spark, f"{folder}/table", _MATCHES_SCHEMA, max_deltas=1024
        )

    def result(self) -> DataFrame:
        return self._matches.read()

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        inserts = source.filter((col("op") == "insert") & ~is_late() & in_thread())
        week = floor(unix_seconds("changed_at") / ANSWER_WINDOW.total_seconds()).alias(
            "week"
        )
        inserts_with_week = inserts.select(
            "change_id", "changed_at", *schemas.POST_COLUMNS, week
        )
        return inserts_with_week.writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, inserts: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("bigint")
        batch_df = checkpoint(inserts.distinct().withColumn("batch_id", batch_id_col))
        batch_df.write.mode("append").partitionBy("week").parquet(self._log.path)
        previous_inserts = self._logged_around(batch_df).filter(
            col("batch_id") < batch_id
        )
        candidates = checkpoint(
            ThreadFilter(batch_df)
            .narrow(previous_inserts, thread_id())
            .unionByName(batch_df.drop("week"))
            .groupBy("change_id", "changed_at", *schemas.POST_COLUMNS)
            .agg((F.min("batch_id") == batch_id).alias("is_new"))
        )
        self._matches.append(
            _find_new_matches(candidates, self._min_hot_rows), batch_id
        )

    def _logged_around(self, batch_df: DataFrame) -> DataFrame:
        weeks = collect_bounded(batch_df.select("week").distinct(), "weeks")
        partitions = {
            f"week={week + offset}" for (week,) in weeks for offset in (-1, 0, 1)
        }
        paths = [
            f"{self._log.path}/{name}"
            for name in self._log.names()
            if name in partitions
        ]
        return self.spark.read.schema(_INSERT_LOG_SCHEMA).parquet(*paths)


def _find_new_matches(inserts: DataFrame, min_hot_rows: int) -> DataFrame:
    """Return question-answer pairs within the window where at least one side ``is_new``."""
    questions = inserts.filter(is_question()).select(
        col("change_id").alias("question_change"),
        col("id").alias("qid"),
        "tag",
        col("changed_at").alias("asked_at"),
        col("is_new").alias("newly_asked"),
    )
    answers = inserts.filter(is_answer()).select(
        col("change_id").alias("answer_change"),
        col("parent_id").alias("qid"),
        col("id").alias("answer_id"),
        col("score").alias("answer_score"),
        col("changed_at").alias("answered_at"),
        "is_new",
    )
    wait_micros = _micros_between("asked_at", "answered_at")
    return (
        skew_join(questions, answers, ["qid"], min_hot_rows=min_hot_rows)
        .filter(col("newly_asked") | col("is_new"))
        .filter(wait_micros.between(0, ANSWER_WINDOW // timedelta(microseconds=1)))
        .withColumn("wait_seconds", truncated_div(wait_micros, lit(1_000_000)))
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch first, as streaming deduplication shuffles every duplicate."""
    for batch in batches:
        _, first_indices = np.unique(batch["change_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def _micros_between(start_col: str, end_col: str) -> Column:
    return unix_micros(end_col) - unix_micros(start_col)
