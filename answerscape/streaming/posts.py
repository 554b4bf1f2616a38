"""Streaming jobs that maintain posts and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from answerscape import schemas
from answerscape.operators.changes import get_latest_changes
from answerscape.operators.parsing import (
    parse_lines,
    route_lines,
    select_routed_posts,
    select_quarantined_lines,
)
from answerscape.operators.threads import compute_high_scores
from answerscape.streaming.job import GROWING_STATE_SETTINGS, AppendJob, UpsertJob


class IngestPostings(AppendJob):
    """From a stream of raw lines, append typed posts to a table and quarantine malformed lines.

    Both are partitions of one table, so a batch commits them together.
    """

    schema = schemas.ROUTED_LINES_SCHEMA
    partition_by = ("status",)

    def transform(self, source: DataFrame) -> DataFrame:
        return route_lines(parse_lines(source))

    def result(self) -> DataFrame:
        return select_routed_posts(self._stored())

    def quarantine(self) -> DataFrame:
        """``file_name, line_text`` of the malformed lines so far."""
        return select_quarantined_lines(self._stored())


class MergePostings(UpsertJob):
    """Upsert the latest change per id from the change feed, keeping tombstones for deleted ids.

    There is no watermark because changes are accepted however late they arrive. The state holds
    one row per id, and an out-of-order change never overwrites a newer one.
    """

    schema = schemas.LATEST_CHANGES_SCHEMA
    key = ("id",)
    settings = GROWING_STATE_SETTINGS

    def transform(self, source: DataFrame) -> DataFrame:
        return get_latest_changes(source)


class HighScores(UpsertJob):
    """Maintain the highest answer score per answered question from a stream of posts.

    The state holds one row per thread, whether the question or its answers arrive first. A
    stream-stream join would have to keep every answer in state indefinitely.
    """

    schema = "qid bigint, tag string, high_score int"
    key = ("qid",)
    settings = GROWING_STATE_SETTINGS

    def transform(self, source: DataFrame) -> DataFrame:
        return compute_high_scores(source)
