"""Ingest raw post files into typed tables and points."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from answerscape.operators.parsing import (
    MALFORMED,
    PARENTLESS_ANSWER,
    find_bad_lines,
    parse_lines,
    parse_posts,
    require_no_bad_lines,
    route_lines,
    select_routed_posts,
)
from answerscape.operators.points import (
    build_question_points,
    require_point_count,
    vectorize,
)
from answerscape.operators.threads import key_by_question, require_parents
from answerscape.operators.validation import (
    bad_line_reasons,
    count_file_lines,
    summarise_file_validation,
)
from answerscape.session import checkpoint
from answerscape.settings import AnalysisSettings
from answerscape.sources.dump import read_lines
from answerscape.sources.folders import Folder
from answerscape.sources.outputs import write_table

_log = logging.getLogger(__name__)


def validate_dump(spark: SparkSession, dump_path: str, output: str) -> DataFrame:
    """Validate a dump without running the analysis, and return a summary per file.

    Writes the summary to the ``files`` table, alongside the ``bad_line_reasons`` table.
    """
    _require_dump_outside_output(spark, dump_path, output)
    line_counts = checkpoint(count_file_lines(read_lines(spark, dump_path)))
    write_table(bad_line_reasons(line_counts), output, "bad_line_reasons")
    return write_table(summarise_file_validation(line_counts), output, "files")


def ingest_dump(
    spark: SparkSession, dump_path: str, output: str, strict: bool = False
) -> DataFrame:
    """Parse a dump into typed posts, write them, and return them with their ``file_name``.

    One pass writes both ``ingested/status=post`` and the quarantine ``ingested/status=malformed``.
    In ``strict`` mode, a malformed line fails the job before anything is written.
    """
    _require_dump_outside_output(spark, dump_path, output)
    lines = read_lines(spark, dump_path)
    if strict:
        require_no_bad_lines(find_bad_lines(lines).filter(col("fault") == MALFORMED))
    routed = route_lines(parse_lines(lines))
    return select_routed_posts(write_table(routed, output, "ingested", ["status"]))


def split_postings(postings: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write questions and answers to separate partitions, keyed by ``qid``, and return them.

    One pass writes ``posts/kind=question`` and ``posts/kind=answer``, and quarantines parentless
    answers in ``posts/kind=parentless_answer``. In ``strict`` mode, those fail the job instead.
    """
    if strict:
        require_parents(postings)
    stored_posts = write_table(key_by_question(postings), output, "posts", ["kind"])
    return stored_posts.filter(col("kind") != PARENTLESS_ANSWER)


def load_dump_points(
    spark: SparkSession, dump_path: str, output: str, settings: AnalysisSettings
) -> DataFrame:
    """Load a dump's points. Bad lines go to the ``quarantine`` table, or raise in strict mode."""
    _require_dump_outside_output(spark, dump_path, output)
    lines = read_lines(spark, dump_path)
    bad_lines = find_bad_lines(lines)
    if settings.strict:
        require_no_bad_lines(bad_lines)
        bad_lines = bad_lines.limit(0)
    # Rebalance to avoid writing one small file per input split.
    quarantine = write_table(bad_lines.hint("rebalance"), output, "quarantine")
    if _log.isEnabledFor(logging.INFO):
        _log.info("set %d bad lines aside", quarantine.count())
    return build_question_points(parse_posts(lines), settings.languages)


def prepare_points(
    spark: SparkSession,
    dump_path: str,
    output: str,
    settings: AnalysisSettings = AnalysisSettings(),
) -> DataFrame:
    """Write a dump's points to the ``points`` table. A count mismatch fails before overwriting."""
    points = load_dump_points(spark, dump_path, output, settings)
    if settings.expected_points is not None:
        points = checkpoint(points)
        require_point_count(points.count(), settings.expected_points)
    return write_table(
        vectorize(points, settings.languages, settings.fit.spread), output, "points"
    )


def _require_dump_outside_output(
    spark: SparkSession, dump_path: str, output: str
) -> None:
    if Folder(spark, output).holds(Folder(spark, dump_path)):
        raise ValueError(
            "the dump must not lie in the output folder, whose tables get replaced"
        )
