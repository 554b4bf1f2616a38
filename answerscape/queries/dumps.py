"""Queries that read, validate and ingest the raw ``posting_lines`` dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerscape.operators import validation
from answerscape.plans import ingest
from answerscape.queries.inputs import QueryInputs
from answerscape.settings import AnalysisSettings
from answerscape.sources.dump import read_lines, write_lines


def scan_posting_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dump's text files in parallel, one row per line.

    Returns ``file_name, line_text`` without parsing or filtering.
    """
    inputs = QueryInputs(spark, folder)
    write_lines(inputs.posting_lines, dump_path := inputs.scratch("dump"))
    return read_lines(spark, dump_path)


def validate_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each file passes strict validation, and its first bad line if not.

    Returns one row per file, with line counts by kind. Malformed lines and parentless answers
    count as bad lines.
    """
    return validation.summarise_file_validation(
        validation.count_lines(QueryInputs(spark, folder).posting_lines)
    )


def bad_line_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count each file's bad lines by failure reason, to help fix the export.

    Returns one row per file and ``reason``, with the first occurrence in ``first_line``.
    """
    return validation.bad_line_reasons(
        validation.count_lines(QueryInputs(spark, folder).posting_lines)
    )


def parse_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the dump as typed posts, with malformed lines in quarantine.

    One row per well-formed line, with its ``file_name``. Posts are not checked against each other.
    """
    inputs = QueryInputs(spark, folder)
    with inputs.dump() as dump_path:
        return ingest.ingest_dump(spark, dump_path, inputs.scratch("ingest"))


def prepare_points(spark: SparkSession, folder: str) -> DataFrame:
    """Write one point for each of the dump's answered questions in a configured language.

    Returns the stored ``qid, language, x, y``. A thread may span any number of files.
    """
    inputs = QueryInputs(spark, folder)
    settings = AnalysisSettings(inputs.languages)
    with inputs.dump() as dump_path:
        return ingest.prepare_points(
            spark, dump_path, inputs.scratch("points"), settings
        )
