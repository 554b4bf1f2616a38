"""Writers that publish tables and cluster reports, each to a subfolder of an output folder."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, posexplode

from answerscape.sources.folders import Folder, ScratchFolder

_log = logging.getLogger(__name__)

# Replaced outputs are moved to this subfolder. No job reads it or cleans it up.
BACKUP_FOLDER = "_replaced"

# Text report format: a header, then one line per cluster with median score, language and size.
REPORT_HEADING = ("CLUSTER INFORMATION:", "  Score  Language Questions", "=" * 48)
REPORT_LINE = "%7d  %-17s %7d"

REPORT_COLUMNS = (
    "slot",
    "report_rank",
    "cx",
    "cy",
    "size",
    "language",
    "language_pct",
    "median_score",
)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet to ``<folder>/<name>``, replacing any previous output, and read it back."""
    _publish(df, folder, name, "parquet", partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
    return stored_df.select(*df.columns)


def write_text(
    lines: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write one column as text files to ``<folder>/<name>``, replacing any previous output."""
    _publish(lines, folder, name, "text", partition_by)
    return f"{folder}/{name}"


def publish_folder(spark: SparkSession, staged: Folder, folder: str, name: str) -> str:
    """Move a fully written folder to ``<folder>/<name>``, replacing any previous output."""
    output = Folder(spark, folder)
    _require_replaceable(output / name)
    _replace_output(staged, output, name)
    return f"{folder}/{name}"


def write_reports(
    ranked_df: DataFrame, folder: str, report: Sequence[str] = ()
) -> DataFrame:
    """Publish ranked clusters as the table ``report`` and the fixed-width text ``report_text``.

    Args:
        ranked_df: Ranked clusters. Must contain ``REPORT_COLUMNS``.
        folder: The output folder.
        report: Partition columns that identify each report. Each report is a single file sorted by
            rank, with at most one line per centre regardless of input size.

    Returns:
        The text report lines, as returned by ``format_report_lines``.
    """
    clusters = _coalesce_and_sort(
        ranked_df.select(*report, *REPORT_COLUMNS), report, "report_rank"
    )
    lines = format_report_lines(
        write_table(clusters, folder, "report", report).coalesce(1), report
    )
    sorted_lines = _coalesce_and_sort(lines, report, "line_no").drop("line_no")
    write_text(sorted_lines, folder, "report_text", report)
    return lines


def format_report_lines(ranked_df: DataFrame, report: Sequence[str] = ()) -> DataFrame:
    """Format each report as ``line_no, line_text`` rows: the header, then one line per cluster."""
    header = (
        ranked_df.groupBy(*report)
        .count()
        .select(
            *report, posexplode(lit(list(REPORT_HEADING))).alias("line_no", "line_text")
        )
        .withColumn("line_no", col("line_no") + 1)
    )
    body = ranked_df.select(
        *report,
        (col("report_rank") + len(REPORT_HEADING)).alias("line_no"),
        format_string(REPORT_LINE, "median_score", "language", "size").alias(
            "line_text"
        ),
    )
    return header.unionByName(body)


def _coalesce_and_sort(
    df: DataFrame, report: Sequence[str], sort_column: str
) -> DataFrame:
    return df.coalesce(1).sortWithinPartitions(*report, sort_column)


def _publish(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Write to a staging folder and swap it in, so a failed write keeps the previous output."""
    output = Folder(df.sparkSession, folder)
    _require_replaceable(output / name)
    with ScratchFolder(df.sparkSession, output.path, "_writing") as staging:
        df.write.partitionBy(*partition_by).save((staging / name).path, file_format)
        _replace_output(staging / name, output, name)


def _require_replaceable(target: Folder) -> None:
    if target.has("*") and not target.has("{_SUCCESS,part-*,*=*}"):
        raise FileExistsError(
            f"{target.path} holds something other than an earlier output"
        )


def _replace_output(staged: Folder, output: Folder, name: str) -> None:
    target = output / name
    if target.exists():
        (output / BACKUP_FOLDER).create()
        target.move_to(output / BACKUP_FOLDER / f"{name}-{uuid.uuid4().hex}")
    staged.move_to(target)
    _log.info("wrote %s", target.path)
