"""Validation reports for dump files. All are derived from a single aggregation of line counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct, when

from answerscape.functions.posts import post_kind
from answerscape.operators.parsing import (
    MALFORMED,
    PARENTLESS_ANSWER,
    line_error_reason,
    parse_lines,
)


def count_lines(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Count rows of ``line_id, file_name, line_text`` by file, ``kind`` and ``reason``.

    ``kind`` is the post kind, or ``malformed``. ``reason`` comes from ``line_error_reason`` and is
    null for valid lines. Each group has a ``line_count`` and a ``first_line`` (lowest ``line_id``).
    """
    kind = when(col("well_formed"), post_kind()).otherwise(MALFORMED)
    return (
        parse_lines(lines)
        .groupBy(
            "file_name",
            *group_columns,
            kind.alias("kind"),
            line_error_reason().alias("reason"),
        )
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line"))
    )


def count_file_lines(lines: DataFrame) -> DataFrame:
    """Apply ``count_lines`` directly to a text file scan, with 1-based line numbers per file.

    A scan reads each file block in order, even on retry. A line's number is therefore its position
    in its block plus the line count of the file's preceding blocks, so no file has to be sorted.
    """
    indexed_lines = lines.withColumns(
        {
            "block": struct("_metadata.file_path", "_metadata.file_block_start"),
            "line_id": monotonically_increasing_id(),
        }
    )
    block_window = Window.partitionBy("file_name", "block")
    running_window = Window.partitionBy("file_name").orderBy("block")
    line_offset = F.sum("line_count").over(running_window) - F.sum("line_count").over(
        block_window
    )
    position_in_block = col("first_line") - F.min("first_line").over(block_window) + 1
    return count_lines(indexed_lines, "block").withColumn(
        "first_line", line_offset + position_in_block
    )


def summarise_file_validation(line_counts: DataFrame) -> DataFrame:
    """Aggregate ``count_lines`` output by file, with the first line that fails in strict mode."""

    def count_lines_where(column: str, value: str) -> Column:
        return F.sum(when(col(column) == value, col("line_count")).otherwise(0))

    first_bad_line = F.min(when(col("reason").isNotNull(), col("first_line")))
    return line_counts.groupBy("file_name").agg(
        F.sum("line_count").alias("line_count"),
        count_lines_where("kind", MALFORMED).alias("malformed"),
        count_lines_where("kind", "question").alias("questions"),
        count_lines_where("kind", "answer").alias("answers"),
        count_lines_where("kind", "other").alias("other_posts"),
        count_lines_where("reason", PARENTLESS_ANSWER).alias("parentless_answers"),
        first_bad_line.alias("first_bad_line"),
        first_bad_line.isNull().alias("accepted"),
    )


def bad_line_reasons(line_counts: DataFrame) -> DataFrame:
    """Aggregate bad lines from ``count_lines`` to ``file_name, reason, line_count, first_line``."""
    return (
        line_counts.filter(col("reason").isNotNull())
        .groupBy("file_name", "reason")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_line").alias("first_line"),
        )
    )
