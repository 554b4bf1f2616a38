"""Raw post dumps: folders of headerless UTF-8 text files with one post per line.

A dump is either a flat folder of files or is partitioned into ``file_name=<name>`` subfolders of
part files, which lets multiple tasks write one logical file in parallel. Compressed files use
Spark's standard codec handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.streaming import DataStreamReader

from answerscape.sources.folders import Folder


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dump as ``file_name, line_text`` rows. Large files are split across tasks."""
    return _load_lines(spark, spark.read, folder)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the same rows as ``read_lines``, processing each new file once."""
    return _load_lines(
        spark, spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write ``file_name, line_text`` rows as a dump in a new folder, without a shuffle."""
    lines.select("file_name", "line_text").write.partitionBy("file_name").text(folder)


def _load_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    if Folder(spark, path).has("file_name=*"):
        lines = reader.schema("value string, file_name string").text(path)
        file_name = "file_name"
    else:
        lines = reader.text(path)
        file_name = _decode_file_name("_metadata.file_name")
    return lines.select(file_name, col("value").alias("line_text"))


def _decode_file_name(column: str) -> Column:
    # Spark reports URI-encoded file names, where "+" is literal. Escape it so that url_decode
    # does not turn it into a space.
    return url_decode(replace(column, lit("+"), lit("%2B"))).alias("file_name")
