"""Export typed posts as raw post files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    split_part,
    struct,
    to_json,
    when,
)

from answerscape.functions.posts import is_parentless_answer
from answerscape.session import default_settings
from answerscape.sources.dump import read_lines
from answerscape.sources.folders import Folder, ScratchFolder
from answerscape.sources.outputs import publish_folder, write_table, write_text

_LINE_FIELDS = ("posting_type", "id", "accepted_answer", "parent_id", "score", "tag")

# Each task writes two output partitions. Staying below the writer limit avoids a sort.
_CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def export_dump(postings: DataFrame, output: str) -> DataFrame:
    """Write the posts to ``dump`` as text files that pass strict validation.

    Invalid rows go to the ``quarantine`` table with a ``reason``: ``no_parent`` for an answer
    without a parent, and ``bad_tag`` for a tag containing a comma or a line break. The posts are
    read once, with no shuffle.

    Returns:
        ``id, line_text, reason`` for every row, read back from both outputs.
    """
    spark = postings.sparkSession
    has_bad_tag = col("tag").rlike(r"[,\r\n]")
    reason = when(is_parentless_answer(), "no_parent").when(has_bad_tag, "bad_tag")

    with ScratchFolder(spark, output, "_routing") as staging_dir:
        valid_dir, invalid_posts = _write_lines_and_quarantine(
            postings.withColumn("reason", reason), staging_dir
        )
        quarantine = write_table(invalid_posts, output, "quarantine").select(
            "id", "reason"
        )
        lines = read_lines(spark, publish_folder(spark, valid_dir, output, "dump"))

    post_id = split_part("line_text", lit(","), lit(2)).cast("bigint").alias("id")
    return lines.select(post_id, "line_text").unionByName(
        quarantine, allowMissingColumns=True
    )


def _write_lines_and_quarantine(
    posts: DataFrame, staging_dir: Folder
) -> tuple[Folder, DataFrame]:
    """Stage valid posts (null ``reason``) as dump lines and invalid posts as JSON, in one pass.

    A write supports only one format, so both are written as text. The JSON preserves the tag's
    exact bytes.
    """
    spark = posts.sparkSession
    is_valid = col("reason").isNull()
    posts = posts.withColumn("tag", col("tag").cast("binary"))
    fields = (coalesce(col(name).cast("string"), lit("")) for name in _LINE_FIELDS)
    text = when(is_valid, concat_ws(",", *fields)).otherwise(to_json(struct("*")))
    lines = posts.select(text.alias("text"), is_valid.alias("sound"))
    with default_settings(spark, _CONCURRENT_WRITER_CONFIG):
        lines_dir = Folder(
            spark, write_text(lines, staging_dir.path, "lines", partition_by=["sound"])
        )

    valid_dir = lines_dir / "sound=true"
    invalid_dir = lines_dir / "sound=false"
    for partition_dir in (valid_dir, invalid_dir):
        # This also creates the directory if the partition is empty.
        partition_dir.touch("_SUCCESS")
    invalid_posts = spark.read.schema(posts.schema).json(
        invalid_dir.path, mode="FAILFAST"
    )
    return valid_dir, invalid_posts.withColumn("tag", col("tag").cast("string"))
