"""Random sampling of threads and points, deterministic for a given input and seed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, row_number, sequence

from answerscape.bounded import broadcast_if_small, collect_bounded, create_broadcast_df
from answerscape.functions.arithmetic import truncated_div
from answerscape.functions.draws import random_below, random_bits, random_fraction
from answerscape.functions.posts import thread_id
from answerscape.operators.ranking import top_n_per_group
from answerscape.session import checkpoint
from answerscape.settings import SEED

_ROWS_PER_BUCKET = 1_000_000


def sample_threads(postings: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Keep each thread, with all its rows, with probability ``fraction``.

    The predicate depends only on the row's thread id, so the filter runs in the scan and only the
    sample is shuffled later.
    """
    return postings.filter(random_fraction(seed, thread_id()) < fraction)


def take_random_per_language(points: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Sample up to ``n`` points per language without replacement.

    Adds ``draw``, the zero-based position in the sample, and ``drawn``, the language's sample size.
    """
    sampled = top_n_per_group(
        points, ["lang_index"], [random_bits(seed, "qid"), "qid"], n, "draw"
    )
    return sampled.withColumns(
        {
            "draw": col("draw").cast("bigint") - 1,
            "drawn": count("*").over(Window.partitionBy("lang_index")),
        }
    )


def stratified_sample(points: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``n`` points per language without replacement, omitting smaller languages."""
    return (
        take_random_per_language(points, n, seed)
        .filter(col("drawn") == n)
        .drop("drawn")
    )


def stratified_oversample(
    points: DataFrame,
    language_count: int,
    seed: int = SEED,
    rows_per_bucket: int = _ROWS_PER_BUCKET,
) -> DataFrame:
    """Redraw, with replacement, each language that is smaller than average up to the average size.

    The number of draws grows with the data, so they are generated by Spark and find their points
    through an equi-join on a position within the language. Where a tiny language has many draws per
    point, each point is copied and the draws are dealt among the copies.
    """
    spark = points.sparkSession
    points = checkpoint(points)
    sizes = dict(
        collect_bounded(points.groupBy("lang_index").count(), "language totals")
    )
    target_size = sum(sizes.values()) // max(language_count, 1)
    minority_langs = sorted(
        (index, size) for index, size in sizes.items() if size < target_size
    )
    strata = create_broadcast_df(
        spark,
        [
            (stratum, index, size, math.ceil(target_size / size / rows_per_bucket))
            for stratum, (index, size) in enumerate(minority_langs)
        ],
        "stratum bigint, lang_index int, size bigint, copies bigint",
    )
    num_buckets = max(math.ceil(target_size / rows_per_bucket), 1)
    numbered = _number_points(
        points.join(strata, "lang_index"), num_buckets, len(minority_langs), seed
    )
    replicated = numbered.withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    draws = (
        spark.range(target_size * len(minority_langs))
        .select(
            truncated_div("id", lit(target_size)).alias("stratum"),
            (col("id") % target_size).alias("draw"),
        )
        .join(strata, "stratum")
        .select(
            "lang_index",
            "draw",
            random_below(col("size"), seed, "lang_index", "draw").alias("position"),
            (col("draw") % col("copies")).alias("copy"),
        )
    )
    return draws.join(replicated, ["lang_index", "position", "copy"]).select(
        *points.columns, "draw"
    )


def _number_points(
    points: DataFrame, num_buckets: int, language_count: int, seed: int
) -> DataFrame:
    """Number each language's points from 0, sorting each hash bucket separately."""
    keys = ["lang_index", "bucket"]
    bucketed = points.withColumn("bucket", random_below(lit(num_buckets), seed, "qid"))
    running_count = F.sum("count").over(
        Window.partitionBy("lang_index").orderBy("bucket")
    )
    offsets = (
        bucketed.groupBy(*keys)
        .count()
        .withColumn("offset", running_count - col("count"))
    )
    position_in_bucket = row_number().over(Window.partitionBy(*keys).orderBy("qid")) - 1
    return bucketed.join(
        broadcast_if_small(offsets, num_buckets * language_count), keys
    ).withColumn("position", col("offset") + position_in_bucket)
