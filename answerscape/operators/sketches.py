"""Approximate statistics for very large inputs. Tasks shuffle small summaries instead of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from answerscape.functions.posts import post_kind
from answerscape.model import Model
from answerscape.operators.assignment import label
from answerscape.operators.model_tables import build_centre_table
from answerscape.operators.points import build_question_points
from answerscape.operators.sampling import sample_threads
from answerscape.operators.threads import select_answers
from answerscape.session import checkpoint
from answerscape.settings import SEED

# 2^15 HyperLogLog buckets give a standard error of about 0.6%.
_HLL_LOG_BUCKETS = 15
# The rank error of a quantile is at most 1/2000 of the cluster size.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_counts(postings: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct ids, parents and tags, per post kind and overall.

    The ``all`` row merges the per-kind sketches, so each post is sketched only once.
    """
    # Hash tags first: the sketch would skip the empty string, which is a valid tag.
    tag_hash = when(col("tag").isNotNull(), xxhash64("tag"))
    sketch_inputs = {
        "distinct_ids": "id",
        "distinct_parents": "parent_id",
        "distinct_tags": tag_hash,
    }
    sketches_by_kind = postings.groupBy(post_kind().alias("kind")).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(column, _HLL_LOG_BUCKETS).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )
    default_total = postings.sparkSession.sql("SELECT 'all' AS kind, 0L AS row_count")
    return (
        sketches_by_kind.withColumn("kind", explode(array("kind", lit("all"))))
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("kind")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def estimate_hot_threads(
    postings: DataFrame, min_share: float = 0.001, max_error: float = 0.0004
) -> DataFrame:
    """Return ``qid, estimated_answers`` for questions with at least ``min_share`` of all answers.

    As in lossy counting (Manku and Motwani, 2002), each batch emits only the questions whose share
    of it exceeds ``max_error``. Counts are therefore never overestimated, and are underestimated by
    at most ``max_error`` of all answers. Every question at or above ``min_share`` is returned, and
    none below ``min_share - max_error``.
    """
    if not 0 < max_error < min_share:
        raise ValueError("error must be positive and below share")

    def count_frequent_qids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            qids, counts = np.unique(batch["qid"].to_numpy(), return_counts=True)
            is_frequent = counts > max_error * batch.num_rows
            # An extra row with a null qid holds the batch's row count.
            yield pa.record_batch(
                {
                    "qid": pa.array([*qids[is_frequent], None], pa.int64()),
                    "answers": np.append(counts[is_frequent], batch.num_rows),
                }
            )

    estimates = checkpoint(
        select_answers(postings)
        .select("qid")
        .mapInArrow(count_frequent_qids, "qid bigint, answers bigint")
        .groupBy("qid")
        .agg(F.sum("answers").alias("estimated_answers"))
    )
    total_answers = (
        estimates.filter(col("qid").isNull()).select("estimated_answers").scalar()
    )
    # Use decimals so that rounding cannot drop a question exactly at the threshold.
    threshold = total_answers * (Decimal(str(min_share)) - Decimal(str(max_error)))
    return estimates.filter(
        col("qid").isNotNull() & (col("estimated_answers") >= threshold)
    )


def estimate_cluster_quantiles(labelled_points: DataFrame) -> DataFrame:
    """Return the exact ``size`` and approximate ``p50, p90, p99`` scores for each ``slot``."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "y", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return labelled_points.groupBy("slot").agg(
        count("*").alias("size"),
        *(
            quantiles[position].alias(f"p{percentile}")
            for position, percentile in enumerate(percentiles)
        ),
    )


def sampled_cluster_sizes(
    postings: DataFrame,
    languages: Sequence[str],
    model: Model,
    downsample_factor: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Return ``slot, sampled, estimated_size`` for every slot, from a sample of whole threads."""
    points = build_question_points(
        sample_threads(postings, 1 / downsample_factor, seed), languages
    )
    counts = label(points, [model], len(languages)).groupBy("slot").count()
    sample_count = coalesce("count", lit(0))
    return (
        build_centre_table(postings.sparkSession, [model])
        .join(counts, "slot", "left")
        .select(
            "slot",
            sample_count.alias("sampled"),
            (sample_count * downsample_factor).alias("estimated_size"),
        )
    )
