"""Partition the pairwise comparisons within arbitrarily large groups into bounded-size tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from answerscape.session import checkpoint


def skip_largest_cluster_pairs(
    members: DataFrame, label: str, min_size: int = 1
) -> DataFrame:
    """Regroup materialised ``members`` to skip pairs that share a group's most frequent ``label``.

    Each group is split in two: left rows outside the largest cluster with all right rows, and left
    rows inside it with the right rows outside. This makes the cost of one very large cluster linear
    in its size. It also duplicates the other right rows, so it only applies to clusters with at
    least ``min_size`` members.
    """
    clusters = members.dropna(subset=label).groupBy("group", label).count()
    clusters = clusters.filter(col("count") >= min_size)
    largest = clusters.groupBy("group").agg(
        F.max(struct("count", label))[label].alias("largest")
    )
    in_largest = coalesce(col(label) == col("largest"), lit(False))
    return (
        members.join(checkpoint(largest), "group", "left")
        .withColumn("lefts_inside", explode(lit([False, True])))
        .withColumns(
            {
                "group": xxhash64("group", "lefts_inside"),
                "is_left": col("is_left") & (in_largest == col("lefts_inside")),
                "is_right": col("is_right") & ~(in_largest & col("lefts_inside")),
            }
        )
        .drop("largest", "lefts_inside")
    )


def assign_tiles(members: DataFrame, weight: Column, bucket_weight: int) -> DataFrame:
    """Assign members to ``tile`` ids so that each left-right pair in a group occurs exactly once.

    ``members`` has the columns ``group, node, is_left, is_right``. Each side of a group is hashed
    into buckets with a total weight of about ``bucket_weight``, and a tile pairs one left bucket
    with one right bucket. Most groups fit in a single tile; groups missing either side are dropped.
    Other columns are passed through.
    """

    def count_buckets(side: str) -> Column:
        return ceil(F.sum(when(col(side), weight)) / bucket_weight)

    grid_sizes = members.groupBy("group").agg(
        count_buckets("is_left").alias("lefts"),
        count_buckets("is_right").alias("rights"),
    )
    left_bucket, right_bucket = (
        pmod(xxhash64("node"), count) for count in ("lefts", "rights")
    )

    def list_cells(side: str, other_count_col: str, to_cell_id) -> Column:
        other_buckets = sequence(lit(0).cast("long"), col(other_count_col) - 1)
        return when(col(side), transform(other_buckets, to_cell_id)).otherwise(array())

    def cell_id(left: Column, right: Column) -> Column:
        return left * col("rights") + right

    left_cells = list_cells(
        "is_left", "rights", lambda right: cell_id(left_bucket, right)
    )
    right_cells = list_cells(
        "is_right", "lefts", lambda left: cell_id(left, right_bucket)
    )
    right_index = col("cell") % col("rights")
    return (
        members.join(checkpoint(grid_sizes.dropna()), "group")
        .withColumn("cell", explode(array_union(left_cells, right_cells)))
        .withColumns(
            {
                "tile": xxhash64("group", "cell"),
                "is_left": col("is_left")
                & (col("cell") == cell_id(left_bucket, right_index)),
                "is_right": col("is_right") & (right_index == right_bucket),
            }
        )
        .drop("group", "lefts", "rights", "cell")
    )
