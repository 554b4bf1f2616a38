"""A binary tree of score tiers per language, built by recursive optimal splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_and,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    struct,
    when,
)

from answerscape.functions.arithmetic import as_decimal, ratio, truncated_div
from answerscape.session import get_shuffle_partitions


def build_score_tiers(cells: DataFrame, depth: int = 4) -> DataFrame:
    """Split each language's scores ``depth`` levels deep, minimising squared error at each split.

    Node 1 is the root, and node n splits into 2n (lower scores) and 2n + 1. Running totals evaluate
    all candidate splits of a level at once, so no iterative fitting or random initialisation is
    needed. All levels share one shuffle of the cells.

    Returns:
        ``lang_index, node, size, min_score, max_score, mean_score, is_leaf`` for every node.
    """
    partitioned_cells = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "lang_index"
    )
    assigned_cells = partitioned_cells.withColumn("node", lit(1))
    for _ in range(depth):
        assigned_cells = _split_level(assigned_cells)
    ancestors = array(
        *(shiftright("leaf", levels_up) for levels_up in range(depth + 1))
    )
    return (
        assigned_cells.withColumnRenamed("node", "leaf")
        .withColumn("node", explode(array_remove(ancestors, 0)))
        .groupBy("lang_index", "node")
        .agg(
            F.sum("weight").alias("size"),
            F.min("y").alias("min_score"),
            F.max("y").alias("max_score"),
            ratio(F.sum(as_decimal("y") * col("weight")), F.sum("weight")).alias(
                "mean_score"
            ),
            bool_and(col("node") == col("leaf")).alias("is_leaf"),
        )
    )


def _split_level(assigned_cells: DataFrame) -> DataFrame:
    """Assign each cell to a child of its node, unless the node has only one distinct score."""
    running_window = Window.partitionBy("lang_index", "node").orderBy("y")
    node_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.sum("weight")
    total = F.sum(as_decimal("y") * col("weight"))
    split_stats = assigned_cells.select(
        "*",
        size.over(running_window).alias("low_size"),
        total.over(running_window).alias("low_total"),
        (size.over(node_window) - size.over(running_window)).alias("high_size"),
        (total.over(node_window) - total.over(running_window)).alias("high_total"),
    )
    split_sort_key = struct(
        *_explained_sum_of_squares(), (-col("y")).alias("negated_cut")
    )
    threshold = -F.max(when(col("high_size") > 0, split_sort_key)).over(node_window)[
        "negated_cut"
    ]
    child_node = col("node") * 2 + (col("y") > threshold).cast("int")
    return split_stats.select(
        "lang_index", "y", "weight", coalesce(child_node, "node").alias("node")
    )


def _explained_sum_of_squares() -> tuple[Column, Column]:
    """Sum ``total^2 / size`` over both sides of a split, returning integer and fractional parts.

    Maximising this sum minimises the squared error. Long division avoids two problems: with
    doubles, tied splits could differ in the last digit, and the squares overflow 38-digit decimals.
    """
    low_size = col("low_size")
    high_size = col("high_size")
    low_quotient, low_remainder = _divmod_square(col("low_total"), low_size)
    high_quotient, high_remainder = _divmod_square(col("high_total"), high_size)
    numerator = low_remainder * high_size + high_remainder * low_size
    denominator = as_decimal(low_size) * high_size
    integer_part = low_quotient + high_quotient + truncated_div(numerator, denominator)
    billionths = truncated_div(numerator % denominator * 10**9, denominator)
    return integer_part.alias("whole"), billionths.alias("billionths")


def _divmod_square(total: Column, size: Column) -> tuple[Column, Column]:
    """Return the quotient and remainder of ``total^2 / size`` without computing the square."""
    remainder = as_decimal(total % size)
    quotient = (total + remainder) * truncated_div(total, size) + truncated_div(
        remainder * remainder, size
    )
    return quotient, as_decimal(remainder * remainder % size)
