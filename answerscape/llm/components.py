"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from answerscape.session import checkpoint


def union_pairs(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each pair's sets in place, so that ``roots`` maps each element to its set's minimum."""
    while True:
        src, dst = roots[src], roots[dst]
        disjoint = src != dst
        if not disjoint.any():
            return
        src, dst = src[disjoint], dst[disjoint]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(df: DataFrame) -> DataFrame:
    """Compute connected components from ``node, other`` edges.

    Returns ``node, root`` for every node except the roots, which are each component's minimum node.

    In each iteration a node takes its minimum neighbour as parent. Its edge to the parent is
    redirected to the grandparent, and its other edges to the parents of both endpoints (Liu and
    Tarjan, 2019), so even a long chain converges in few iterations. All steps are aggregations or
    joins of checkpointed DataFrames, which Spark splits when a high-degree node causes skew.
    """
    edges_df = checkpoint(_orient_edges(df, col("node"), col("other")).distinct())
    while True:
        parents_df = checkpoint(
            edges_df.groupBy("node").agg(F.min("other").alias("root"))
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("other", "above"), "other", "left"
        )
        is_parent_edge = col("other") == col("root")
        redirected_df = _orient_edges(
            joined_df,
            when(is_parent_edge, col("node")).otherwise(col("root")),
            coalesce("above", "other"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        observation = Observation()
        deduplicated_df = redirected_df.groupBy("node", "other").agg(
            F.max("moved").alias("moved")
        )
        edges_df = checkpoint(
            deduplicated_df.observe(observation, count_if("moved").alias("moves"))
        )
        if not observation.get["moves"]:
            return parents_df
        edges_df = edges_df.drop("moved")


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("other")
    return df.filter(src != dst).select(*endpoints, *extra_cols)
