"""Cluster embeddings by cosine similarity using a subspace pigeonhole join.

Each block of ``subspaces`` is range-joined on its grid, and every candidate pair is verified in
double precision on the original vectors. A pair is counted only in the first block that finds it.
The filter has no false negatives, so the result matches an all-pairs comparison. Within the
``cliques`` formed by large groups of near-duplicates, edges are counted without verification.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from answerscape.bounded import create_local_df
from answerscape.llm.arrays import run_starts
from answerscape.llm.cliques import Cliques
from answerscape.llm.components import connected_components, union_pairs
from answerscape.llm.subspaces import Grid, Subspaces
from answerscape.llm.tasks import Columns, map_groups
from answerscape.llm.tiles import assign_tiles, skip_largest_cluster_pairs
from answerscape.session import checkpoint

MIN_COSINE = 0.95
# Target number of vector elements per grid cell. A tile holds up to four times as many.
CELL_VALUES = 1 << 21

_CELL_ASSIGNMENT_SCHEMA = "node long, copies long, clique long, length long, block long, cell long, at_home boolean"
_EDGE_SCHEMA = "node long, other long, n_links long"
_VALUES_PER_BATCH = 1 << 20
_ASSIGNMENT_BATCH_ROWS = 1024


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_rows: int | None = None,
    sample_rows: int = 4096,
) -> DataFrame:
    """Cluster rows by linking ``embedding`` pairs with cosine similarity of at least ``min_cosine``.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite element.
    Vectors of different dimensions never match each other. Every row is counted, even if its id is
    null or duplicated; identical vectors are deduplicated before the search.

    Args:
        cell_rows: Target number of vectors per grid cell. Larger cells are split into tiles. The
            default is derived from ``CELL_VALUES``, so task memory is independent of the dimension.
        sample_rows: Number of vectors sampled to fit the cell boundaries. Neither this nor
            ``cell_rows`` affects the result.

    Returns:
        One row per input row, with ``vec_id``; ``n_links``, the number of directly linked rows;
        ``component_id``, the minimum id in its connected component; and ``kept``, whether
        ``vec_id`` equals ``component_id``.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    vector = when(_is_valid_vector(col("embedding")), col("embedding")).alias("vector")
    rows = vectors.select(col("vec_id").cast("long"), vector)
    nodes = checkpoint(
        rows.dropna(subset="vector")
        .groupBy("vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("least"))
        .withColumn("node", monotonically_increasing_id())
    )
    edges = checkpoint(
        _build_similarity_edges(nodes, min_cosine, cell_rows, sample_rows)
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = checkpoint(
        nodes.join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
        .select(
            "vector",
            "least",
            coalesce("root", "node").alias("root"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    components = checkpoint(
        nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(nodes.join(components, "root"), "vector", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _build_similarity_edges(
    nodes: DataFrame, min_cosine: float, cell_rows: int | None, sample_rows: int
) -> DataFrame:
    """Return each matched node's link count per tile, with an edge to its local root, ``other``."""
    num_nodes, dimensions = nodes.agg(count("*"), mode(size("vector"), True)).first()
    if num_nodes < 2:
        return create_local_df(nodes.sparkSession, [], _EDGE_SCHEMA)
    cell_rows = cell_rows or math.ceil(CELL_VALUES / dimensions)
    subspaces = Subspaces(dimensions, min_cosine)
    sample_pool = nodes.filter(size("vector") == dimensions).orderBy(xxhash64("vector"))
    sample = _to_scaled_matrix(sample_pool.limit(sample_rows).toArrow()["vector"])
    grids = [
        Grid.fit(points, math.ceil(num_nodes / cell_rows))
        for points in subspaces.project(sample)
    ]
    cliques = Cliques.fit(sample, min_cosine)

    assignments = checkpoint(
        nodes.mapInArrow(
            partial(_assign_cells, subspaces, grids, cliques), _CELL_ASSIGNMENT_SCHEMA
        )
    )
    members = assignments.drop("copies").withColumns(
        {
            "group": xxhash64("length", "block", "cell"),
            "is_left": col("at_home"),
            "is_right": lit(True),
        }
    )
    tiles = assign_tiles(
        skip_largest_cluster_pairs(members, "clique", cell_rows), lit(1), 2 * cell_rows
    )
    verified_edges = map_groups(
        tiles.drop("length", "cell").join(nodes.drop("least"), "node"),
        ["tile", "node"],
        partial(_search_tiles, subspaces),
        _EDGE_SCHEMA,
        lambda rows: 8 * _vector_dimensions(rows["vector"]),
    )
    return verified_edges.union(_build_clique_edges(assignments))


def _build_clique_edges(assignments: DataFrame) -> DataFrame:
    """Build the intra-clique edges that tiles skip. The sample size bounds the number of cliques."""
    members = assignments.filter((col("block") == 0) & col("at_home")).dropna(
        subset="clique"
    )
    totals = members.groupBy("clique").agg(F.min("node"), F.sum("copies"))
    joined = members.join(broadcast(totals.toDF("clique", "other", "total")), "clique")
    return joined.select("node", "other", col("total") - col("copies"))


def _vector_dimensions(vectors: pa.Array) -> np.ndarray:
    return pc.list_value_length(vectors).to_numpy().astype(np.int64)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.maximum(matrix.max(axis=1), -matrix.min(axis=1)))
    return np.ldexp(matrix, -exponents[:, None], out=matrix)


def _assign_cells(
    subspaces: Subspaces,
    grids: Sequence[Grid],
    cliques: Cliques,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for nodes in _batch_by_dimension(batches):
        vectors = _to_scaled_matrix(nodes["vector"])
        clique_ids = cliques.of(vectors)
        for block, points in enumerate(subspaces.project(vectors)):
            row_idx, cell_ids, is_primary = grids[block].place(points, subspaces.budget)
            yield pa.record_batch(
                {
                    "node": nodes["node"].take(row_idx),
                    "copies": nodes["copies"].take(row_idx),
                    "clique": pa.array(
                        clique_ids[row_idx], mask=clique_ids[row_idx] < 0
                    ),
                    "length": np.full_like(row_idx, vectors.shape[1]),
                    "block": np.full_like(row_idx, block),
                    "cell": cell_ids,
                    "at_home": is_primary,
                }
            )


def _batch_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = _vector_dimensions(batch["vector"])
        for group in (batch.filter(dimensions == dim) for dim in np.unique(dimensions)):
            for start in range(0, len(group), _ASSIGNMENT_BATCH_ROWS):
                yield group[start : start + _ASSIGNMENT_BATCH_ROWS]


def _search_tiles(subspaces: Subspaces, rows: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each matched node's link count and union-find root, so the task never emits all pairs."""
    for start, stop in pairwise(
        [*run_starts(rows["tile"].to_numpy()).tolist(), len(rows)]
    ):
        tile = rows[start:stop]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = np.arange(len(tile))
        degrees = np.zeros(len(tile), np.int64)
        for left, right in _verified_pairs(subspaces, tile):
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            union_pairs(roots, left, right)
        has_edges = degrees > 0
        yield {
            "node": nodes[has_edges],
            "other": nodes[roots[has_edges]],
            "n_links": degrees[has_edges],
        }


def _candidate_pairs(
    subspaces: Subspaces, points: np.ndarray, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Range-join the points in a tile, skipping pairs within the same clique."""
    is_left, is_right = (np.array(tile[side]) for side in ("is_left", "is_right"))
    cliques = tile["clique"].fill_null(-1).to_numpy()
    for clique in np.unique(cliques[is_left]):
        left = is_left & (cliques == clique)
        right = is_right & ((cliques != clique) | (clique < 0))
        yield from subspaces.range_join(
            points, np.flatnonzero(left), np.flatnonzero(right)
        )


def _verified_pairs(
    subspaces: Subspaces, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = _to_scaled_matrix(tile["vector"])
    nodes = tile["node"].to_numpy()
    block = tile["block"][0].as_py()
    chunks = np.array_split(vectors, math.ceil(len(vectors) / _ASSIGNMENT_BATCH_ROWS))
    points = np.concatenate([subspaces.project(chunk) for chunk in chunks], axis=1)
    norms = np.sqrt(np.concatenate([np.square(chunk).sum(axis=1) for chunk in chunks]))
    is_primary = tile["at_home"].to_numpy(zero_copy_only=False)
    batch_size = _VALUES_PER_BATCH // vectors.shape[1] + 1
    for pairs in map(np.array, _candidate_pairs(subspaces, points[block], tile)):
        # Points with the same primary cell are paired in both orders, so keep only one.
        pairs = pairs[:, ~is_primary[pairs[1]] | (nodes[pairs[0]] < nodes[pairs[1]])]
        for prior_points in points[:block]:
            pairs = pairs[:, ~subspaces.within_budget(prior_points, *pairs)]
        for start in range(0, pairs.shape[1], batch_size):
            left, right = pairs[:, start : start + batch_size]
            dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_similar = (
                dot_products / (norms[left] * norms[right]) >= subspaces.min_cosine
            )
            yield left[is_similar], right[is_similar]
