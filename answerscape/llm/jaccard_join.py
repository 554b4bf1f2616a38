"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Text is ASCII-lowercased and split on ASCII whitespace. Identical texts are deduplicated before the
search. ``shingles`` groups candidate matches into blocks, and each block is searched in tiles of
bounded size by a dual traversal of signature trees. Shingles are compared as 64-bit hashes.

Texts that are null or have no words never match, even each other. Ids may be null or duplicated:
each row is matched on its own text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from answerscape.llm.arrays import run_starts
from answerscape.llm.components import connected_components, union_pairs
from answerscape.llm.expressions import text_bytes, text_digest
from answerscape.llm.shingles import (
    SimilarityConfig,
    assign_blocks,
    compute_shingle_stats,
)
from answerscape.llm.signature_tree import find_similar_sets
from answerscape.llm.tasks import Columns, byte_lengths, map_groups
from answerscape.llm.texts import Texts
from answerscape.llm.tiles import assign_tiles, skip_largest_cluster_pairs
from answerscape.session import checkpoint

# Approximate number of shingles per side of a tile, including a fixed overhead of 1,000 per text.
# This bounds both the tile's memory use and its number of texts.
TILE_SHINGLES = 400_000
_SHINGLES_PER_TEXT = 1000

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum id).

    ``component_id`` is null only if every id in the cluster is null.
    """
    rows = _SimilaritySearch(docs, similarity, tile_shingles).classified_rows()
    min_ids = (
        rows.filter(col("size") > 0).groupBy("root").agg(F.min("doc_id").alias("least"))
    )
    return rows.join(checkpoint(min_ids), "root", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("least", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate cluster, unchanged.

    Ties are broken by the lowest text digest, then by the lowest row hash. Rows with no words are
    kept, deduplicated by id and text.
    """
    rows = _SimilaritySearch(docs, similarity, TILE_SHINGLES).classified_rows()
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
    canonical_keys = (
        rows.groupBy("root", when(col("size") == 0, col("doc_id")))
        .agg(F.min(sort_key).alias("winner"))
        .select("winner")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        text_digest().alias("node"),
    )
    deduplicated = keyed_docs.groupBy(sort_key.alias("winner")).agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return deduplicated.join(canonical_keys, "winner", "left_semi").select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id, other_id, jaccard``.

    Each text is identified by the minimum id of its exact duplicates. A group of n near-duplicates
    yields up to n^2 / 2 pairs, so use ``cluster_near_duplicates`` unless the pairs are needed.
    """
    return _SimilaritySearch(docs, similarity, tile_shingles).pairs()


def link_counts(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_id`` and ``n_links`` (the number of other similar rows).

    ``text_id`` identifies the row's text in ``find_similar_pairs``. Exact duplicates are counted
    without generating pairs, but matches between distinct texts cost as much as in that function.
    """
    return _SimilaritySearch(docs, similarity, tile_shingles).link_counts()


class _SimilaritySearch:
    """Similarity search over a corpus's checkpointed blocks and their members' texts."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
    ) -> None:
        self._similarity = similarity
        self._limit = tile_shingles
        self._rows = compute_shingle_stats(docs, similarity)
        self._members = self._useful(
            checkpoint(assign_blocks(docs, self._rows, similarity))
        )
        texts = docs.select(text_digest().alias("node"), text_bytes()).dropDuplicates(
            ["node"]
        )
        self._texts = checkpoint(texts.join(self._members, "node", "left_semi"))

    def classified_rows(self) -> DataFrame:
        """Return each row's shingle statistics and the ``root`` of its connected component."""
        roots = connected_components(self._spanning_links(self._parts_with_leader()))
        oversized = self._members.filter(col("parts") > 1)
        if not oversized.isEmpty():
            # Cross-partition pairs remain. A huge group of near-duplicates is already one cluster.
            clustered = checkpoint(_with_root(_with_join_sides(oversized), roots))
            candidates = skip_largest_cluster_pairs(clustered, "root")
            edges = self._spanning_links(
                assign_tiles(candidates, _member_weight(), self._limit)
            )
            roots = connected_components(edges.union(roots))
        return _with_root(self._rows, roots)

    def pairs(self) -> DataFrame:
        """Return the similar pairs, identifying each text by its minimum id."""
        texts = self._rows.groupBy("node", "size").agg(F.min("doc_id").alias("doc_id"))
        sorted_ids = array_sort(array("doc_id", "other_id"))
        union_size = col("size") + col("other_size") - col("overlap")
        return (
            self._all_links()
            .join(texts, "node")
            .join(texts.toDF("other", "other_size", "other_id"), "other")
            .select(sorted_ids[0], sorted_ids[1], col("overlap") / union_size)
            .toDF("doc_id", "other_id", "jaccard")
        )

    def link_counts(self) -> DataFrame:
        """Compute each row's degree, weighting each edge by the row count of the matching text."""
        texts = checkpoint(
            self._rows.groupBy("node").agg(
                F.min("doc_id").alias("text_id"), count("*").alias("copies")
            )
        )
        reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
        directed_edges = self._all_links().select(
            inline(array(struct("node", "other"), reverse_edge))
        )
        weighted_edges = directed_edges.join(
            texts.withColumnRenamed("node", "other"), "other"
        )
        degrees = weighted_edges.groupBy("node").agg(F.sum("copies").alias("partners"))
        n_links = coalesce("partners", lit(0)) + col("copies") - 1
        return self._rows.join(
            checkpoint(texts.join(degrees, "node", "left")), "node"
        ).select(
            "doc_id",
            "text_id",
            when(col("size") > 0, n_links).otherwise(0).alias("n_links"),
        )

    def _all_links(self) -> DataFrame:
        """Search every tile of every block and return the deduplicated edges."""
        tiles = assign_tiles(
            _with_join_sides(self._members), _member_weight(), self._limit
        )
        edges = self._search(
            tiles, _all_edges, "node binary, other binary, overlap long"
        )
        endpoints = least("node", "other").alias("node"), greatest(
            "node", "other"
        ).alias("other")
        return edges.select(*endpoints, "overlap").distinct()

    def _useful(self, members: DataFrame) -> DataFrame:
        """Length-filter members against their block's probes and add ``parts`` and ``leader``."""
        probe_size = when(col("probes"), col("size"))
        block_stats = members.groupBy("block").agg(
            count("*").alias("members"),
            F.min(probe_size).alias("smallest"),
            F.max(probe_size).alias("largest"),
            ceil(F.sum(_member_weight()) / self._limit).alias("parts"),
            F.min(when(col("probes"), col("node"))).alias("leader"),
        )
        size = col("size")
        threshold_pct = self._similarity.percent
        length_filter = (100 * size >= threshold_pct * col("smallest")) & (
            threshold_pct * size <= 100 * col("largest")
        )
        candidate_blocks = checkpoint(block_stats.filter(col("members") > 1).dropna())
        candidates = members.join(candidate_blocks, "block").filter(length_filter)
        return checkpoint(candidates.select(*members.columns, "parts", "leader"))

    def _parts_with_leader(self) -> DataFrame:
        """Hash-partition each block into tiles, replicating its leader to link matches across them."""
        hash_partition = array(pmod(xxhash64("node"), "parts"))
        all_partitions = sequence(lit(0).cast("long"), col("parts") - 1)
        partition_id = explode(
            when(col("node") == col("leader"), all_partitions).otherwise(hash_partition)
        )
        partitioned = _with_join_sides(self._members).withColumn("part", partition_id)
        return partitioned.withColumn("tile", xxhash64("group", "part"))

    def _spanning_links(self, tiles: DataFrame) -> DataFrame:
        return self._search(tiles, _spanning_edges, "node binary, other binary")

    def _search(self, tiles: DataFrame, report: Callable, schema: str) -> DataFrame:
        similarity = self._similarity

        def search_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            return report(batch["node"], _search_tiles(batch, similarity))

        tile_texts = tiles.select("tile", "node", "is_left", "is_right").join(
            self._texts, "node"
        )
        return map_groups(
            tile_texts,
            ["tile", "node"],
            search_batch,
            schema,
            lambda batch: byte_lengths(batch["text"]),
        )


def _member_weight() -> Column:
    return col("size") + _SHINGLES_PER_TEXT


def _with_join_sides(members: DataFrame) -> DataFrame:
    sides = {"group": col("block"), "is_left": col("probes"), "is_right": lit(True)}
    return members.withColumns(sides)


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _search_tiles(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Pairs]:
    """Yield the row indices and shingle overlaps of the similar pairs in each tile."""
    shingle_sets = similarity.shingles(Texts.of(batch["text"]))
    side_masks = [
        batch[side].to_numpy(zero_copy_only=False) for side in ("is_left", "is_right")
    ]
    for start, stop in pairwise(
        [*run_starts(batch["tile"].to_numpy()).tolist(), len(batch)]
    ):
        left, right = (np.flatnonzero(mask[start:stop]) for mask in side_masks)
        if len(left) and len(right) and stop - start > 1:
            tile_sets = [shingle_sets.of_text(row) for row in range(start, stop)]
            src, dst, overlap = find_similar_sets(
                tile_sets, left, right, similarity.percent
            )
            yield start + src, start + dst, overlap


def _spanning_edges(nodes: pa.Array, tiles: Iterator[Pairs]) -> Iterator[Columns]:
    """Reduce the pairs to at most one edge per row while preserving connectivity."""
    roots = np.arange(len(nodes))
    for src, dst, _ in tiles:
        union_pairs(roots, src, dst)
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield {"node": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}


def _all_edges(nodes: pa.Array, tiles: Iterator[Pairs]) -> Iterator[Columns]:
    for src, dst, overlap in tiles:
        yield {"node": nodes.take(src), "other": nodes.take(dst), "overlap": overlap}
