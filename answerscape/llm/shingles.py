"""Shingling and prefix-filter blocking, which puts every similar pair of texts in a shared block.

Shingles are globally ordered, and a text's *prefix* is slightly longer than the number of its
shingles that a similar text may lack. Of two similar texts, take the one whose prefix ends first.
If the other may lack ``d`` of its shingles, then at least one of any ``d + 1`` shingles in that
prefix is also in the other's prefix. Each text therefore *probes* with only the ``d + 1`` rarest
shingles in its prefix. Most texts have that many shingles that occur nowhere else, and are pruned
without any comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, log2, xxhash64

from answerscape.llm.arrays import (
    HashSet,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
)
from answerscape.llm.expressions import text_bytes, text_digest
from answerscape.llm.tasks import Columns, map_texts, share
from answerscape.llm.texts import Terms, Texts
from answerscape.session import checkpoint

# Maximum number of frequent shingles to broadcast, at 24 bytes each. They sort last in the global
# order and bypass the shuffle by shingle, where they would cause skew.
MAX_COMMON_SHINGLES = 1 << 18
_COMMON_MIN_TEXTS_PER_SLICE = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def shingles(self, texts: Texts) -> Terms:
        """Return each text's sorted shingle set. A text shorter than ``words`` is one shingle."""
        words = Terms.words(texts)
        ngrams = words.ngrams(self.words)
        short_idx = np.flatnonzero((words.counts > 0) & (ngrams.counts == 0))
        short_hashes = np.zeros(len(short_idx), np.uint64)
        for i in range(self.words - 1):
            has_word = words.counts[short_idx] > i
            short_hashes[has_word] = combine_hashes(
                short_hashes[has_word],
                words.hashes[words.offsets[short_idx[has_word]] + i],
            )
        counts = np.maximum(ngrams.counts, words.counts > 0)
        hashes = np.insert(ngrams.hashes, ngrams.offsets[short_idx], short_hashes)
        return Terms(hashes, lengths_to_offsets(counts)).distinct()

    def probes(self, sizes: np.ndarray) -> np.ndarray:
        """Return probe counts: one more than the number of shingles a similar set may lack."""
        return sizes * (100 - self.percent) // 100 + 1

    def prefixes(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix lengths: the probe count plus about 25%, so boilerplate can be skipped."""
        return np.minimum(self.probes(sizes) * 5 // 4 + 2, sizes)


def compute_shingle_stats(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Checkpoint ``doc_id, node, size, probes, prefix`` per row; ``node`` is the text's digest."""

    def compute_batch_stats(rows: pa.RecordBatch, texts: Texts) -> Columns:
        sets = similarity.shingles(texts)
        sorted_hashes = np.sort(sets.hashes)
        lag = _COMMON_MIN_TEXTS_PER_SLICE - 1
        positions, rank = HashSet(
            sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
        ).find(sets.hashes)
        positions = np.sort(positions[np.unique(rank, return_index=True)[1]])
        common = sets.hashes[positions].view(np.int64)
        return {
            "doc_id": rows["doc_id"],
            "node": rows["node"],
            "size": sets.counts,
            "probes": similarity.probes(sets.counts),
            "prefix": similarity.prefixes(sets.counts),
            "common": pa.ListArray.from_arrays(
                np.searchsorted(positions, sets.offsets), common
            ),
        }

    rows = docs.select(
        col("doc_id").cast("long"), text_digest().alias("node"), text_bytes()
    )
    schema = "doc_id long, node binary, size long, probes long, prefix long, common array<long>"
    return checkpoint(map_texts(rows, compute_batch_stats, schema))


def assign_blocks(
    docs: DataFrame, shingle_stats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign texts to candidate blocks, returning ``block, node, size, probes``.

    Similar texts share a block in which ``probes`` is true for at least one of them. A shingle's
    blocking key combines the smallest key of the texts containing it with its frequency bucket, so
    the many shingles shared by near-duplicates produce one block rather than one each.
    """
    prefixes = partial(
        _compute_prefixes, similarity, _broadcast_common_shingles(shingle_stats)
    )
    keyed_texts = docs.select(xxhash64(text_digest()).alias("key"), text_bytes())
    shingle_window = Window.partitionBy("shingle")
    rare = (
        map_texts(
            keyed_texts, partial(_rare_shingles, prefixes), "shingle long, key long"
        )
        .select(
            "key",
            F.min("key").over(shingle_window).alias("home"),
            F.max("key").over(shingle_window).alias("last"),
            (log2(count("*").over(shingle_window)) / 3).cast("int").alias("commonness"),
        )
        .filter(col("home") != col("last"))
        .drop("last")
    )
    common = map_texts(
        keyed_texts, partial(_common_shingles, prefixes), "key long, home long"
    )
    shared_shingles = rare.unionByName(common.withColumn("commonness", lit(64)))

    texts = shingle_stats.groupBy("node", "size", "probes", "prefix").agg(
        count("*").alias("copies")
    )
    n_shingles = col("count") / col("copies")
    frequency_window = Window.partitionBy("key", "node").orderBy(
        desc("commonness"), "home"
    )
    n_rarer_shingles = col("prefix") - F.sum(n_shingles).over(frequency_window)
    return (
        shared_shingles.groupBy("key", "home", "commonness")
        .count()
        .join(texts.withColumn("key", xxhash64("node")), "key")
        .withColumn("probes", n_rarer_shingles < col("probes"))
        .withColumn("may_link", F.max("probes").over(Window.partitionBy("key", "node")))
        .filter("may_link")
        .select(xxhash64("home", "commonness").alias("block"), "node", "size", "probes")
    )


@dataclass(frozen=True)
class _CommonShingles:
    known: HashSet
    sightings: np.ndarray
    homes: np.ndarray


def _broadcast_common_shingles(
    shingle_stats: DataFrame,
) -> Callable[[], _CommonShingles]:
    most_frequent = (
        shingle_stats.select(explode("common").alias("shingle"), "node")
        .groupBy("shingle")
        .agg(count("*").alias("sightings"), F.min(xxhash64("node")).alias("home"))
        .orderBy(desc("sightings"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    shingles, counts, home_keys = (
        column.to_numpy() for column in most_frequent.toArrow().columns
    )
    order = np.argsort(shingles.view(np.uint64))
    common = _CommonShingles(
        HashSet(shingles.view(np.uint64)), counts[order], home_keys[order]
    )
    return share(shingle_stats.sparkSession, common)


def _compute_prefixes(
    similarity: SimilarityConfig, load: Callable[[], _CommonShingles], texts: Texts
) -> tuple[Terms, np.ndarray, np.ndarray]:
    """Return each text's prefix, with the positions and ``home`` keys of its common shingles."""
    sets, common = similarity.shingles(texts), load()
    positions, rank = common.known.find(sets.hashes)
    sort_key = sets.owners << 40
    sort_key[positions] += common.sightings[rank]
    lengths = similarity.prefixes(sets.counts)
    prefix_idx = np.argsort(sort_key, kind="stable")[
        concat_ranges(sets.offsets[:-1], lengths)
    ]
    prefixes = Terms(sets.hashes[prefix_idx], lengths_to_offsets(lengths))
    positions, rank = common.known.find(prefixes.hashes)
    return prefixes, positions, common.homes[rank]


def _rare_shingles(prefixes: Callable, rows: pa.RecordBatch, texts: Texts) -> Columns:
    shingles, common_idx, _ = prefixes(texts)
    keys = rows["key"].to_numpy()[shingles.owners]
    return {
        "shingle": np.delete(shingles.hashes, common_idx).view(np.int64),
        "key": np.delete(keys, common_idx),
    }


def _common_shingles(prefixes: Callable, rows: pa.RecordBatch, texts: Texts) -> Columns:
    shingles, common_idx, home_keys = prefixes(texts)
    return {
        "key": rows["key"].to_numpy()[shingles.owners[common_idx]],
        "home": home_keys,
    }
