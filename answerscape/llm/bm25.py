"""A BM25 inverted index, searched by block-max WAND (Ding and Suel, 2011).

Search is vectorised across queries, so each step is one operation on arrays of cursors.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from answerscape.llm.arrays import (
    HashSet,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
)
from answerscape.llm.texts import Terms

_K1, _B = 1.2, 0.75
# Weights are stored as fixed-point fractions of an entry's score, so that all sums are exact.
_FIXED_POINT_SCALE = 1 << 20


class CollectionStats(NamedTuple):
    """Global statistics for a collection of entries, of which an index may hold only one shard.

    ``holders`` is the document frequency of each of the index's terms, ordered by term hash.
    """

    entries: int
    mean_length: float
    holders: np.ndarray


class Bm25Index:
    """Posting lists over entries, each a non-empty sequence of terms.

    An entry's score for a query is the BM25 weight of their shared terms, normalised by the total
    weight of the entry's terms. This lets one threshold work for both long and short entries.

    Attributes:
        postings: ``term * entries + entry`` in ascending order, followed by an end sentinel.
        weights: The weight of each posting.
    """

    def __init__(
        self, entries: Terms, block_size: int = 16, whole: CollectionStats | None = None
    ) -> None:
        self.terms = HashSet(entries.hashes)
        self.entries = len(entries.counts)
        _, term = self.terms.find(entries.hashes)
        postings, term_freq = np.unique(
            term * self.entries + entries.owners, return_counts=True
        )
        term, entry = np.divmod(postings, self.entries)

        doc_freq = np.bincount(term)
        whole = whole or CollectionStats(self.entries, entries.counts.mean(), doc_freq)
        idf = np.log1p((whole.entries - whole.holders + 0.5) / (whole.holders + 0.5))
        length_norm = _K1 * (1 - _B + _B * entries.counts / whole.mean_length)
        bm25 = idf[term] * term_freq * (_K1 + 1) / (term_freq + length_norm[entry])
        self.weights = np.ceil(
            bm25 / np.bincount(entry, bm25)[entry] * _FIXED_POINT_SCALE
        ).astype(np.int64)
        self.postings = np.append(postings, np.iinfo(np.int64).max)

        list_starts = lengths_to_offsets(doc_freq)[:-1]
        self._term_max = np.maximum.reduceat(self.weights, list_starts)
        block_starts = np.flatnonzero(concat_ranges(0, doc_freq) % block_size == 0)
        self._block_max = np.append(np.maximum.reduceat(self.weights, block_starts), 0)
        self._block_last = self.postings[np.append(block_starts[1:] - 1, [-2, -1])]

    def search(
        self, query: np.ndarray, term: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``query, entry, score`` for every match that scores at least ``min_score``.

        The input (query, term) pairs must be distinct.
        """
        threshold = max(math.ceil(min_score * _FIXED_POINT_SCALE), 1)
        n_entries = self.entries
        matches = [np.zeros((3, 0), np.int64)]
        entry = np.zeros_like(term)
        while len(query):
            # Advance each cursor to its target, drop exhausted ones, and sort by query and entry.
            cursor = np.searchsorted(self.postings, term * n_entries + entry)
            entry = self.postings[cursor] - term * n_entries
            order = np.flatnonzero(entry < n_entries)
            order = order[np.argsort(query[order] * n_entries + entry[order])]
            query, term, entry, cursor = (
                query[order],
                term[order],
                entry[order],
                cursor[order],
            )
            if not len(query):
                break
            starts = run_starts(query)
            query_idx = owners(np.diff(starts, append=len(query)))

            def sum_by_query(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
                return np.add.reduceat(values * mask, starts)

            # The pivot is the first entry at which the summed term upper bounds reach the threshold.
            bounds = lengths_to_offsets(self._term_max[term])
            meets_threshold = bounds[1:] - bounds[starts][query_idx] >= threshold
            pivot = np.minimum.reduceat(
                np.where(meets_threshold, entry, n_entries), starts
            )
            up_to_pivot = entry <= pivot[query_idx]

            # The maxima of the blocks that would contain the pivot give a tighter upper bound.
            block = np.searchsorted(
                self._block_last, term * n_entries + pivot[query_idx]
            )
            block_end = (self._block_last[block] - term * n_entries).clip(max=n_entries)
            is_candidate = (
                sum_by_query(
                    self._block_max[block], up_to_pivot & (block_end < n_entries)
                )
                >= threshold
            )

            is_scored = is_candidate & (entry[starts] == pivot)
            score = sum_by_query(self.weights[cursor], up_to_pivot)
            matches.append(
                np.array([query[starts], pivot, score])[
                    :, is_scored & (score >= threshold)
                ]
            )

            # If the pivot is pruned, nothing can match until a block ends or another list begins.
            skip_to = np.minimum.reduceat(
                np.where(up_to_pivot, block_end + 1, entry), starts
            )
            entry = entry.clip(
                np.where(is_candidate, pivot + is_scored, skip_to)[query_idx]
            )
            query, term, entry = (
                column[entry < n_entries] for column in (query, term, entry)
            )
        query, entry, score = np.concatenate(matches, axis=1)
        return query, entry, (score / _FIXED_POINT_SCALE).clip(max=1)
