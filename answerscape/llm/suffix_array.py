"""Find the maximal repeats in one shard using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch (2004): suffixes that share a prefix form a longest common
prefix (LCP) interval, and these intervals nest like the nodes of a suffix tree. An interval's
prefix cannot be extended to the right. It is a maximal repeat if it is also left-diverse, meaning
that its occurrences are not all preceded by the same byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from answerscape.llm.arrays import HashSet, concat_ranges, window_hashes
from answerscape.llm.texts import Texts

# Sentinel for mixed preceding bytes, and for the start of a passage, which never matches anything.
_LEFT_DIVERSE = 256
_SYMBOL_BITS = np.uint64(9)


@dataclass(slots=True)
class LcpInterval:
    """The suffix array range ``[first, stop)`` with a common prefix of ``length`` bytes.

    ``leads`` holds the earliest text position in each child. ``left`` is the byte that precedes
    every suffix, or ``_LEFT_DIVERSE`` if there is no such byte.
    """

    length: int
    first: int
    left: int
    leads: list[int]
    stop: int = 0

    def adopt(self, left_symbol: int, min_position: int) -> None:
        """Add a child, which is either a single suffix or a completed interval."""
        self.leads.append(min_position)
        if left_symbol != self.left:
            self.left = _LEFT_DIVERSE


class SuffixArray:
    """A sparse suffix array of the positions that can start a maximal repeat of ``min_bytes`` or more.

    Suffixes end at passage boundaries. ``common[i]`` is the LCP length of suffixes ``i - 1`` and
    ``i``, or 0 if that is below ``min_bytes``. Hashes are only used to select candidate suffixes;
    the sort order and LCP lengths are computed from the actual bytes.
    """

    def __init__(self, passages: Texts, min_bytes: int) -> None:
        left_symbols = np.append(np.uint16(0), passages.codes)
        left_symbols[passages.offsets] = _LEFT_DIVERSE
        starts = _left_diverse_starts(passages, left_symbols, min_bytes)
        ends = passages.offsets[passages.text_at(starts) + 1]
        order = _sort_suffixes(passages.data, starts, ends, min_bytes)
        self.suffixes = starts[order]
        self.common = _build_lcp_array(passages.data, starts, ends, order, min_bytes)
        self._lefts = left_symbols[self.suffixes]

    def maximal_repeats(self) -> Iterator[LcpInterval]:
        """Traverse the LCP interval tree bottom-up and yield the left-diverse intervals."""
        stack: list[LcpInterval] = []
        leaves = zip(
            *map(
                memoryview, (self.suffixes, self._lefts, np.append(self.common[1:], 0))
            )
        )
        for rank, (position, left_symbol, next_lcp) in enumerate(leaves):
            first = rank
            while stack and stack[-1].length > next_lcp:
                interval = stack.pop()
                interval.adopt(left_symbol, position)
                interval.stop = rank + 1
                if interval.left == _LEFT_DIVERSE:
                    yield interval
                first = interval.first
                left_symbol = interval.left
                position = min(interval.leads)
            if stack and stack[-1].length == next_lcp:
                stack[-1].adopt(left_symbol, position)
            elif next_lcp:
                stack.append(LcpInterval(next_lcp, first, left_symbol, [position]))


def _left_diverse_starts(
    passages: Texts, left_symbols: np.ndarray, width: int
) -> np.ndarray:
    """Bucket suffixes by their first ``width`` bytes and return the starts in left-diverse buckets.

    No other bucket can contain a left-diverse interval. This prunes the interior of long repeats.
    """
    starts = concat_ranges(
        passages.offsets[:-1], (passages.lengths - width + 1).clip(min=0)
    )
    buckets = (
        window_hashes(passages.data, width)[starts] >> _SYMBOL_BITS << _SYMBOL_BITS
    )
    keys = np.sort(buckets | left_symbols[starts])
    diffs = keys[1:] ^ keys[:-1]
    is_diverse = (diffs >> _SYMBOL_BITS == 0) & (
        (diffs | keys[1:] & np.uint64(_LEFT_DIVERSE)) != 0
    )
    diverse_buckets = HashSet(keys[1:][is_diverse] >> _SYMBOL_BITS << _SYMBOL_BITS)
    return starts[diverse_buckets.find(buckets)[0]]


def _sort_suffixes(
    data: bytes, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices that sort the suffixes at ``starts``, breaking ties by position.

    Whether a position is in ``starts`` depends only on its first ``width`` bytes. Identical text is
    therefore split into identical phrases, each running from one start to ``width`` bytes past the
    next, so suffixes can be compared as phrase sequences. These are sorted by prefix doubling.
    """
    count = len(starts)
    has_next = np.append(ends[1:] == ends[:-1], False)[:count]
    stops = np.where(has_next, np.roll(starts, -1) + width, ends)
    vocab: dict[bytes, int] = {}
    phrases = (
        data[start:stop] for start, stop in zip(memoryview(starts), memoryview(stops))
    )
    phrase_ids = np.fromiter(
        (vocab.setdefault(p, len(vocab)) for p in phrases), np.int64, count
    )
    phrase_ranks = np.argsort([vocab[phrase] for phrase in sorted(vocab)])

    # Append an end-of-passage sentinel with rank 0.
    ranks = np.append(phrase_ranks[phrase_ids] + 1, 0)
    successors = np.append(np.where(has_next, np.arange(1, count + 1), count), count)
    while ranks.max() < count and successors.min() < count:
        _, ranks = np.unique(
            ranks * (count + 1) + ranks[successors], return_inverse=True
        )
        successors = successors[successors]
    return np.argsort(ranks[:-1], kind="stable")


def _build_lcp_array(
    data: bytes, starts: np.ndarray, ends: np.ndarray, order: np.ndarray, width: int
) -> np.ndarray:
    """Build the LCP array with Kasai's algorithm, reusing the previous match in text order."""
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    limits = np.minimum(ends - starts, (ends - starts)[predecessors])
    limits[order[:1]] = 0
    lcp = np.zeros(len(starts), np.int64)
    match_end = 0
    pairs = zip(*map(memoryview, (starts, starts[predecessors], limits)))
    for index, (start, prev_start, limit) in enumerate(pairs):
        length = match_end - start if match_end - start >= width else 0
        if length < limit and data[start + length] == data[prev_start + length]:
            length = _extend_match(data, start, prev_start, length, limit)
        if length >= width:
            lcp[index] = length
        match_end = start + length
    return lcp[order]


def _extend_match(data: bytes, pos_a: int, pos_b: int, length: int, limit: int) -> int:
    while length < limit:
        stop = min(2 * length + 128, limit)
        chunk_a = data[pos_a + length : pos_a + stop]
        chunk_b = data[pos_b + length : pos_b + stop]
        if chunk_a != chunk_b:
            diff_bits = int.from_bytes(chunk_a, "big") ^ int.from_bytes(chunk_b, "big")
            return stop - (diff_bits.bit_length() + 7) // 8
        length = stop
    return limit
