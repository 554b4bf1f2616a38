"""Detect benchmark contamination in training documents.

Benchmark items are indexed by word bigrams. Each passage of each document is used as a query to
retrieve all items above a BM25 threshold, and each candidate is verified by the n-gram overlap of
its question and answer with the passage. Matching ignores case, punctuation and whitespace.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from answerscape.llm.arrays import lengths_to_offsets, owners, concat_ranges
from answerscape.llm.bm25 import Bm25Index, CollectionStats
from answerscape.llm.expressions import text_digest, as_valid_text
from answerscape.llm.tasks import Columns, map_texts, apply_text_udf, share
from answerscape.llm.texts import SPACE, Terms, Texts
from answerscape.session import checkpoint

# Maximum bytes of items per broadcast index. The index takes about ten times as much memory.
MAX_INDEX_BYTES = 8 << 20

# Long items are split into index entries of at most this many terms. Passages are sliding windows
# with this stride and twice this length, so any occurrence of an entry fits within one passage.
_ENTRY_TERMS = 64
_MATCH_WORDS = 4

_LEAKS_SCHEMA = "array<struct<item_id:long, score:double, question_overlap:double, answer_overlap:double>>"
_ANSWER_MARKER = re.compile(r"(?i:\banswer) ?:|\nA:")
# In scripts without spaces, each character is a token. Non-ASCII symbols act as delimiters.
_UNSPACED_CHAR_OR_SYMBOL = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pN\pM]"
)
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a benchmark item as leaked into a document.

    Overlap is the fraction of words covered by matching sequences of four or more words. A
    retrieved item is flagged if it meets any of the last three thresholds.

    Attributes:
        min_words: Minimum item length. Shorter items are inconclusive and are skipped.
        min_score: Fraction of an item's BM25 weight that a passage must match to retrieve it.
        both_overlap: Minimum overlap for both the question and the answer.
        question_overlap: Minimum overlap for the question alone, if it has at least ``min_words``.
        run_words: Minimum number of consecutive matching words.
    """

    min_words: int = 5
    min_score: float = 0.2
    both_overlap: float = 0.5
    question_overlap: float = 0.8
    run_words: int = 13


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add ``leaks``, an array of ``item_id, score, question_overlap, answer_overlap``.

    ``items`` must have ``item_id`` and ``text``. An item's answer is the text after "Answer:",
    falling back to the text after the last question mark, then to the last third of the words.
    Items are deduplicated. Null or empty texts have no leaks, and ids may be null or duplicated in
    both inputs.

    Documents are scanned, not indexed. A benchmark larger than ``max_index_bytes`` is sharded into
    several indexes, with one scan per shard, and the matches are joined back. Term statistics are
    computed over the full benchmark, so sharding does not affect scores or matches.
    """
    items = items.select(
        col("item_id").cast("long"), as_valid_text().alias("text")
    ).distinct()
    (total_bytes,) = items.agg(F.sum(octet_length("text") + 8)).first()
    num_shards = math.ceil((total_bytes or 1) / max_index_bytes)
    if num_shards == 1:
        return docs.withColumn("leaks", sort_array(_build_leaks_column(items, rule)))

    shard_matches = (
        docs.select(text_digest(), explode_outer(leaks_col))
        for leaks_col in _build_sharded_leaks_columns(items, rule, num_shards)
    )
    matches = reduce(DataFrame.union, shard_matches).toDF("digest", "leak").dropna()
    leaks = checkpoint(
        matches.groupBy("digest").agg(collect_set("leak").alias("leaks"))
    )
    keyed_docs = docs.select(struct("*").alias("row"), text_digest().alias("digest"))
    row = col("row").withField("leaks", sort_array(coalesce("leaks", array())))
    return (
        keyed_docs.join(leaks, "digest", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks`` and return the rest unchanged."""
    wrapped_docs = docs.select(struct("*").alias("row"), "text")
    return (
        find_leaks(wrapped_docs, items, rule).filter(size("leaks") == 0).select("row.*")
    )


def _build_leaks_column(
    items: DataFrame, rule: LeakRule, global_stats: CollectionStats | None = None
) -> Column:
    table = _parse_items(items.toArrow(), rule)
    if not len(table):
        return array().cast(_LEAKS_SCHEMA)
    load_index = share(items.sparkSession, _BenchmarkIndex(table, rule, global_stats))
    return apply_text_udf(lambda: load_index().leaks, f"leaks {_LEAKS_SCHEMA}")["leaks"]


def _build_sharded_leaks_columns(
    items: DataFrame, rule: LeakRule, num_shards: int
) -> Iterator[Column]:
    """Yield one leaks column per shard of items, weighting terms by global statistics."""

    def extract_entries(batch: pa.RecordBatch, _: Texts) -> Columns:
        table = _parse_items(pa.table(batch), rule)
        entries, item_idx = _build_index_entries(_words(table["text"]))
        terms = entries.distinct()
        return {
            "shard": table["shard"].to_numpy()[item_idx],
            "length": entries.counts,
            "terms": pa.ListArray.from_arrays(
                terms.offsets, terms.hashes.view(np.int64)
            ),
        }

    items = checkpoint(
        items.withColumn("shard", pmod(xxhash64("item_id", "text"), num_shards))
    )
    schema = "shard long, length long, terms array<long>"
    entries = checkpoint(map_texts(items, extract_entries, schema))
    num_entries, mean_length = entries.agg(count("*"), avg("length")).first()
    by_shard_term = entries.select("shard", explode("terms").alias("term")).groupBy(
        "shard", "term"
    )
    global_freq = F.sum("count").over(Window.partitionBy("term"))
    doc_freqs = checkpoint(
        by_shard_term.count().select("shard", "term", global_freq.alias("holders"))
    )
    for shard_id in range(num_shards):
        in_shard = col("shard") == shard_id
        terms = doc_freqs.filter(in_shard).toArrow()
        order = np.argsort(terms["term"].to_numpy().view(np.uint64))
        global_stats = CollectionStats(
            num_entries, mean_length, terms["holders"].to_numpy()[order]
        )
        yield _build_leaks_column(items.filter(in_shard), rule, global_stats)


def _parse_items(items: pa.Table, rule: LeakRule) -> pa.Table:
    """Add a ``question`` column, strip the answer marker and drop items that are too short."""
    qa_pairs = [_split_question_answer(text) for text in items["text"].to_pylist()]
    questions = pa.array([question for question, _ in qa_pairs], pa.string())
    texts = pa.array([" ".join(pair) for pair in qa_pairs], pa.string())
    table = items.drop_columns("text").append_column("question", questions)
    return table.append_column("text", texts).filter(
        _words(texts).counts >= max(rule.min_words, 2)
    )


def _build_index_entries(words: Terms) -> tuple[Terms, np.ndarray]:
    """Split each item's bigrams into evenly sized entries and return them with their item indices."""
    bigrams = words.ngrams(2)
    entry_counts = -(-bigrams.counts // _ENTRY_TERMS)
    item_idx = owners(entry_counts)
    starts = (
        bigrams.offsets[item_idx]
        + concat_ranges(0, entry_counts)
        * bigrams.counts[item_idx]
        // entry_counts[item_idx]
    )
    return Terms(bigrams.hashes, np.append(starts, len(bigrams.hashes))), item_idx


def _words(strings: pa.Array | pa.ChunkedArray) -> Terms:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(strings), _UNSPACED_CHAR_OR_SYMBOL, r" \1 "
    )
    return Terms.words(Texts.of(normalised), _WORD_BYTES)


class _BenchmarkIndex:
    """BM25 index over benchmark items, with their tokens stored for candidate verification."""

    def __init__(
        self, items: pa.Table, rule: LeakRule, global_stats: CollectionStats | None
    ) -> None:
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._words = _words(items["text"])
        question_lengths = _words(items["question"]).counts
        item_lengths = self._words.counts
        self._question_words = np.where(
            (0 < question_lengths) & (question_lengths < item_lengths),
            question_lengths,
            item_lengths * 2 // 3,
        )

        entries, self._item_of_entry = _build_index_entries(self._words)
        self._index = Bm25Index(entries, whole=global_stats)

    def leaks(self, texts: Texts) -> Columns:
        """Return the verified benchmark matches for each text."""
        words = _words(texts.to_arrow(pa.large_string()))
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), hits in self._retrieve(words.ngrams(2)).items():
            doc_words = words.of_text(text_idx)
            # Add half a passage on each side to catch an answer slightly apart from its question.
            strides = {
                stride + offset for stride, _ in hits for offset in range(-1, 3)
            } - {-1}
            context = [
                doc_words[i * _ENTRY_TERMS : (i + 1) * _ENTRY_TERMS]
                for i in sorted(strides)
            ]
            if overlaps := self._verify(item_idx, np.concatenate(context)):
                leaks[text_idx].append(
                    (self._ids[item_idx], max(score for _, score in hits), *overlaps)
                )
        return {"leaks": leaks}

    def _retrieve(
        self, bigrams: Terms
    ) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Map each candidate (text, item) pair to its matching passages and their BM25 scores."""
        passage_counts = (-(-bigrams.counts // _ENTRY_TERMS) - 1).clip(min=1)
        passage_offsets = lengths_to_offsets(passage_counts)
        vocab_size = len(self._index.terms.hashes)
        positions, term_idx = self._index.terms.find(bigrams.hashes)
        text_idx = np.searchsorted(bigrams.offsets, positions, side="right") - 1
        stride = (positions - bigrams.offsets[text_idx]) // _ENTRY_TERMS
        passage_idx = passage_offsets[text_idx] + np.clip(
            [stride - 1, stride], 0, passage_counts[text_idx] - 1
        )
        queries = np.divmod(np.unique(passage_idx * vocab_size + term_idx), vocab_size)

        passage_idx, entry_idx, score = self._index.search(
            *queries, self._rule.min_score
        )
        text_idx = np.searchsorted(passage_offsets, passage_idx, side="right") - 1
        columns = (
            text_idx,
            self._item_of_entry[entry_idx],
            passage_idx - passage_offsets[text_idx],
            score,
        )
        hits = defaultdict(list)
        for text_idx, item_idx, stride, score in zip(
            *(column.tolist() for column in columns)
        ):
            hits[text_idx, item_idx].append((stride, score))
        return hits

    def _verify(self, item_idx: int, passage: np.ndarray) -> tuple[float, float] | None:
        rule = self._rule
        words = self._words.of_text(item_idx)
        question_length = self._question_words[item_idx]
        question_overlap, answer_overlap = (
            _ngram_overlap(part, passage, min(_MATCH_WORDS, len(part)))
            for part in (words[:question_length], words[question_length:])
        )
        is_leaked = (
            min(question_overlap, answer_overlap) >= rule.both_overlap
            or (
                question_overlap >= rule.question_overlap
                and question_length >= rule.min_words
            )
            or (
                len(words) >= rule.run_words
                and _ngram_overlap(words, passage, rule.run_words) > 0
            )
        )
        return (question_overlap, answer_overlap) if is_leaked else None


def _split_question_answer(text: str) -> tuple[str, str]:
    """Split at the last answer marker, or else the last "?". With neither, the question is empty."""
    if markers := list(_ANSWER_MARKER.finditer(text)):
        return text[: markers[-1].start()], text[markers[-1].end() :]
    question, _, answer = text.rpartition("?")
    return question, answer


def _ngram_overlap(words: np.ndarray, passage: np.ndarray, ngram_size: int) -> float:
    """Return the fraction of ``words`` covered by n-grams that also occur in ``passage``."""
    combined = Terms(
        np.concatenate([words, passage]), lengths_to_offsets([len(words), len(passage)])
    )
    ngrams = combined.ngrams(ngram_size)
    matched = np.isin(ngrams.of_text(0), ngrams.of_text(1))
    return float(np.mean(np.convolve(matched, np.ones(ngram_size)) > 0))
