"""Find and remove long repeated byte strings, with suffix arrays over shards of the corpus.

A *window* is a string of the least length that counts as a repeat. Equal windows have to meet in
one suffix array, and a corpus is far too large for one, so windows are routed by their content:

1. Anchors are counted over all documents. Windows whose anchor is unique are left alone.
2. A shared anchor's *home* is one of the blocks of text that hold it. All windows of a copied
   passage get the same home, so they travel there in one piece.
3. Each home's passages are a shard, whose suffix array gives the maximal repeats.
4. An oversized shard is cut into parts. The windows that come first in their part meet again in
   further shards, by a much longer anchor and at last by all their bytes. So no repeat is lost
   between the parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    floor,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    substr,
    xxhash64,
    zip_with,
)

from answerscape.llm.anchors import AnchorRuns
from answerscape.llm.arrays import (
    combine_hashes,
    mix,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
)
from answerscape.llm.expressions import let, text_bytes
from answerscape.llm.suffix_array import LcpInterval, SuffixArray
from answerscape.llm.tasks import (
    SLICE_BYTES,
    Columns,
    byte_lengths,
    map_contiguous_groups,
    map_texts,
    slice_by_weight,
)
from answerscape.llm.texts import Texts

MIN_REPEAT_BYTES = 100

_DOCUMENT_KEY = ["position", "variant"]
_BLOCK_BYTES = 1 << 14
_ROWS_PER_BATCH = 1 << 16
_CORPUS_ORDER = [*_DOCUMENT_KEY, "start"]
_ALL = _LAST_POSITION = 2**63 - 1

# A row on its way through the shards is either a passage still to be sorted or, without one, a
# finding: ``length`` bytes from ``start``.
_SHUFFLE_SCHEMA = (
    "shard long, position long, variant long, start long, "
    "length long, repeat_id long, part long, parts long, passage binary"
)

RepeatBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ShardingConfig:
    """How work is divided. It does not change what is removed.

    Attributes:
        anchors: The most anchors in a part of a shard; each stands for about forty bytes.
        fan_in: How many parts of an oversized shard meet at one level.
    """

    anchors: int = 1 << 15
    fan_in: int = 1 << 10


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove each byte that lies in a string of ``min_bytes`` bytes which also starts earlier.

    Earlier means under a smaller ``doc_id``, or before it in the same text. Strings are judged on
    the input, may overlap, and never cross documents. Rows with the same id and text are one
    document. Different texts under one id are ordered by a hash, and null ids come last.

    Returns:
        One row per document: ``doc_id``; ``n_bytes``; ``spans``, the maximal removed runs as
        ``start, end``; and ``kept``, the other bytes. Those are binary, as a span may end inside a
        character. A null text has no bytes.
    """
    rows = _with_document_key(docs)
    texts = _deduplicate_documents(rows)
    found = _search(rows, min_bytes, sharding, _later_occurrences)
    earlier = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "length")
    end = col("start") + col("length")
    covered = F.max(end).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        found.withColumn("opens", coalesce(col("start") > covered, lit(True)))
        .withColumn("run", count_if("opens").over(earlier))
        .groupBy(*_DOCUMENT_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max(end).alias("end")).alias("span")
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
    marked = texts.join(spans, _DOCUMENT_KEY, "left")
    return marked.withColumn("spans", coalesce("spans", array())).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(col("text"), col("spans")).alias("kept"),
    )


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Every occurrence of every maximal repeat, as ``repeat_id, length, doc_id, start`` in bytes.

    Occurrences of equal bytes have the same ``repeat_id``. A repeat that runs from one shard into
    another, as any does that is longer than 16 KiB, is given in overlapping pieces. So is an
    occurrence that is alone in its part of an oversized shard. Documents are told apart as in
    ``remove_repeats``.
    """
    rows = _with_document_key(docs)
    found = _search(rows, min_bytes, sharding, _all_occurrences).distinct()
    named = found.join(rows.drop("text").distinct(), _DOCUMENT_KEY)
    return named.select("repeat_id", "length", "doc_id", "start")


def _with_document_key(docs: DataFrame) -> DataFrame:
    """``position, variant`` name a row's document, and sort in corpus order."""
    doc_id = col("doc_id").cast("long")
    return docs.select(
        coalesce(doc_id, lit(_LAST_POSITION)).alias("position"),
        xxhash64(doc_id, text_bytes()).alias("variant"),
        doc_id.alias("doc_id"),
        text_bytes(),
    )


def _deduplicate_documents(rows: DataFrame) -> DataFrame:
    """One row per document. This is the only shuffle of the texts, and both joins share it.

    They can because it carries a single struct, from which no reader's columns can be pruned.
    """
    once = rows.groupBy(*_DOCUMENT_KEY).agg(
        any_value(struct("doc_id", "text")).alias("row")
    )
    return once.select(*_DOCUMENT_KEY, "row.*")


def _remove_spans(data: Column, spans: Column) -> Column:
    def gaps(data: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], octet_length(data).cast("long"))
        return zip_with(
            starts, ends, lambda start, end: substr(data, start + 1, end - start)
        )

    # Casts between strings and bytes leave the bytes as they are.
    return array_join(let(data, gaps).cast("array<string>"), "").cast("binary")


def _search(
    rows: DataFrame,
    width: int,
    sharding: ShardingConfig,
    report: Callable[..., RepeatBatches],
) -> DataFrame:
    """What ``report`` makes of each shard's repeats, as places in documents."""
    if width < 1:
        raise ValueError("min_bytes must be positive")
    anchors = map_texts(
        rows.select(*_DOCUMENT_KEY, "text"),
        partial(_anchor_counts, width=width),
        "anchor long, position long, variant long, block long, uses long",
    )
    load = F.sum("uses").over(Window.partitionBy("home"))
    shared = (
        anchors.groupBy("anchor")
        .agg(F.min("block").alias("home"), F.sum("uses").alias("uses"))
        .filter(col("uses") > 1)
        .select("anchor", "home", ceil(load / sharding.anchors).alias("parts"))
    )
    routes = (
        anchors.select("anchor", *_DOCUMENT_KEY)
        .join(shared, "anchor")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set(struct("anchor", "home", "parts")).alias("routes"))
    )
    routed = _deduplicate_documents(rows).join(routes, _DOCUMENT_KEY)
    transit = map_texts(
        routed, partial(_extract_passages, width=width), _SHUFFLE_SCHEMA
    )
    # The anchor length and the fan-in with which each level passes its open windows on.
    levels = [
        (width - width // 6, sharding.fan_in),
        (width, sharding.fan_in),
        (width, _ALL),
    ]
    for gram, fan_in in levels:
        scan = partial(
            _scan_shards, width=width, gram=gram, fan_in=fan_in, report=report
        )
        transit = _map_shards(transit, scan, sharding.anchors)
    # By now a shard holds a single window, once for each of the few parts that are left.
    return _map_shards(transit, scan, _ALL).select(
        *_CORPUS_ORDER, "length", "repeat_id"
    )


def _map_shards(transit: DataFrame, scan: Callable, most_passages: int) -> DataFrame:
    """Bring each shard together in corpus order. A longer one is scanned a stretch at a time."""
    shard = Window.partitionBy("shard").orderBy(*_CORPUS_ORDER)
    whole = shard.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_partial = (col("parts") > 1) | (F.count("*").over(whole) > most_passages)
    stretch = floor((row_number().over(shard) - 1) / most_passages)
    stretches = (
        transit.withColumns({"is_partial": is_partial, "stretch": stretch})
        .sortWithinPartitions("shard", *_CORPUS_ORDER)
        .withColumn("shard", xxhash64("shard", "stretch"))
        .drop("stretch")
    )
    return map_contiguous_groups(
        stretches, "shard", scan, _SHUFFLE_SCHEMA, _passage_bytes
    )


def _short_anchors(texts: Texts, width: int) -> AnchorRuns:
    return AnchorRuns.of(texts, width, max(width // 4, 1))


def _anchor_counts(rows: pa.RecordBatch, texts: Texts, width: int) -> Columns:
    """Each document's distinct anchors, with the block in which each first stands."""
    runs = _short_anchors(texts, width)
    _, first, uses = np.unique(
        _text_anchor_key(runs.text, runs.anchor), True, return_counts=True
    )
    owner = rows.select(_DOCUMENT_KEY).take(runs.text[first])
    block = (owner["variant"].to_numpy() >> 24) + runs.start[first] // _BLOCK_BYTES
    return {
        "anchor": runs.anchor[first],
        **_columns(owner),
        "block": block,
        "uses": uses,
    }


def _extract_passages(rows: pa.RecordBatch, texts: Texts, width: int) -> Columns:
    """Cut out each stretch of windows that go to the same home."""
    runs = _short_anchors(texts, width)
    routes = pc.list_flatten(rows["routes"])
    route_text = owners(pc.list_value_length(rows["routes"]).to_numpy())
    known = pa.array(_text_anchor_key(route_text, routes.field("anchor").to_numpy()))
    route = (
        pc.index_in(_text_anchor_key(runs.text, runs.anchor), known)
        .fill_null(-1)
        .to_numpy()
    )

    home = routes.field("home").to_numpy()[route]
    first = run_starts(runs.text, runs.start // _BLOCK_BYTES, route >= 0, home)
    lengths = np.add.reduceat(runs.windows, first) + width - 1
    first, lengths = first[route[first] >= 0], lengths[route[first] >= 0]

    owner = rows.select(_DOCUMENT_KEY).take(runs.text[first])
    start = runs.start[first]
    parts = routes.field("parts").to_numpy()[route[first]]
    part = _hash_pair(owner["variant"].to_numpy(), start) % parts
    passage = _extract_byte_ranges(
        texts, texts.offsets[runs.text[first]] + start, lengths
    )
    return _build_shuffle_columns(
        owner,
        _hash_pair(home[first], part),
        start,
        part=part,
        parts=parts,
        passage=passage,
    )


def _scan_shards(
    rows: pa.RecordBatch,
    width: int,
    gram: int,
    fan_in: int,
    report: Callable[..., RepeatBatches],
) -> Iterator[Columns]:
    """Report the repeats of whole shards, and pass on the windows that have more parts to meet."""
    yield _columns(rows.filter(rows["passage"].is_null()).drop_columns("is_partial"))
    rows = rows.filter(rows["passage"].is_valid())
    if not len(rows):
        return
    # In corpus order, the earlier of two windows is the one that comes first in the buffer.
    rows = rows.sort_by([(name, "ascending") for name in _CORPUS_ORDER])
    passages = Texts.of(rows["passage"])
    rows = rows.drop_columns("passage")
    index = SuffixArray(passages, width)
    repeats = list(index.maximal_repeats())

    def locate(positions: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        passage = passages.text_at(positions)
        owner = rows.take(passage)
        return owner, owner["start"].to_numpy() + positions - passages.offsets[passage]

    for positions, lengths, repeat_ids in report(passages, index, repeats):
        owner, start = locate(positions)
        shard = _hash_pair(owner["variant"].to_numpy(), start)
        yield _build_shuffle_columns(
            owner, shard, start, length=lengths, repeat_id=repeat_ids
        )

    in_part = rows["is_partial"].to_numpy(zero_copy_only=False)
    if len(unsettled := _first_occurrence_windows(passages, in_part, repeats, width)):
        runs = AnchorRuns.of(passages, width, gram)
        run = (
            np.searchsorted(
                passages.offsets[runs.text] + runs.start, unsettled, "right"
            )
            - 1
        )
        firsts = run_starts(run, unsettled - np.arange(len(unsettled)))
        lengths = np.diff(firsts, append=len(unsettled)) + width - 1
        for some in slice_by_weight(lengths, SLICE_BYTES):
            positions = unsettled[firsts[some]]
            owner, start = locate(positions)
            part = owner["part"].to_numpy() // fan_in
            parts = owner["parts"].to_numpy()
            shard = _hash_pair(runs.anchor[run[firsts[some]]], part)
            text = _extract_byte_ranges(passages, positions, lengths[some])
            yield _build_shuffle_columns(
                owner, shard, start, part=part, parts=-(-parts // fan_in), passage=text
            )


def _later_child_spans(repeats: list[LcpInterval]) -> tuple[np.ndarray, np.ndarray]:
    """Where a repeat starts and ends that also starts earlier, by ascending start.

    Each child of an interval speaks through its earliest occurrence. Its other occurrences are
    covered by the longer match within the child.
    """
    starts, lengths = [], []
    for repeat in repeats:
        later = sorted(repeat.leads)[1:]
        starts += later
        lengths += [repeat.length] * len(later)
    starts, order = np.array(starts, np.int64), np.argsort(starts)
    return starts[order], (starts + np.array(lengths, np.int64))[order]


def _later_occurrences(
    passages: Texts, index: SuffixArray, repeats: list[LcpInterval]
) -> RepeatBatches:
    """The bytes to remove, with overlapping occurrences joined."""
    starts, ends = _later_child_spans(repeats)
    if len(starts):
        first = np.flatnonzero(
            np.append(True, starts[1:] >= np.maximum.accumulate(ends)[:-1])
        )
        yield starts[first], np.maximum.reduceat(ends, first) - starts[
            first
        ], np.zeros_like(first)


def _all_occurrences(
    passages: Texts, index: SuffixArray, repeats: list[LcpInterval]
) -> RepeatBatches:
    """Every suffix of every interval, under a hash of the interval's bytes."""

    def identify(repeat: LcpInterval) -> int:
        content = passages.data[repeat.leads[0] : repeat.leads[0] + repeat.length]
        return int.from_bytes(
            hashlib.blake2b(content, digest_size=8).digest(), "big", signed=True
        )

    table = [(r.first, r.stop - r.first, r.length, identify(r)) for r in repeats]
    first, count, length, repeat_id = np.array(table, np.int64).reshape(-1, 4).T
    for some in slice_by_weight(count, _ROWS_PER_BATCH):
        repeat = some.start + owners(count[some])
        yield index.suffixes[concat_ranges(first[some], count[some])], length[
            repeat
        ], repeat_id[repeat]


def _first_occurrence_windows(
    passages: Texts, among: np.ndarray, repeats: list[LcpInterval], width: int
) -> np.ndarray:
    """The windows of the passages marked in ``among`` that equal no earlier window."""
    windows = concat_ranges(
        passages.offsets[:-1][among], passages.lengths[among] - width + 1
    )
    starts, ends = _later_child_spans(repeats if len(windows) else [])
    covered_to = np.maximum.accumulate(np.append(0, ends))
    return windows[
        covered_to[np.searchsorted(starts, windows, side="right")] < windows + width
    ]


def _build_shuffle_columns(
    owner: pa.RecordBatch, shard: np.ndarray, start: np.ndarray, **fields
) -> Columns:
    unused = dict.fromkeys(
        ("length", "repeat_id", "part", "parts"), np.zeros_like(start)
    )
    place = {"shard": shard, **_columns(owner.select(_DOCUMENT_KEY)), "start": start}
    return place | unused | {"passage": pa.nulls(len(start), pa.binary())} | fields


def _extract_byte_ranges(
    texts: Texts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data = b"".join(
        texts.data[a:b] for a, b in zip(starts.tolist(), (starts + lengths).tolist())
    )
    return Texts(data, lengths_to_offsets(lengths)).to_arrow().cast(pa.binary())


def _passage_bytes(rows: pa.RecordBatch) -> np.ndarray:
    return byte_lengths(rows["passage"])


def _columns(rows: pa.RecordBatch) -> Columns:
    return dict(zip(rows.schema.names, rows.columns))


def _text_anchor_key(text: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """One number for a text of the slice and an anchor, which leaves its 16 high bits free."""
    return text << 48 | anchor


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(combine_hashes(first.view(np.uint64), second.view(np.uint64))).view(
        np.int64
    )
