"""Pack tokenised documents into training sequences of fixed capacity, with little padding."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    inline_outer,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from answerscape.bounded import collect_bounded, create_broadcast_df
from answerscape.llm.arrays import lengths_to_offsets, owners, concat_ranges
from answerscape.llm.packing_plan import PackingPattern, plan_sequences
from answerscape.llm.tasks import SLICE_BYTES, Columns, apply_text_udf, share
from answerscape.llm.token_ids import Encoder
from answerscape.session import checkpoint

SEQUENCE_TOKENS = 1024

_PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"
_PLACEMENT_SCHEMA = (
    "length long, first_rank long, repeats long, first_sequence long, offset long"
)


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``, plus ``ids`` if ``with_ids`` is set.
    Only a document's first piece may be shorter than the capacity. A null or empty text yields one
    piece containing only ``end_id``. Every row is treated as a document, including duplicate rows
    and rows with a null id.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    load_tokenizer_json = share(
        docs.sparkSession, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def make_splitter():
        encode = Encoder(load_tokenizer_json())
        return lambda texts: _split_token_ids(
            *encode(texts), end_id, capacity, with_ids
        )

    fields = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    split_col = apply_text_udf(
        make_splitter, f"pieces array<struct<{fields}>>", slice_bytes=4 * SLICE_BYTES
    )
    return docs.select("doc_id", split_col["pieces"].alias("pieces")).select(
        "doc_id", inline_outer("pieces")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenise_and_split``.

    Packing is planned globally across the corpus. Only the length histogram, at most ``capacity``
    rows, is collected to the driver. The plan assigns a slot to the n-th piece of each length, and
    pieces of equal length are ranked in input order.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    # Checkpoint so that each piece's position is stable across downstream task retries.
    checkpointed = checkpoint(
        pieces.select(
            struct("*").alias("row"),
            "length",
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("position"),
        )
    )
    counts = dict(
        collect_bounded(
            checkpointed.groupBy("length").count(), "piece lengths", capacity
        )
    )
    placements = create_broadcast_df(
        spark, _iter_placements(plan_sequences(counts, capacity)), _PLACEMENT_SCHEMA
    )

    repeat_index = col("rank") - col("first_rank")
    assigned = (
        _rank_within_length(checkpointed)
        .join(placements, "length")
        .filter((repeat_index >= 0) & (repeat_index < col("repeats")))
    )
    return assigned.select(
        "row.*", (col("first_sequence") + repeat_index).alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into ``sequence_id, ids, offsets`` training rows."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(pieces["ids"]).alias("ids"), pieces["offset"].alias("offsets")
    )


def _split_token_ids(
    ids: np.ndarray, offsets: np.ndarray, end_id: int, capacity: int, with_ids: bool
) -> Columns:
    ids, doc_lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_index = owners(piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = (end - capacity).clip(min=0)
    piece_offsets = lengths_to_offsets(end - start)
    fields = {
        "piece": piece_index.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids_crc32": [
            zlib.crc32(ids[lo:hi]) for lo, hi in pairwise(piece_offsets.tolist())
        ],
    }
    if with_ids:
        fields["ids"] = pa.ListArray.from_arrays(piece_offsets, ids.astype(np.int32))
    structs = pa.record_batch(fields).to_struct_array()
    return {
        "pieces": pa.ListArray.from_arrays(lengths_to_offsets(piece_counts), structs)
    }


def _iter_placements(
    patterns: Sequence[PackingPattern],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield one row per pattern slot, mapping a range of piece ranks to sequences and an offset."""
    next_rank, next_sequence_id = Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length in lengths:
            yield length, next_rank[length], repeats, next_sequence_id, offset
            next_rank[length] += repeats
            offset += length
        next_sequence_id += repeats


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length.

    Each checkpointed partition is ranked separately and offset by the counts of earlier partitions.
    This avoids the skew of sending all pieces of a common length to one task.
    """
    cumulative_window = Window.partitionBy("length").orderBy("part")
    partition_offsets = (
        pieces.groupBy("length", "part")
        .count()
        .select(
            "length",
            "part",
            (F.sum("count").over(cumulative_window) - col("count")).alias("before"),
        )
    )
    rank_window = Window.partitionBy("length", "part").orderBy("position")
    return pieces.join(partition_offsets, ["length", "part"]).withColumn(
        "rank", col("before") + row_number().over(rank_window) - 1
    )
