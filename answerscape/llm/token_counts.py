"""Count SentencePiece BPE tokens without materialising them."""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from answerscape.llm.arrays import lengths_to_offsets
from answerscape.llm.tasks import (
    SLICE_BYTES,
    Columns,
    apply_text_udf,
    share,
    with_struct_fields,
)
from answerscape.llm.texts import SegmentCache, Texts

# SentencePiece escapes spaces as this character, and treats it as a space in the input.
_SPACE_MARKER = "▁"

# Detects unsupported models: other model types and normalising models tokenize this differently.
_PROBE_TEXT = "  Unbelievably ﬁne,\tdisproportionate Ａnswers:  1234 \U00013000 "


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text, using the model in ``model_file``.

    BOS and EOS tokens are not counted, and strings such as ``<s>`` are treated as plain text. Null
    and empty texts have zero tokens. Rows are counted independently, so ids may be null or
    duplicated. The model is loaded on the driver and broadcast; no shuffle is needed.
    """
    load_rules = share(docs.sparkSession, MergeRules.read(model_file))

    def create_counter():
        return TokenCounter(load_rules())

    counts = apply_text_udf(
        create_counter, "n_bytes long, n_tokens long", slice_bytes=4 * SLICE_BYTES
    )
    return with_struct_fields(docs, counts)


@dataclass(frozen=True)
class MergeRules:
    """The merge rank of each piece in a model, and a mask of the byte pairs that no piece spans."""

    ranks: dict[str, int]
    separable: np.ndarray

    @classmethod
    def read(cls, model_file: str) -> MergeRules:
        """Load a lossless BPE model with byte fallback. Raise ``ValueError`` for other models."""
        model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        ranks = {
            score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1])
        }

        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        byte_pairs = {
            pair for piece in map(str.encode, scores) for pair in zip(piece, piece[1:])
        }
        separable[tuple(zip(*byte_pairs))] = False

        rules = cls(
            {piece: ranks[score] for piece, score in scores.items()}, separable.ravel()
        )
        expected = model.encode(_PROBE_TEXT)
        if model.decode(expected) != _PROBE_TEXT or rules.count(
            f" {_PROBE_TEXT}"
        ) != len(expected):
            raise ValueError(
                f"{model_file} is not a lossless BPE model with byte fallback"
            )
        return rules

    def count(self, text: str) -> int:
        """Count the tokens in ``text`` as the number of initial symbols minus the number of merges.

        Symbols form a linked list indexed by start position. A heap holds the mergeable adjacent
        pairs, lowest rank first with ties broken by leftmost position. Stale entries, whose symbols
        have changed since they were pushed, are skipped.
        """
        get_rank, size = self.ranks.get, len(text)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(text[start : start + 2])) is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            _, start, end = heappop(heap)
            right_start = next_pos[start]
            if next_pos[right_start] != end:
                continue
            next_pos[start], next_pos[right_start], prev_pos[end] = end, size, start
            num_merges += 1
            if start and (rank := get_rank(text[prev_pos[start] : end])) is not None:
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(text[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))
        return size + self._fallback_bytes(text) - num_merges

    def _fallback_bytes(self, text: str) -> int:
        """Count the extra symbols from splitting out-of-vocabulary characters into bytes."""
        if text.isascii():
            return 0
        return sum(len(char.encode()) - 1 for char in text if char not in self.ranks)


class TokenCounter:
    """Splits texts at boundaries that no piece spans, and caches each segment's token count."""

    def __init__(self, rules: MergeRules) -> None:
        self._separable = rules.separable
        self._counts = SegmentCache(
            lambda segments: list(map(rules.count, segments)), pa.int64()
        )

    def __call__(self, texts: Texts) -> Columns:
        unescaped = pc.replace_substring(texts.to_arrow(), _SPACE_MARKER, " ")
        prefixed = Texts.of(pc.binary_replace_slice(unescaped, 0, 0, " "))
        byte_pairs = np.roll(prefixed.codes, 1).astype(np.uint16) << 8 | prefixed.codes
        segments, offsets = prefixed.cut(self._separable[byte_pairs])
        totals = np.diff(lengths_to_offsets(self._counts(segments).to_numpy())[offsets])
        return {
            "n_bytes": texts.lengths,
            "n_tokens": np.where(texts.lengths > 0, totals, 0),
        }
