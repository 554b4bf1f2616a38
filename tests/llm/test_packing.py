"""Test sequence packing plans and the round trip between documents and packed sequences."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from answerscape.llm.inputs import resolve_tokenizer_path
from answerscape.llm.packing import assemble_sequences, tokenise_and_split, pack_pieces
from answerscape.llm.packing_plan import plan_sequences
from tests.llm.helpers import documents, make_text

TOKENIZER, END = "byte_bpe_50k.json", 2


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6) | st.integers(1, 10**12)))
@settings(max_examples=300, deadline=None)
def test_plan_packs_each_piece_once_and_leaves_at_most_one_sequence_half_empty(counts):
    patterns = plan_sequences(counts, 40)
    packed_counts = Counter()
    for lengths, repeats in patterns:
        assert repeats > 0 and 0 < sum(lengths) <= 40
        for length in lengths:
            packed_counts[length] += repeats
    assert packed_counts == counts
    assert sum(repeats for lengths, repeats in patterns if sum(lengths) <= 20) <= 1


@pytest.mark.parametrize(
    "counts, expected",
    [
        ({70: 5, 30: 3}, [((70, 30), 3), ((70,), 2)]),
        ({50: 5}, [((50, 50), 2), ((50,), 1)]),
        # Plain best-fit would pack (40, 40) and (32, 32, 32), which requires more sequences.
        ({40: 6, 30: 12}, [((40, 30, 30), 6)]),
        ({32: 6, 26: 6, 21: 12}, [((32, 26, 21, 21), 6)]),
    ],
)
def test_plan_prefers_exact_fits_when_available(counts, expected):
    assert plan_sequences(counts, 100) == expected


def test_large_plan_is_close_to_lower_bound():
    rng = random.Random(0)
    counts = Counter(
        min(int(rng.lognormvariate(5.5, 0.8)) + 1, 1024) for _ in range(100_000)
    )
    num_sequences = sum(repeats for _, repeats in plan_sequences(counts, 1024))
    assert (
        num_sequences
        <= 1.002 * sum(length * count for length, count in counts.items()) / 1024
    )


@pytest.mark.parametrize("capacity", [16, 1024])
def test_packing_round_trips_every_document(spark, capacity):
    texts = [
        None,
        "",
        " a" * (capacity - 1),
        " a" * capacity,
        " a" * (2 * capacity - 1),
    ]
    texts += [
        make_text(0, 9000),
        "é😀<|endoftext|>",
        *(make_text(n, 5 * n) for n in range(40)),
    ]
    texts_by_id = dict(enumerate(texts)) | {None: "no id"}
    rows = [*texts_by_id.items(), *[(9, texts_by_id[9])] * 30]
    pieces_df = tokenise_and_split(
        documents(spark, rows), resolve_tokenizer_path(TOKENIZER), END, capacity, True
    )
    packed_df = pack_pieces(pieces_df, capacity)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) <= capacity

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        for piece, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            expected[doc_id, piece, start, tuple(ids[start:end])] += 1
    actual, positions = Counter(), set()
    for row in packed_df.collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        actual[row.doc_id, row.piece, row.start, tuple(ids)] += 1
        positions.add((row.sequence_id, row.offset))
    assert actual == expected and len(positions) == expected.total()


def test_no_documents(spark):
    pieces_df = tokenise_and_split(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER), END
    )
    assert pack_pieces(pieces_df).count() == 0
