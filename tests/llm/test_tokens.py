"""Test token counts and ids against the reference tokenizer libraries."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from answerscape.llm.inputs import resolve_tokenizer_path
from answerscape.llm.texts import SegmentCache, Texts
from answerscape.llm.token_counts import MergeRules, TokenCounter, count_tokens
from answerscape.llm.token_ids import Encoder
from tests.llm.helpers import documents, sort_rows, get_physical_plan, make_text

MODEL = "piece_bpe_32k.model"

TEXT_FRAGMENTS = [
    *" \n\r\t\0.,'\";)é▁😀中\u00a0\u2003\u0085\x1c0189",
    "  ",
    "the",
    "ing",
    "'s",
    "'ll",
    "aa",
]
TEXT_FRAGMENTS += ["<s>", "<0x41>", "<|endoftext|>"]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=5
)


@cache
def counters():
    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL))
    return TokenCounter(MergeRules.read(resolve_tokenizer_path(MODEL))), reference


@cache
def encoders(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(edge_case_texts)
@settings(max_examples=400, deadline=None)
def test_token_counts_match_sentencepiece(texts):
    counter, reference = counters()
    actual = counter(Texts.of(pa.array(texts, pa.string())))["n_tokens"]
    assert actual.tolist() == [len(reference.encode(text)) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(edge_case_texts)
@settings(max_examples=400, deadline=None)
def test_segmented_encoding_matches_full_text_encoding(name, texts):
    encoder, reference = encoders(name)
    ids, offsets = encoder(Texts.of(pa.array(texts, pa.string())))
    actual = [part.tolist() for part in np.split(ids, offsets)[1:-1]]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_resets_when_full_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr(SegmentCache, "MAX_BYTES", 40)
    cache_misses = []

    def compute_lengths(segments):
        cache_misses.extend(segments)
        return list(map(len, segments))

    segment_cache = SegmentCache(compute_lengths, pa.int64())
    for segments in (["a", "bb", "a"], ["bb", "ccc"], ["ccc", "a"]):
        assert segment_cache(Texts.of(pa.array(segments))).tolist() == list(
            map(len, segments)
        )
    assert cache_misses == ["a", "bb", "ccc", "ccc", "a"]


def test_counts_tokens_for_every_row_without_shuffle(spark):
    texts = [
        None,
        "",
        " ",
        "a" * 100_000,
        " " * 1000,
        make_text(1, 60_000),
        "𝔘 ünï <s>",
        "𝔘 ünï <s>",
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    counts_df = count_tokens(docs_df, resolve_tokenizer_path(MODEL))
    assert sort_rows(
        counts_df.select("text", "n_bytes", "n_tokens").collect()
    ) == sort_rows(
        (text, len((text or "").encode()), len(counters()[1].encode(text or "")))
        for text in texts
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input(spark):
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(MODEL)).collect()
        == []
    )
