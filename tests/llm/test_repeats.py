"""Test suffix-array deduplication and maximal repeats against brute-force implementations."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from answerscape.llm.anchors import AnchorRuns
from answerscape.llm.repeats import ShardingConfig, remove_repeats, find_repeat_groups
from answerscape.llm.suffix_array import SuffixArray
from answerscape.llm.texts import Texts
from tests.llm.helpers import documents, edited, sort_rows, get_physical_plan, make_text

small_texts = st.lists(
    st.text("ab\0", max_size=24).map(str.encode), min_size=1, max_size=4
)


def remove_by_brute_force(rows, width):
    seen, result = set(), []
    distinct_docs = {(doc_id, (text or "").encode()) for doc_id, text in rows}
    for doc_id, data in sorted(distinct_docs, key=lambda doc: (doc[0] is None, doc[0])):
        mask = [False] * (len(data) + 1)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                mask[start : start + width] = [True] * width
            seen.add(data[start : start + width])
        boundaries = [i for i in range(len(mask)) if mask[i] != mask[i - 1]]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        spans = list(zip(boundaries[::2], boundaries[1::2]))
        result.append((doc_id, len(data), spans, kept_bytes))
    return sort_rows(result)


def removed(spark, rows, *args):
    cleaned = remove_repeats(documents(spark, rows), *args).collect()
    return sort_rows(
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in cleaned
    )


def maximal_repeats(texts, width):
    """Return the length and occurrences of each maximal repeat of at least `width` bytes.

    A repeat is maximal if both the preceding and the following byte vary across its occurrences.
    """
    occurrences_by_substring = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + width, len(text) + 1):
                occurrences_by_substring[text[start:end]].append((text_index, start))
    return {
        (len(substring), frozenset(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len({texts[i][:offset][-1:] or i for i, offset in occurrences}) > 1
        and len(
            {texts[i][offset + len(substring) :][:1] or i for i, offset in occurrences}
        )
        > 1
    }


def make_corpus():
    passage = make_text(1, 60)
    base = make_text(2, 300)
    texts = [make_text(seed, 80) for seed in range(10, 30)]
    texts += [
        f"{make_text(seed, 30)} {passage} {make_text(-seed, 9)}é"
        for seed in range(30, 60)
    ]
    texts += [edited(base, seed, 3) for seed in range(30)] + [base] * 5
    texts += [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "ab" * 400,
        "é€😀" * 60,
        passage * 3,
    ]
    texts += [
        base[:99],
        base[5:105],
        make_text(3, 20)[:60],
        make_text(3, 20)[60:],
        make_text(3, 20),
    ]
    texts += [
        make_text(4, 12_000),
        "start " + edited(make_text(4, 12_000), 1, 20),
        "na " * 20_000,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    return [*rows, *rows[:7], (None, base), (None, None)]


@given(small_texts, st.integers(1, 10))
@settings(max_examples=300, deadline=None)
def test_maximal_repeats_match_brute_force(texts, width):
    passages = Texts.of(pa.array(texts))
    suffix_array = SuffixArray(passages, width)
    actual = []
    for repeat in suffix_array.maximal_repeats():
        positions = suffix_array.suffixes[repeat.first : repeat.stop]
        text_indices = passages.text_at(positions)
        occurrences = zip(text_indices, positions - passages.offsets[text_indices])
        actual.append((repeat.length, frozenset(occurrences)))
    assert len(actual) == len(set(actual))
    assert set(actual) == maximal_repeats(texts, width)


@given(small_texts, st.integers(1, 12), st.integers(1, 12))
@settings(deadline=None)
def test_each_window_has_one_anchor_shared_by_equal_windows(texts, width, ngram_size):
    runs = AnchorRuns.of(Texts.of(pa.array(texts)), width, min(ngram_size, width))
    anchors, window_count = {}, 0
    for text_index, start, windows, anchor in zip(
        runs.text, runs.start, runs.windows, runs.anchor
    ):
        for offset in range(start, start + windows):
            assert (
                anchors.setdefault(texts[text_index][offset : offset + width], anchor)
                == anchor
            )
            window_count += 1
    assert window_count == sum(max(len(text) - width + 1, 0) for text in texts)


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), ShardingConfig(40, 3), ShardingConfig(4, 1000)]
)
def test_deduplication_matches_brute_force_regardless_of_sharding(spark, sharding):
    assert removed(spark, make_corpus(), 100, sharding) == remove_by_brute_force(
        make_corpus(), 100
    )


def test_deduplicates_short_windows_over_small_alphabet(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(40)]
    assert removed(
        spark, rows, 12, ShardingConfig(anchors=100)
    ) == remove_by_brute_force(rows, 12)


def test_deduplicates_across_texts_with_same_doc_id(spark):
    shared = make_text(5, 40)
    cleaned_texts = [
        row[-1] for row in removed(spark, [(1, f"<{shared}>"), (1, f"({shared})")])
    ]
    assert sorted(map(len, cleaned_texts)) == [2, len(shared) + 2]


def test_nested_repeat_groups_each_list_all_occurrences(spark):
    core, tail = make_text(6, 40), make_text(7, 30)
    rows = [
        (1, f"a{core}{tail}1"),
        (2, f"bb{core}{tail}2"),
        (3, f"{core}3"),
        (4, make_text(8, 50)),
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(documents(spark, rows)).collect():
        groups[row.repeat_id, row.length].add((row.doc_id, row.start))
    texts = dict(rows)
    for (_, length), occurrences in groups.items():
        assert (
            len(
                {texts[doc_id][start : start + length] for doc_id, start in occurrences}
            )
            == 1
        )
    occurrences_by_length = {
        length: occurrences for (_, length), occurrences in groups.items()
    }
    assert occurrences_by_length[len(core)] == {(1, 1), (2, 2), (3, 0)}
    assert any(
        {doc_id for doc_id, _ in occurrences} == {1, 2}
        for occurrences in groups.values()
    )


def test_text_shuffle_is_reused_after_column_pruning(spark, sample_tables):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    cleaned_df = remove_repeats(docs_df).select("kept")
    cleaned_df.collect()
    assert "ReusedExchange" in get_physical_plan(cleaned_df)


def test_empty_input(spark):
    assert removed(spark, []) == []
