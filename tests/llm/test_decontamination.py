"""Test block-max WAND against brute-force scoring, and detection of injected benchmark items."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from answerscape.llm.arrays import mix, lengths_to_offsets
from answerscape.llm.bm25 import Bm25Index
from answerscape.llm.decontamination import drop_contaminated, find_leaks
from answerscape.llm.texts import Terms
from tests.llm.helpers import documents, edited, sort_rows, get_physical_plan, make_text

# The benchmark is synthetic test data.
QUESTION = "Which river flows through the old harbour town of Velmora?"
BENCHMARK_ITEMS = [
    (1, f"{QUESTION} Answer: the Quill"),
    (2, make_text(1, 40)),
    (3, make_text(2, 400)),
    (4, "北方的河流在冬天结冰了吗"),
    (5, "too short"),
    (6, None),
    (None, make_text(3, 20)),
    (2, make_text(1, 40)),
    *((n, make_text(n, 30)) for n in range(10, 60)),
]
CONTAMINATED_TEXTS = {
    f"{make_text(100, 90)} {QUESTION} It is the Quill. {make_text(101, 50)}": [1],
    "WHICH RIVER—flows through\nthe “old harbour town” of Velmora": [1],
    f"{make_text(102, 40_000)} {make_text(1, 40)}": [2],
    f"{edited(make_text(1, 40), 0, 3)} {make_text(103, 70)} {make_text(2, 400)}": [
        2,
        3,
    ],
    " ".join(make_text(2, 400).split()[100:140]): [3],
    "他问：北方的河流在冬天结冰了吗？": [4],
    make_text(3, 20): [None],
    **{
        f"{make_text(104, n)} {make_text(1, 40)} {make_text(105, 99)}": [2]
        for n in range(20, 135, 7)
    },
}
CLEAN_TEXTS = [
    None,
    "",
    "?!",
    "too short",
    "The Quill flows through a town.",
    " ".join(sorted(make_text(1, 40).split())),
    f"{make_text(1, 6)} {make_text(106, 200)}",
    *(make_text(seed, 300) for seed in range(200, 220)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, "item_id long, text string")


def brute_force_bm25_scores(entries, query):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry in entries:
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            for term, term_freq in Counter(entry).items()
        }
        yield sum(weights.get(term, 0) for term in query) / sum(weights.values())


@pytest.mark.parametrize("block_postings", [1, 3, 16])
@pytest.mark.parametrize("min_score", [0.013, 0.31, 0.77])
def test_wand_retrieves_exactly_the_entries_above_the_threshold(
    block_postings, min_score
):
    rng = random.Random(block_postings)
    zipf = [1 / rank for rank in range(1, 81)]
    entries = [rng.choices(range(80), zipf, k=rng.randint(1, 15)) for _ in range(120)]
    queries = [
        set(rng.choices(range(80), zipf, k=rng.randint(0, 40))) for _ in range(40)
    ]

    def hash_terms(term_lists):
        terms = np.array([term for terms in term_lists for term in terms], np.uint64)
        return Terms(
            mix(terms), lengths_to_offsets([len(terms) for terms in term_lists])
        )

    index = Bm25Index(hash_terms(entries), block_postings)
    query_terms = hash_terms(queries)
    positions, term_ids = index.terms.find(query_terms.hashes)
    query_ids, entry_ids, scores = index.search(
        query_terms.owners[positions], term_ids, min_score
    )
    expected = {
        (q, e): score
        for q, terms in enumerate(queries)
        for e, score in enumerate(brute_force_bm25_scores(entries, terms))
        if score >= min_score
    }
    assert len(scores) == len(expected)
    assert dict(zip(zip(query_ids, entry_ids), scores)) == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 6000])
def test_detects_injected_items_without_flagging_clean_texts(spark, max_index_bytes):
    docs_df = documents(
        spark, [(None, text) for text in [*CONTAMINATED_TEXTS, *CLEAN_TEXTS]]
    )
    actual = find_leaks(
        docs_df, benchmark(spark), max_index_bytes=max_index_bytes
    ).collect()
    assert {
        row.text: [leak.item_id for leak in row.leaks] for row in actual
    } == CONTAMINATED_TEXTS | {text: [] for text in CLEAN_TEXTS}


@pytest.mark.parametrize("items, max_index_bytes", [(40, 3000), (2, 100)])
def test_index_sharding_preserves_scores(spark, items, max_index_bytes):
    template = "Choose the best of the following"
    texts = [f"{template} {make_text(n, 10 + 3 * n)}" for n in range(items)]
    docs_df = documents(
        spark, [(n, edited(text, n, 1)) for n, text in enumerate(texts)]
    )
    benchmark_df = benchmark(
        spark, [*enumerate(texts), (None, None), (99, "too short")]
    )
    unsharded, sharded = (
        dict(
            find_leaks(docs_df, benchmark_df, max_index_bytes=size)
            .select("doc_id", "leaks")
            .collect()
        )
        for size in (1 << 20, max_index_bytes)
    )
    assert all(unsharded.values()) and sharded == unsharded


def test_reports_question_and_answer_overlap_separately(spark):
    docs_df = documents(
        spark, [(1, f"{QUESTION} The Quill."), (2, f"{QUESTION} Nobody knows.")]
    )
    leaks_df = find_leaks(docs_df, benchmark(spark))
    assert {row.doc_id: row.leaks[0][2:] for row in leaks_df.collect()} == {
        1: (1, 1),
        2: (1, 0),
    }
    assert "Exchange" not in get_physical_plan(leaks_df)


def test_preserves_clean_rows_including_duplicates(spark):
    clean_rows = [(1, text) for text in CLEAN_TEXTS] * 2
    decontaminated_df = drop_contaminated(
        documents(spark, clean_rows + list(enumerate(CONTAMINATED_TEXTS))),
        benchmark(spark),
    )
    assert sort_rows(decontaminated_df.collect()) == sort_rows(
        documents(spark, clean_rows).collect()
    )


def test_empty_tables(spark):
    assert drop_contaminated(documents(spark, []), benchmark(spark)).count() == 0
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )
