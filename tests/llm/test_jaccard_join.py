"""Test the Jaccard join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from answerscape.llm.components import connected_components
from answerscape.llm.jaccard_join import (
    drop_near_duplicates,
    link_counts,
    cluster_near_duplicates,
    find_similar_pairs,
)
from answerscape.llm.shingles import SimilarityConfig
from answerscape.llm.signature_tree import find_similar_sets
from tests.llm.helpers import (
    documents,
    edited,
    sort_rows,
    get_component_min_ids,
    make_text,
)

small_sets = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=30)


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_edges_by_brute_force(sets, threshold_percent):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]


def make_corpus():
    base = make_text(1, 150)
    boilerplate = make_text(2, 80)
    chain_words = make_text(3, 500).split(" ")
    texts = [make_text(seed, 60) for seed in range(100, 130)]
    texts += [edited(base, seed, seed % 6) for seed in range(90)]
    texts += [f"{boilerplate} {make_text(seed, seed % 40)}" for seed in range(200, 260)]
    # A chain in which only adjacent texts match, and nested sets of 100, 80 and 79 shingles.
    texts += [" ".join(chain_words[i : i + 104]) for i in range(0, 390, 10)]
    texts += [make_text(4, 104), make_text(4, 84), make_text(5, 104), make_text(5, 83)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE\r\n",
        "a b",
        "b a",
        "a\vB",
        "É",
        "é",
        "a\u00a0b",
    ]
    texts += [
        "la " * 50,
        "la " * 5,
        "la " * 4,
        make_text(6, 30_000),
        edited(make_text(6, 30_000), 0, 99),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        *rows[:5],
        (3, make_text(7, 30)),
        (None, base),
        (None, make_text(8, 9)),
        (None, None),
    ]


@given(small_sets, st.integers(1, 100))
@settings(deadline=None)
def test_dual_tree_traversal_does_not_prune_similar_pairs(sets, threshold_percent):
    indices = np.arange(len(sets))
    actual = find_similar_sets(
        [np.array(list(tokens)) for tokens in sets], indices, indices, threshold_percent
    )
    assert sorted((a, b, overlap) for a, b, overlap in zip(*actual) if a < b) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in find_edges_by_brute_force(sets, threshold_percent)
    ]


@pytest.mark.parametrize(
    "similarity, tile",
    [
        (SimilarityConfig(), 400_000),
        (SimilarityConfig(), 8000),
        (SimilarityConfig(2, 55), 30_000),
    ],
)
def test_clusters_match_brute_force_regardless_of_tile_size(spark, similarity, tile):
    ids, texts = zip(*make_corpus())
    sets = [shingles(text, similarity.words) for text in texts]
    cluster_ids = get_component_min_ids(
        ids, find_edges_by_brute_force(sets, similarity.percent)
    )
    actual = cluster_near_duplicates(
        documents(spark, make_corpus()), similarity, tile
    ).collect()
    assert sort_rows(actual) == sort_rows(zip(ids, map(len, sets), cluster_ids))


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = list(dict.fromkeys(text for _, text in make_corpus()))
    sets = [shingles(text, 5) for text in texts]
    actual = find_similar_pairs(
        documents(spark, enumerate(texts * 2)), tile_shingles=20_000
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in find_edges_by_brute_force(sets, 80)
    ]


def test_counts_edges_for_every_row_including_exact_duplicates(spark):
    rows = make_corpus()
    edges = find_edges_by_brute_force([shingles(text, 5) for _, text in rows], 80)
    degrees = Counter(node for edge in edges for node in edge)

    def get_min_doc_id(target_text):
        return min(
            {n for n, text in rows if (text or "") == (target_text or "")} - {None},
            default=None,
        )

    actual = link_counts(documents(spark, rows), tile_shingles=20_000).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, get_min_doc_id(text), degrees[i])
        for i, (doc_id, text) in enumerate(rows)
    )
    assert link_counts(documents(spark, [])).count() == 0


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base, other = make_text(1, 200), make_text(2, 50)
    expected_rows = [(2, edited(base, 1, 1)), (4, other), (4, make_text(3, 50))]
    expected_rows += [(6, None), (7, ""), (None, "a")]
    duplicate_rows = [
        (5, base),
        (None, base),
        (4, other),
        (6, None),
        (9, other.upper()),
    ]
    docs_df = documents(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        documents(spark, expected_rows).collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "alone")]])
def test_no_similar_pairs(spark, rows):
    actual = cluster_near_duplicates(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [(n, int(bool(text)), n) for n, text in rows]


def test_long_chain_in_random_order_forms_one_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (900, 901)], "node long, other long"
    )
    expected = {node: 0 for node in range(1, 300)} | {901: 900}
    assert dict(connected_components(edges_df).collect()) == expected
