"""Test the subspace join against brute-force pairwise cosine similarity."""

import math
from itertools import combinations

import numpy as np
import pytest

from answerscape.llm.cliques import Cliques
from answerscape.llm.embedding_join import cluster_embeddings
from answerscape.llm.subspaces import Subspaces
from tests.llm.helpers import documents, sort_rows, get_component_min_ids

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def deduplicate_by_brute_force(rows, min_cosine):
    def normalise(vector):
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)

    ids = [row[0] for row in rows]
    unit_vectors = [normalise(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= min_cosine
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    cluster_ids = get_component_min_ids(ids, edges)
    return sort_rows((*row, row[0] == row[2]) for row in zip(ids, degrees, cluster_ids))


def make_vectors(dimensions):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(40, dimensions))
    # This noise level puts many pairs on either side of the threshold. One cluster has a third of the rows.
    samples = (
        centres[[0] * 130 + list(range(40)) * 6]
        + rng.normal(size=(370, dimensions)) * 0.22
    )
    vectors = (samples * rng.uniform(0.1, 9, (370, 1))).tolist()
    first = vectors[0]
    vectors += [first, first, [-x for x in first], [x * 1e200 for x in first]]
    vectors += [[x * 1e-200 for x in first], first[:-1], [2 * x for x in first[:-1]]]
    vectors += [first * 3, vectors[1] * 3, np.eye(dimensions)[0].tolist()]
    invalid_vectors = [None, [], [0.0] * dimensions] + [
        [x, *first[1:]] for x in (None, math.nan, math.inf)
    ]
    rows = list(enumerate(vectors + invalid_vectors * 2))[::-1]
    return [*rows, rows[-1], (5, vectors[200]), (None, first), (None, None)]


@pytest.mark.parametrize(
    "dimensions, min_cosine, cell_rows",
    [(64, 0.95, 8192), (64, 0.95, 12), (21, 0.93, 40)],
)
def test_degrees_and_clusters_match_brute_force(
    spark, dimensions, min_cosine, cell_rows
):
    rows = make_vectors(dimensions)
    clusters_df = cluster_embeddings(
        documents(spark, rows, EMBEDDINGS_SCHEMA), min_cosine, cell_rows
    )
    assert sort_rows(clusters_df.collect()) == deduplicate_by_brute_force(
        rows, min_cosine
    )


@pytest.mark.parametrize("min_cosine", [0.5, 0.95])
def test_range_join_returns_each_pair_within_distance_threshold_once(min_cosine):
    subspaces = Subspaces(16, min_cosine)
    rng = np.random.default_rng(0)
    points = subspaces.project(
        rng.normal(size=(3500, 16))[[0] * 300 + list(range(3500))]
    )[0]
    left = np.arange(900)
    right = np.arange(200, len(points))
    actual = np.concatenate(
        [*map(np.column_stack, subspaces.range_join(points, left, right))]
    )
    squared_distances = (
        np.square(points[right] - points[row]).sum(axis=1) for row in left
    )
    expected = np.argwhere([row <= subspaces.budget for row in squared_distances]) + [
        0,
        right[0],
    ]
    assert sorted(actual.tolist()) == expected.tolist()


def test_dense_clusters_with_outliers_match_brute_force(spark):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(400, 32)) * rng.uniform(0.02, 0.35, (400, 1))
    vectors = rng.normal(size=(2, 32))[np.arange(400) % 3 // 2] + noise
    assert 100 < (Cliques.fit(vectors, 0.95).of(vectors) >= 0).sum() < 300
    rows = list(enumerate(vectors.tolist() * 2))
    clusters_df = cluster_embeddings(
        documents(spark, rows, EMBEDDINGS_SCHEMA), cell_rows=30
    )
    assert sort_rows(clusters_df.collect()) == deduplicate_by_brute_force(rows, 0.95)


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [1.0, 1.0, 1.0, 1.0]),
        (3, [1.0, -1.0, -1.0, -1.001]),
    ]
    actual = cluster_embeddings(
        documents(spark, rows, EMBEDDINGS_SCHEMA), 0.5
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [1.0]), (3, [1.0])]])
def test_fewer_than_two_distinct_vectors(spark, rows):
    actual = cluster_embeddings(documents(spark, rows, EMBEDDINGS_SCHEMA)).collect()
    assert sort_rows(actual) == deduplicate_by_brute_force(rows, 0.95)
