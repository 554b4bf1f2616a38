"""Test that approximate results stay within their stated error bounds."""

from collections import Counter

import pytest

from answerscape.operators.sampling import sample_threads
from answerscape.operators.sketches import (
    estimate_distinct_counts,
    estimate_hot_threads,
)
from answerscape.queries import samples
from tests import brute_force
from tests.helpers import sort_rows, make_postings, rows
from tests.made_up import answer, awkward_tables, question


def get_initial_clusters(truth):
    """Return the scores assigned to each initial centre of the default model, keyed by slot."""
    slots, centres = zip(*truth.default_start.items())
    clusters = brute_force.clusters(truth.values, centres)
    return {slots[index]: [y for _, y in values] for index, values in clusters.items()}


def assert_hot_threads(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        qid for qid, count in exact_counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    for qid, estimate in estimates.items():
        assert exact_counts[qid] >= 0.0005 * total
        assert abs(estimate - exact_counts[qid]) <= 0.0005 * total


def test_distinct_counts_are_within_five_percent(spark, truth):
    posts_by_kind = {"all": truth.posts}
    for post in truth.posts:
        kind = {1: "question", 2: "answer"}.get(post.posting_type, "other")
        posts_by_kind.setdefault(kind, []).append(post)
    estimates = samples.approx_distinct_counts(spark, truth.folder).collect()
    assert sorted(row.kind for row in estimates) == sorted(posts_by_kind)
    for kind, row_count, *approx_counts in estimates:
        columns = zip(
            *((post.id, post.parent_id, post.tag) for post in posts_by_kind[kind])
        )
        exact_counts = [len(set(values) - {None}) for values in columns]
        assert row_count == len(posts_by_kind[kind])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_distinct_counts_include_empty_tags_and_exclude_nulls(spark):
    df = make_postings(spark, [question(1, ""), question(1, None)])
    assert rows(estimate_distinct_counts(df)) == [
        ("all", 2, 1, 0, 1),
        ("question", 2, 1, 0, 1),
    ]
    assert rows(estimate_distinct_counts(make_postings(spark, []))) == [
        ("all", 0, 0, 0, 0)
    ]


def test_finds_all_hot_threads(spark, truth):
    answers = (post for post in truth.posts if post.posting_type == 2)
    counts = Counter(post.parent_id for post in answers if post.parent_id is not None)
    assert_hot_threads(
        dict(samples.approx_hot_threads(spark, truth.folder).collect()), counts
    )


@pytest.mark.parametrize("tasks", [1, 8])
@pytest.mark.parametrize("total", [3000, 200_000])
def test_finds_hot_threads_sparsely_distributed_across_batches(spark, total, tasks):
    parent_ids = list(range(total))
    for qid, stride in ((-1, 1000), (-2, 1500), (-3, 2100), (-4, 9000)):
        parent_ids[-qid::stride] = [qid] * len(parent_ids[-qid::stride])
    postings_df = make_postings(
        spark, [answer(i, qid) for i, qid in enumerate(parent_ids)]
    )
    estimates_df = estimate_hot_threads(postings_df.repartition(tasks))
    assert_hot_threads(dict(estimates_df.collect()), Counter(parent_ids))


def test_quantile_rank_error_is_within_half_a_percent(spark, truth):
    clusters = get_initial_clusters(truth)
    estimates = samples.approx_cluster_quantiles(spark, truth.folder).collect()
    assert sorted(row.slot for row in estimates) == sorted(clusters)
    for slot, size, *quantiles in estimates:
        scores = clusters[slot]
        assert size == len(scores)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in scores
            assert sum(y <= estimate for y in scores) >= (probability - 0.005) * size
            assert sum(y < estimate for y in scores) <= (probability + 0.005) * size


def test_estimated_cluster_sizes_are_within_tolerance(spark, truth):
    sizes = Counter(
        {slot: len(scores) for slot, scores in get_initial_clusters(truth).items()}
    )
    estimates = samples.sampled_cluster_sizes(spark, truth.folder).collect()
    assert sorted(row.slot for row in estimates) == list(truth.default_start)
    comparisons = [
        (row.sampled, row.estimated_size, sizes[row.slot]) for row in estimates
    ]
    for sample_size, estimate, exact_size in (
        *comparisons,
        map(sum, zip(*comparisons)),
    ):
        assert sample_size <= exact_size
        assert estimate == 10 * sample_size
        assert abs(estimate - exact_size) <= 15 * exact_size**0.5 + 30


def test_sampling_preserves_complete_threads(spark):
    posts = awkward_tables()["postings"]
    all_threads = brute_force.threads(posts)
    sample = brute_force.threads(
        sample_threads(make_postings(spark, posts), 0.5).collect()
    )
    assert 0.3 < len(sample) / len(all_threads) < 0.7
    for qid, thread in sample.items():
        assert thread.question == all_threads[qid].question
        assert sort_rows(thread.answers) == sort_rows(all_threads[qid].answers)
