"""Tests for sample sizes, uniformity and reproducibility in sampling and centroid seeding."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import desc

from answerscape.errors import DataQualityError
from answerscape.operators import sampling, seeding
from answerscape.operators.points import Histogram
from answerscape.queries import samples
from tests import brute_force
from tests.helpers import (
    inject_task_failures,
    group_by_key,
    make_histogram,
    make_points,
    rows,
)


def count_points_by_language(truth):
    return Counter(truth.languages[x // brute_force.SPREAD] for x, _ in truth.values)


def assert_points_in_source(truth, sample):
    for language, qid, x, y in sample:
        assert truth.points[qid] == (x, y)
        assert truth.languages[x // brute_force.SPREAD] == language


def assert_uniform(counts, num_outcomes):
    """Assert that the counts are consistent with a uniform distribution (chi-square test)."""
    expected = sum(counts.values()) / num_outcomes
    assert len(counts) == num_outcomes
    chi_square = sum((count - expected) ** 2 / expected for count in counts.values())
    assert chi_square < num_outcomes + 5 * (2 * num_outcomes) ** 0.5


def test_stratified_sample_returns_45_distinct_questions_per_eligible_language(
    spark, truth
):
    sample = samples.stratified_sample(spark, truth.folder).collect()
    eligible_languages = [
        language
        for language, size in count_points_by_language(truth).items()
        if size >= 45
    ]
    assert {(row.language, row.draw) for row in sample} == set(
        product(eligible_languages, range(45))
    )
    assert (
        len({row.qid for row in sample}) == len(sample) == 45 * len(eligible_languages)
    )
    assert_points_in_source(
        truth, [(row.language, row.qid, row.x, row.y) for row in sample]
    )


def test_minority_languages_are_oversampled_to_mean_size(spark, truth):
    sample = samples.stratified_oversample(spark, truth.folder).collect()
    mean_size = len(truth.values) // len(truth.languages)
    minority_languages = sorted(
        language
        for language, size in count_points_by_language(truth).items()
        if size < mean_size
    )
    assert sorted(row[:2] for row in sample) == list(
        product(minority_languages, range(mean_size))
    )
    assert_points_in_source(
        truth, [(row.language, row.qid, row.x, row.y) for row in sample]
    )


def test_seeding_returns_45_centroids_per_language(spark, truth):
    centroids = sorted(samples.seed_centroids(spark, truth.folder).collect())
    assert [(row.slot, row.language) for row in centroids] == [
        (slot, truth.languages[slot // 45]) for slot in range(45 * len(truth.languages))
    ]
    assert_points_in_source(
        truth, [(row.language, row.qid, row.cx, row.cy) for row in centroids]
    )
    for language, language_centroids in group_by_key(centroids, "language").items():
        if count_points_by_language(truth)[language] >= 45:
            assert len({row.qid for row in language_centroids}) == 45


def test_stratified_sample_returns_all_points_when_stratum_equals_sample_size(spark):
    points_df = make_points(spark, [(0, 1), (0, 1), (0, 2), (1, 3), (1, 4)])
    assert rows(sampling.stratified_sample(points_df, 3), "qid") == [(0,), (1,), (2,)]


def test_seeding_rejects_indivisible_k_and_languages_without_points(spark):
    points_df = make_points(spark, [(0, 1), (2, 1)])
    with pytest.raises(
        ValueError, match="10 centres are no positive multiple of 3 languages"
    ):
        seeding.seed_centroids(points_df, ["A", "B", "C"], 10)
    with pytest.raises(DataQualityError, match="no points for language: B"):
        seeding.seed_centroids(points_df, ["A", "B", "C"], 9)


def test_sampling_is_uniform(spark):
    points_df = make_points(
        spark, [(index, y) for index in range(2000) for y in range(20)]
    )
    assert_uniform(Counter(rows(sampling.stratified_sample(points_df, 5), "y")), 20)


@pytest.mark.parametrize(
    "rows_per_bucket", [1_000_000, 40], ids=["one bucket", "many buckets"]
)
def test_oversampling_is_uniform(spark, rows_per_bucket):
    points_df = make_points(spark, [*((0, y) for y in range(30)), *[(1, 0)] * 11_970])
    sample = sampling.stratified_oversample(
        points_df, 2, rows_per_bucket=rows_per_bucket
    ).collect()
    assert sorted(row.draw for row in sample) == list(range(6000))
    assert_uniform(Counter(row.y for row in sample), 30)


@pytest.mark.parametrize("k", [4, 25], ids=["without replacement", "with replacement"])
def test_histogram_seeding_weights_values_by_frequency(spark, k):
    values = [(0, 0)] * 7 + [(0, 5)] * 2 + [(0, 9)]
    requests = [seeding.SeedingRequest(str(seed), k, seed) for seed in range(1500)]
    models = seeding.sample_initial_models(make_histogram(spark, values), requests)
    initial_centroids = [list(map(tuple, model.centres.tolist())) for model in models]
    assert all(
        brute_force.is_standard_start(centroids, values, 1, k)
        for centroids in initial_centroids
    )
    counts = Counter(y for centroids in initial_centroids for _, y in centroids)
    proportions = {y: count / counts.total() for y, count in counts.items()}
    assert proportions == pytest.approx({0: 0.7, 5: 0.2, 9: 0.1}, abs=0.02)


def test_samples_depend_on_seed_but_not_on_row_order_or_retries(spark):
    def collect_samples(points_df, seed):
        (initial_model,) = seeding.sample_initial_models(
            Histogram.of_points(points_df), [seeding.SeedingRequest("a", 9, seed)]
        )
        return (
            rows(sampling.stratified_sample(points_df, 9, seed)),
            rows(sampling.stratified_oversample(points_df, 2, seed)),
            rows(seeding.seed_centroids(points_df, ["A", "B"], 18, seed)),
            initial_model.centres.tolist(),
        )

    points_df = make_points(
        spark, [*((0, y) for y in range(200)), *((1, y) for y in range(6))]
    )
    baseline = collect_samples(points_df, 1)
    assert (
        collect_samples(points_df.repartition(7).sortWithinPartitions(desc("qid")), 1)
        == baseline
    )
    assert collect_samples(inject_task_failures(points_df, attempts=1), 1) == baseline
    assert all(
        reseeded != original
        for reseeded, original in zip(collect_samples(points_df, 2), baseline)
    )
