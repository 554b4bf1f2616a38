"""Property checks for model variants that have no single expected result."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from answerscape import schemas
from answerscape.bounded import create_local_df
from answerscape.errors import ConvergenceError
from answerscape.operators.kmeans import fit, fit_all
from answerscape.operators.minibatch import fit_minibatch, sample_nested_batches
from answerscape.operators.mixture import fit_score_mixtures
from answerscape.operators.points import Histogram
from answerscape.operators.shapes import ShapeModel, fit_shapes, compute_thread_shapes
from answerscape.operators.spread_start import build_greedy_initial_model
from answerscape.operators.stability import compute_cluster_stability, resample_cells
from answerscape.plans.models import cluster_thread_shapes
from answerscape.queries import clusters, tuning, variants
from tests import brute_force
from tests.helpers import (
    group_by_key,
    make_histogram,
    make_model,
    make_postings,
    rows,
    stage_sizes,
)
from tests.made_up import make_scored_threads


def refit_and_verify(slots, points):
    """Assert that a brute-force refit matches ``slots``; return the initial and fitted centres."""
    assert [row.slot for row in slots] == list(range(len(slots)))
    initial_centres = [(row.start_x, row.start_y) for row in slots]
    centres = [(row.cx, row.cy) for row in slots]
    assert brute_force.fit(points, initial_centres).centres == centres
    return initial_centres, centres


def test_best_of_restarts_flags_lowest_sse_of_five_distinct_runs(spark, truth):
    runs = group_by_key(
        sorted(variants.best_of_restarts(spark, truth.folder).collect()), "run_no"
    )
    initialisations, sse_by_run = set(), {}
    for run_no, slots in runs.items():
        initial_centres, centres = refit_and_verify(slots, truth.values)
        assert brute_force.is_standard_start(
            initial_centres, truth.values, len(truth.languages), 45
        )
        initialisations.add(tuple(initial_centres))
        sse_by_run[run_no] = brute_force.sse(truth.values, centres)
    assert len(initialisations) == 5
    best_run = min(sse_by_run, key=sse_by_run.get)
    actual = {
        (row.run_no, row.sse, row.is_best) for slots in runs.values() for row in slots
    }
    assert actual == {
        (run_no, sse_by_run[run_no], run_no == best_run) for run_no in range(1, 6)
    }


def test_greedy_init_sse_does_not_exceed_default_fit(spark, truth):
    slots = sorted(variants.well_spread_fit(spark, truth.folder).collect())
    initial_centres, centres = refit_and_verify(slots, truth.values)
    assert (
        len(set(initial_centres) & set(truth.values))
        == len(initial_centres)
        == min(150, len(set(truth.values)))
    )
    members = brute_force.clusters(truth.values, centres)
    for row in slots:
        cluster_points = members.get(row.slot, [])
        assert (row.size, row.sse) == (
            len(cluster_points),
            brute_force.sse(cluster_points, centres),
        )
    assert sum(row.sse for row in slots) <= brute_force.sse(
        truth.values, truth.default_fit.centres
    )


def test_greedy_init_selects_high_score_outlier_as_centre(spark):
    points = [*[(0, 0)] * 500, *[(0, 1)] * 200, (0, 900), (1, 3)]
    initial_model = build_greedy_initial_model(
        make_histogram(spark, points), "start", 4
    )
    assert initial_model.centres.tolist() == [[0, 0], [0, 1], [0, 900], [50_000, 3]]


def test_greedy_init_keeps_outlier_candidate_with_high_cardinality_scores(spark):
    cells = [*((0, y, 1000) for y in range(32_767)), (0, 2_000_000, 1)]
    histogram = Histogram.of_cells(create_local_df(spark, cells, schemas.CELLS_SCHEMA))
    model = fit(histogram, build_greedy_initial_model(histogram, "start", 150))
    assert model.centres[-1].tolist() == [0, 2_000_000]


def test_greedy_init_minimises_sse_at_each_step(spark):
    scores = np.random.default_rng(3).pareto(0.8, 300).astype(int) % 5000
    points = [(n % 3 * 50_000, y) for n, y in enumerate(scores.tolist())]
    centres = []
    for language_points in group_by_key(points, 0).values():
        centres.append(
            min(
                sorted(language_points),
                key=lambda p: brute_force.sse(language_points, [p]),
            )
        )
    while len(centres) < 25:
        centres.append(
            min(
                sorted(set(points)),
                key=lambda p: brute_force.sse(points, [*centres, p]),
            )
        )
    histogram = make_histogram(spark, [(x // 50_000, y) for x, y in points])
    assert build_greedy_initial_model(
        histogram, "start", 25
    ).centres.tolist() == sorted(map(list, centres))


def test_top_tag_clusters_use_most_frequent_tags_instead_of_languages(spark, truth):
    counts = Counter(
        thread.question.tag for thread in brute_force.threads(truth.posts).values()
    )
    tags = sorted(counts.keys() - {None}, key=lambda tag: (-counts[tag], tag))[:20]
    points = list(brute_force.points(truth.posts, tags).values())
    slots = sorted(variants.top_tag_clusters(spark, truth.folder).collect())
    initial_centres, centres = refit_and_verify(slots, points)
    assert brute_force.is_standard_start(initial_centres, points, len(tags), 45)
    assert [(row.start_tag, row.size, row.median_score) for row in slots] == [
        (tags[slot // 45], size, median)
        for slot, (size, _, _, median) in enumerate(
            brute_force.profiles(points, centres, tags)
        )
    ]


def estimate_mixture_params(values, responsibilities):
    """Yield each component's weight, mean and variance (at least 0.1) from ``responsibilities``."""
    for resp in responsibilities:
        mean = np.average(values, weights=resp)
        yield resp.mean(), mean, max(
            np.average((values - mean) ** 2, weights=resp), 0.1
        )


def compute_weighted_densities(values, mixture):
    return np.array(
        [
            weight
            * np.exp(-((values - mean) ** 2) / variance / 2)
            / np.sqrt(2 * np.pi * variance)
            for weight, mean, variance in mixture
        ]
    )


def log_likelihood(values, mixture):
    return np.log(compute_weighted_densities(values, mixture).sum(axis=0)).mean()


def test_mixtures_converge_and_match_or_exceed_tertile_baseline(spark, truth):
    scores = {
        truth.languages[x // 50_000]: v
        for x, v in group_by_key(truth.values, 0).items()
    }
    actual = group_by_key(
        sorted(variants.score_mixture(spark, truth.folder).collect()), "language"
    )
    assert actual.keys() == {
        language for language, points in scores.items() if len(points) >= 3
    }
    for language, components in actual.items():
        log_scores = np.log1p(sorted(y for _, y in scores[language]))
        mixture = [(row.weight, row.mean, row.variance) for row in components]
        log_lik = log_likelihood(log_scores, mixture)
        assert [
            (row.component, row.points, row.log_likelihood) for row in components
        ] == [
            (component, len(log_scores), pytest.approx(log_lik))
            for component in range(3)
        ]
        weights, means, variances = map(list, zip(*mixture))
        assert sum(weights) == pytest.approx(1)
        assert means == sorted(means)
        assert min(variances) >= 0.1

        responsibilities = compute_weighted_densities(
            log_scores, mixture
        ) / compute_weighted_densities(log_scores, mixture).sum(axis=0)
        assert (
            log_likelihood(
                log_scores, estimate_mixture_params(log_scores, responsibilities)
            )
            < log_lik + 0.001
        )
        indices = np.arange(len(log_scores))
        tertile_masks = [
            np.isin(indices, tertile) for tertile in np.array_split(indices, 3)
        ]
        assert (
            log_lik
            >= log_likelihood(
                log_scores, estimate_mixture_params(log_scores, tertile_masks)
            )
            - 0.001
        )


def test_mixture_does_not_merge_adjacent_high_scores(spark):
    histogram = make_histogram(spark, [(0, y) for y in (10, 20_001, 20_002)])
    (fitted,) = fit_score_mixtures(histogram, components=1).collect()
    assert fitted.variance == pytest.approx(
        np.log1p([10, 20_001, 20_002]).var(), abs=1e-10
    )


def test_fit_raises_convergence_error_at_iteration_limit(spark):
    with pytest.raises(ConvergenceError, match="after 2 passes"):
        fit_score_mixtures(
            make_histogram(spark, [(0, y * y) for y in range(99)]), max_passes=2
        )
    shapes = compute_thread_shapes(
        make_postings(spark, make_scored_threads({"Go": range(500)}))
    )
    with pytest.raises(ConvergenceError, match="after 1 steps"):
        fit_shapes(shapes, max_iter=1)


def get_thread_features(thread):
    answer_ids = {answer.id for answer in thread.answers}
    return thread.question.score, brute_force.high_score(thread), len(answer_ids)


def test_thread_shape_clusters_converge(spark, truth):
    labelled = variants.thread_shape_clusters(spark, truth.folder).collect()
    threads = brute_force.threads(truth.posts)
    assert sorted(row.qid for row in labelled) == sorted(threads)
    assert all(row[1:4] == get_thread_features(threads[row.qid]) for row in labelled)
    assert len({row[1:] for row in labelled}) == len({row[1:4] for row in labelled})
    shapes = np.array([row[1:4] for row in labelled], dtype=float)
    features = np.sign(shapes) * np.log1p(np.abs(shapes))
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_assigned_and_nearest_sq_distances(labels):
        cluster_ids, cluster_indices = np.unique(labels, return_inverse=True)
        centres = np.array(
            [features[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
        )
        sq_distances = np.square(features[:, None] - centres).sum(axis=2)
        return sq_distances[np.arange(len(labels)), cluster_indices], sq_distances.min(
            axis=1
        )

    labels = np.array([row.cluster_no for row in labelled])
    assert set(labels) <= set(range(8))
    assigned_sq_dist, nearest_sq_dist = compute_assigned_and_nearest_sq_distances(
        labels
    )
    assert np.mean(assigned_sq_dist == nearest_sq_dist) >= 0.99
    assert (
        assigned_sq_dist.sum()
        <= compute_assigned_and_nearest_sq_distances((features > 0) @ [1, 2, 4])[
            0
        ].sum()
    )


@pytest.mark.parametrize("groups", [[], [[3]], [[0, 0, 1], [500, 600]]])
def test_saved_shape_model_reproduces_labels(spark, tmp_path, groups):
    postings = make_postings(spark, make_scored_threads({"Java": sum(groups, [])}))
    labelled_df = cluster_thread_shapes(postings, str(tmp_path))
    loaded_model = ShapeModel.from_table(
        spark.read.parquet(str(tmp_path / "shape_model"))
    )
    assert rows(loaded_model.label(compute_thread_shapes(postings))) == rows(
        labelled_df
    )
    actual = group_by_key(rows(labelled_df, "high_score", "cluster_no"), 1).values()
    assert [[y for y, _ in cluster] for cluster in actual] == groups


def test_minibatch_holdout_sse_is_close_to_full_fit(spark):
    rng = np.random.default_rng(4)
    languages = ["Java", "Go"]

    def generate_posts():
        mean_scores = {"Java": (3, 80, 400), "Go": (10, 150, 700)}
        scores = {
            tag: rng.poisson(rng.choice(means, 3000)).tolist()
            for tag, means in mean_scores.items()
        }
        return make_scored_threads(scores | {"Rust": [5] * 50, None: [-2] * 50})

    training = generate_posts()
    held_out = brute_force.points(generate_posts(), languages).values()
    initial_centres = [(x, y) for x in (0, 50_000) for y in (0, 120, 900)]
    model = fit_minibatch(
        sample_nested_batches(make_postings(spark, training), languages),
        make_model(initial_centres),
    )
    full_fit = brute_force.fit(
        list(brute_force.points(training, languages).values()), initial_centres
    )
    assert brute_force.sse(held_out, model.centres) < 1.05 * brute_force.sse(
        held_out, full_fit.centres
    )
    assert brute_force.sse(held_out, model.centres) < 0.05 * brute_force.sse(
        held_out, initial_centres
    )


def test_minibatch_fit_matches_sequential_brute_force_fits(spark, truth):
    centres = truth.default_start.values()
    for batch in sample_nested_batches(
        make_postings(spark, truth.posts), truth.languages
    ):
        cells = batch.cells.collect()
        points = [
            (index * 50_000, y) for index, y, weight in cells for _ in range(weight)
        ]
        centres = brute_force.fit(points, centres).centres
    members = defaultdict(list, brute_force.clusters(points, centres))
    assert rows(variants.minibatch_kmeans(spark, truth.folder)) == [
        (
            slot,
            *centres[n],
            len(members[n]),
            brute_force.sse(members[n], centres),
            1 / 16,
        )
        for n, slot in enumerate(truth.default_start)
    ]


def test_minibatch_sse_on_sample_tables_is_close_to_full_fit(spark, larger_tables):
    points = brute_force.Truth(larger_tables).values
    minibatch_sse, full_sse = (
        brute_force.sse(
            points, list(set(rows(query(spark, larger_tables), "cx", "cy")))
        )
        for query in (variants.minibatch_kmeans, clusters.kmeans_fit)
    )
    assert minibatch_sse < 1.1 * full_sse


@pytest.mark.parametrize("one_in", [8, 32])
def test_batches_include_all_top_scoring_threads_and_weighted_sample_of_rest(
    spark, one_in
):
    postings = make_postings(spark, make_scored_threads({"Go": range(20_000)}))
    batches = list(
        sample_nested_batches(postings, ["Go"], 1 / one_in, outstanding_answers=50)
    )
    weights = [dict(rows(batch.cells, "y", "weight")) for batch in batches]
    assert all(smaller.keys() < larger.keys() for smaller, larger in pairwise(weights))
    assert all(
        batch_weights[y] == 1
        for batch_weights in weights
        for y in range(19_950, 20_000)
    )
    assert set(weights[-1].values()) == {1, one_in}
    assert batches[-1].points == pytest.approx(20_000, rel=0.1)


def test_resampled_weights_follow_bootstrap_distribution(spark):
    cells = make_histogram(spark, [*[(0, 1)] * 400, (0, 2)]).cells
    resampled = group_by_key(
        resample_cells(cells, list(map(str, range(2000)))).collect(), "y"
    )
    frequent_score_weights = np.array([row.weight for row in resampled[1]])
    assert (
        frequent_score_weights.mean(),
        frequent_score_weights.std(),
    ) == pytest.approx((400, 20), abs=2)
    assert len(resampled[2]) / 2000 == pytest.approx(1 - 1 / np.e, abs=0.04)


def test_sweep_and_bootstrap_fits_run_in_parallel_tasks(spark):
    histogram = make_histogram(spark, [(n % 2, n) for n in range(60)])
    models = [make_model([(0, 0), (0, 9), (50_000, 5)], name) for name in "abc"]
    for input_histogram in (
        histogram,
        Histogram.of_cells(resample_cells(histogram.cells, "abc")),
    ):
        with stage_sizes(spark) as task_counts:
            fit_all(input_histogram, models)
        assert task_counts[-1] == min(6, spark.sparkContext.defaultParallelism)


def test_cluster_stability_matches_brute_force_refits(spark):
    points = [(0, y) for y in (*[0] * 40, *range(50, 90, 3), 1000, 1300)]
    initial_centres = [(0, 0), (0, 55), (0, 80), (0, 700), (0, 1500)]
    model_names = list("abcdefgh")
    histogram = make_histogram(spark, points)

    def get_point_ids_by_cluster(training_points):
        slots, _ = brute_force.find_nearest_centres(
            points, brute_force.fit(training_points, initial_centres).centres
        )
        return {
            slot: {qid for qid, _ in members}
            for slot, members in group_by_key(enumerate(slots), 1).items()
        }

    resamples = group_by_key(
        resample_cells(histogram.cells, model_names).collect(), "model_name"
    ).values()
    refits = [
        get_point_ids_by_cluster([(0, c.y) for c in cells for _ in range(c.weight)])
        for cells in resamples
    ]
    actual = {
        row.slot: row
        for row in compute_cluster_stability(
            histogram, make_model(initial_centres), 8
        ).collect()
    }
    assert actual.keys() == get_point_ids_by_cluster(points).keys()
    for slot, ids in get_point_ids_by_cluster(points).items():
        best_jaccards = [
            max(
                len(ids & refit_ids) / len(ids | refit_ids)
                for refit_ids in refit.values()
            )
            for refit in refits
        ]
        row = actual[slot]
        assert (row.mean_jaccard, row.min_jaccard) == pytest.approx(
            (np.mean(best_jaccards), min(best_jaccards))
        )
        assert (row.size, row.recovered) == (
            len(ids),
            sum(jaccard >= 0.75 for jaccard in best_jaccards),
        )
    assert actual[0].stable
    assert min(row.min_jaccard for row in actual.values()) < 1


def test_stability_is_reported_for_every_default_fit_cluster(spark, truth):
    stability_df = tuning.bootstrap_cluster_stability(spark, truth.folder)
    slots = list(truth.default_start)
    centres = truth.default_fit.centres
    assert rows(stability_df, "slot", "cx", "cy", "size", "resamples") == sorted(
        (slots[index], *centres[index], len(members), 30)
        for index, members in brute_force.clusters(truth.values, centres).items()
    )
