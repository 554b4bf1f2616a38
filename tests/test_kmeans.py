"""Test k-means cluster assignment, centre updates and cluster profiles."""

import random
from dataclasses import replace

import pytest

from answerscape.bounded import create_local_df
from answerscape.model import Model
from answerscape.operators.assignment import dist2, label, label_cells, nearest_slot
from answerscape.operators.kmeans import MAX_CELLS_PER_TASK, fit, fit_all
from answerscape.operators.model_tables import build_trace_table
from answerscape.operators.points import Histogram
from answerscape.operators.profiles import (
    PROFILE_COLUMNS,
    compute_model_errors,
    compute_slot_profiles,
)
from answerscape.schemas import CELLS_SCHEMA
from answerscape.settings import LANGUAGES
from tests import brute_force
from tests.helpers import group_by_key, make_histogram, make_model, make_points, rows
from tests.made_up import INT_MAX

parametrize_fit_strategies = pytest.mark.parametrize(
    "max_cells_per_task", [MAX_CELLS_PER_TASK, 0], ids=["by language", "by aggregation"]
)


def make_single_language_values(scores):
    return [(0, score) for score in scores]


def get_centres(model):
    return list(map(tuple, model.centres.tolist()))


def scale_by_spread(values, model):
    return [(lang_index * model.settings.spread, y) for lang_index, y in values]


def random_models(rng, count, **settings):
    """Yield models on a small grid, so ties, duplicate centres and empty clusters are common."""
    for i in range(count):
        spread = rng.choice((1, 3, 12, 40, 1000))
        max_x_offset = rng.choice((0, 0, 2))
        centres = [
            (
                rng.randrange(4) * spread + rng.randint(0, max_x_offset),
                rng.randint(-6, 30),
            )
            for _ in range(rng.randint(1, 14))
        ]
        yield make_model(
            centres, f"m{i}", spread=spread, medians=i % 3 == 0, **settings
        )


def random_values(rng):
    return [
        (rng.randrange(4), int(rng.paretovariate(0.8)) % 90 - 4) for _ in range(400)
    ]


def test_band_assignment_matches_brute_force_nearest_centre(spark):
    models = list(random_models(random.Random(1), 300))
    values = [
        (index, y) for index in range(4) for y in (-5000, *range(-12, 40), 700_000)
    ]
    labels = label(make_points(spark, values), models, 4).toArrow().to_pylist()
    labels_by_model = group_by_key(labels, "model_name")
    for model in models:
        power = 1 if model.settings.medians else 2
        actual = sorted(labels_by_model[model.name], key=lambda row: row["qid"])
        slots = [row["slot"] for row in actual]
        distances = [
            abs(row["dx"]) ** power + abs(row["dy"]) ** power for row in actual
        ]
        expected = brute_force.find_nearest_centres(
            scale_by_spread(values, model), model.centres, power
        )
        assert (slots, distances) == expected


def test_ties_resolve_to_lowest_slot(spark):
    points_df = make_points(spark, [(0, 5)])
    model = make_model(make_single_language_values([10, 0]))
    assert rows(label(points_df, [model], 1), "slot", dist2()) == [(0, 25.0)]
    assert rows(points_df, nearest_slot(model, 1, "lang_index", "y")) == [(0,)]


@parametrize_fit_strategies
@pytest.mark.parametrize(
    ("scores", "start", "end", "movements"),
    [
        pytest.param([1, 2], [0], [1], [1], id="the mean is truncated"),
        pytest.param([-1, -2], [0], [-1], [1], id="toward zero"),
        pytest.param(
            [0, 1, 2, 100, 101], [0, 2], [1, 100], [4225, 1090, 0], id="several steps"
        ),
        pytest.param(
            [0, 0, 12], [0, 0], [4, 4], [32, 0], id="equal centres move together"
        ),
        pytest.param(
            [0, 1], [0, 1000], [0, 1000], [0], id="a centre without points stays"
        ),
        pytest.param(
            [4, 102], [0, 100], [4, 102], [20, 0], id="the threshold is strict"
        ),
    ],
)
def test_fit_matches_hand_computed_values(
    spark, max_cells_per_task, scores, start, end, movements
):
    histogram = make_histogram(spark, make_single_language_values(scores))
    model = make_model(make_single_language_values(start))
    (fitted,) = fit_all(histogram, [model], max_cells_per_task=max_cells_per_task)
    assert (get_centres(fitted), fitted.converged) == (
        make_single_language_values(end),
        True,
    )
    trace_df = build_trace_table(spark, [fitted]).filter("slot = 0")
    assert rows(trace_df, "iteration", "total_shift") == list(
        enumerate(movements, start=1)
    )


@parametrize_fit_strategies
def test_multi_model_fit_matches_independent_fits(spark, max_cells_per_task):
    rng = random.Random(2)
    values = random_values(rng)
    models = list(random_models(rng, 90, eta=0.5, max_iter=9))
    fitted_models = fit_all(
        make_histogram(spark, values), models, max_cells_per_task=max_cells_per_task
    )
    for model, fitted in zip(models, fitted_models, strict=True):
        medians = model.settings.medians
        expected = brute_force.fit(
            scale_by_spread(values, model), get_centres(model), 0.5, 9, medians
        )
        assert get_centres(fitted) == expected.centres
        assert (fitted.iterations, fitted.converged) == (
            len(expected.movements),
            expected.converged,
        )
    assert {fitted.converged for fitted in fitted_models} == {True, False}


def test_score_above_spread_can_be_clustered_with_another_language(spark):
    values = [(0, 0), (0, 200_000), (1, 0), (1, 190_000)]
    fitted = fit(
        make_histogram(spark, values),
        make_model([(0, 0), (50_000, 0), (50_000, 190_000)]),
    )
    assert get_centres(fitted) == [(0, 0), (50_000, 0), (25_000, 195_000)]


def test_resumed_fit_matches_uninterrupted_fit(spark):
    rng = random.Random(3)
    histogram = make_histogram(spark, random_values(rng))
    models = list(random_models(rng, 12, eta=0.5, max_iter=6))
    paused_models = fit_all(histogram, models, pause_after=2)
    assert max(model.iterations for model in paused_models) == 2
    for resumed, expected in zip(
        fit_all(histogram, paused_models), fit_all(histogram, models)
    ):
        assert get_centres(resumed) == get_centres(expected)
        assert resumed.iterations == expected.iterations


@parametrize_fit_strategies
def test_sums_exceeding_64_bits_do_not_overflow(spark, max_cells_per_task):
    weight = 10**12
    cells_df = create_local_df(
        spark, [(0, 1, weight), (0, INT_MAX, weight)], CELLS_SCHEMA
    )
    histogram = Histogram.of_cells(cells_df)
    model = make_model([(0, 5)], spread=INT_MAX)
    fitted_models = fit_all(histogram, [model], max_cells_per_task=max_cells_per_task)
    assert get_centres(fitted_models[0]) == [(0, 2**30)]
    errors_df = compute_model_errors(
        label_cells(histogram, fitted_models), fitted_models
    )
    assert rows(errors_df, "points", "sse") == [
        (2 * weight, float(2 * weight * (2**30 - 1) ** 2))
    ]


@pytest.mark.parametrize(
    ("values", "profile"),
    [
        pytest.param(
            [(0, 1), (0, 4), (1, 9)], (3, "JavaScript", 66.0, 4), id="a truncated share"
        ),
        pytest.param(
            [(2, 1), (1, 4)], (2, "Java", 50.0, 2), id="a tie and an even count"
        ),
        pytest.param([], (0, None, None, None), id="no points"),
    ],
)
def test_profiles_match_hand_computed_values(spark, values, profile):
    slots_df = compute_slot_profiles(
        make_histogram(spark, values), [make_model([(0, 0)])], LANGUAGES
    )
    assert rows(slots_df, *PROFILE_COLUMNS) == [profile]


def test_rejects_conflicting_centres_and_duplicate_model_names(spark):
    with pytest.raises(ValueError, match="two different centres in one slot"):
        Model.of("model", [(0, 0, 1), (0, 0, 2)])
    model = make_model([(0, 0)])
    with pytest.raises(ValueError, match="different names"):
        fit_all(make_histogram(spark, []), [model, replace(model, k=1)])
