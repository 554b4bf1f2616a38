"""Soft clustering of scores per language with a Gaussian mixture model on the log scale.

Expectation-maximisation (EM) needs only sums over the histogram cells, so each pass is one Spark
aggregation for all languages. A pass evaluates the standard EM update, overrelaxed updates
(Salakhutdinov and Roweis, 2003) and Anderson-accelerated updates (Anderson, 1965), and keeps the
candidate with the highest likelihood. This takes far fewer passes than standard EM, and a pass is
never worse than a standard update.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
)

from answerscape.bounded import collect_bounded, create_local_df
from answerscape.errors import ConvergenceError
from answerscape.functions.arithmetic import truncated_div, weighted_mean
from answerscape.functions.constants import typed_literal
from answerscape.operators.points import Histogram
from answerscape.operators.quantiles import with_cumulative_weight

_TOLERANCE = 1e-6
_EXTRAPOLATION_STEP_SIZES = (1, 2, 5, 16, 64)
_HISTORY_SIZES = (3, 5, 9)
_MIN_COMPONENT_WEIGHT = 1e-12
_MAX_VALUE = math.log(2**63)
_COMPONENTS_SCHEMA = (
    "lang_index int, component int, weight double, mean double, variance double, "
    "points bigint, log_likelihood double"
)


class _EvaluatedMixture(NamedTuple):
    """A mixture (rows of weights, means and variances) with its log-likelihood and moments."""

    likelihood: float
    mixture: np.ndarray
    moments: np.ndarray


def fit_score_mixtures(
    histogram: Histogram,
    components: int = 3,
    min_variance: float = 0.1,
    max_passes: int = 2000,
) -> DataFrame:
    """Fit a mixture to ``ln(1 + y)`` for each language with at least ``components`` points.

    Components are initialised from equal-frequency bins. ``min_variance`` stops a component from
    collapsing onto one very common score.

    Returns:
        ``lang_index, component, weight, mean, variance`` by ascending mean, with the language's
        ``points`` and their mean ``log_likelihood``.

    Raises:
        ConvergenceError: If any language has not converged after ``max_passes``.
    """
    evaluate = _make_evaluator(histogram, components)
    candidates = {
        lang_index: [_estimate_parameters(moments, min_variance)]
        for lang_index, moments in _compute_initial_moments(
            histogram, components
        ).items()
    }
    fitted: dict[int, _EvaluatedMixture] = {}
    histories = defaultdict(list)
    for _ in range(max_passes):
        improved = {
            index: best
            for index, best in evaluate(candidates).items()
            if index not in fitted
            or best.likelihood - fitted[index].likelihood >= _TOLERANCE
        }
        if not improved:
            return _build_component_table(histogram, fitted)
        fitted |= improved
        for index, best in improved.items():
            histories[index].append(best)
        candidates = {
            index: _propose_candidates(histories[index], min_variance)
            for index in improved
        }
    raise ConvergenceError(f"the mixtures have not settled after {max_passes} passes")


def _build_component_table(
    histogram: Histogram, fitted: Mapping[int, _EvaluatedMixture]
) -> DataFrame:
    rows = [
        (lang_index, component, *params, histogram.sizes[lang_index], log_likelihood)
        for lang_index, (log_likelihood, mixture, _) in fitted.items()
        for component, params in enumerate(
            sorted(mixture.T.tolist(), key=lambda p: p[1])
        )
    ]
    return create_local_df(histogram.spark, rows, _COMPONENTS_SCHEMA)


def _moments(responsibility: Column) -> Column:
    """Return an aggregate of the responsibility-weighted moments 0, 1 and 2 of ``ln(1 + y)``."""
    return array(
        *(weighted_mean(responsibility * log1p("y") ** power) for power in range(3))
    )


def _compute_initial_moments(
    histogram: Histogram, num_bins: int
) -> dict[int, np.ndarray]:
    """Compute moments per language and equal-frequency bin. The first bins take any remainder."""
    size, bin_id, weight, cum_weight = map(col, ("size", "run", "weight", "up_to_y"))

    def bin_start(bin_id: Column) -> Column:
        return bin_id * truncated_div(size, lit(num_bins)) + least(
            bin_id, size % num_bins
        )

    overlap = least(cum_weight, bin_start(bin_id + 1)) - greatest(
        cum_weight - weight, bin_start(bin_id)
    )
    totals = (
        with_cumulative_weight(histogram.cells, ["lang_index"], "y")
        .filter(size >= num_bins)
        .withColumn("run", explode(sequence(lit(0), lit(num_bins - 1))))
        .groupBy("lang_index", "run")
        .agg(_moments(greatest(overlap, lit(0)) / weight))
    )
    moments = defaultdict(list)
    for lang_index, _, bin_moments in sorted(
        collect_bounded(totals, "mixture moments")
    ):
        moments[lang_index].append(bin_moments)
    return {
        lang_index: np.array(lang_moments).T
        for lang_index, lang_moments in moments.items()
    }


def _make_evaluator(
    histogram: Histogram, components: int
) -> Callable[[Mapping], dict[int, _EvaluatedMixture]]:
    """Build a function that selects each language's most likely candidate in one aggregation."""

    def weighted_log_density(component: int) -> Column:
        weight, mean, variance = (col("mixture")[row][component] for row in range(3))
        squared_z_score = F.pow(log1p("y") - mean, 2) / variance
        return log(weight) - (log(math.tau * variance) + squared_z_score) / 2

    terms = array(*map(weighted_log_density, range(components)))
    max_term = array_max("terms")
    log_density = max_term + log(
        sum(exp(col("terms")[n] - max_term) for n in range(components))
    )
    aggregates = weighted_mean(col("density")), _moments(
        exp(col("term") - col("density"))
    )

    def evaluate(
        candidates: Mapping[int, Sequence[np.ndarray]],
    ) -> dict[int, _EvaluatedMixture]:
        params = [
            np.array(candidates.get(n, [])).tolist()
            for n in range(histogram.language_count)
        ]
        lang_params = get(
            typed_literal(params, "array<array<array<array<double>>>>"), "lang_index"
        )
        stats = (
            histogram.cells.select(
                "*", posexplode(lang_params).alias("trial", "mixture")
            )
            .withColumn("terms", terms)
            .withColumn("density", log_density)
            .select("*", posexplode("terms").alias("component", "term"))
            .groupBy("lang_index", "trial", "component")
            .agg(*aggregates)
        )
        rows = sorted(collect_bounded(stats, "mixture moments"))
        best = {}
        for offset in range(0, len(rows), components):
            index, candidate_id, _, log_likelihood, _ = rows[offset]
            if index not in best or log_likelihood > best[index].likelihood:
                moments = np.array(
                    [row[-1] for row in rows[offset : offset + components]]
                ).T
                best[index] = _EvaluatedMixture(
                    log_likelihood, candidates[index][candidate_id], moments
                )
        return best

    return evaluate


def _estimate_parameters(moments: np.ndarray, min_variance: float) -> np.ndarray:
    mass = np.maximum(moments[0], _MIN_COMPONENT_WEIGHT)
    means = moments[1] / mass
    return np.stack(
        (mass / mass.sum(), means, (moments[2] / mass - means**2).clip(min_variance))
    )


def _propose_candidates(
    history: Sequence[_EvaluatedMixture], min_variance: float
) -> list[np.ndarray]:
    """Generate valid candidate mixtures for the next pass from a language's fit history."""
    recent = history[-max(_HISTORY_SIZES) :]
    updates = np.array(
        [_estimate_parameters(fit.moments, min_variance).ravel() for fit in recent]
    )
    steps = updates - [fit.mixture.ravel() for fit in recent]

    def anderson_extrapolate(depth: int) -> np.ndarray:
        coeffs, *_ = np.linalg.lstsq(
            np.diff(steps[-depth:], axis=0).T, steps[-1], rcond=1e-8
        )
        return updates[-1] - coeffs @ np.diff(updates[-depth:], axis=0)

    def apply_constraints(candidate: np.ndarray) -> np.ndarray:
        weights, means, variances = candidate.reshape(3, -1)
        weights = weights.clip(_MIN_COMPONENT_WEIGHT)
        means = means.clip(0, _MAX_VALUE)
        variances = variances.clip(min_variance)
        return np.stack((weights / weights.sum(), means, variances))

    overrelaxed = [
        updates[-1] + (factor - 1) * steps[-1] for factor in _EXTRAPOLATION_STEP_SIZES
    ]
    return list(
        map(
            apply_constraints,
            [*overrelaxed, *map(anderson_extrapolate, _HISTORY_SIZES)],
        )
    )
