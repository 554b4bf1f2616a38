"""Greedy k-means initialisation: each new centre is placed where it reduces the error most.

This is greedy k-means++ (Arthur and Vassilvitskii, 2007), made deterministic by using every
distinct value as a candidate. A candidate's gain depends only on the adjacent centres in its
language. One Spark pass therefore finds the best candidate in many intervals between centres, and
the number of passes is the depth of the resulting tree, not the number of centres.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, struct, when

from answerscape.bounded import collect_bounded
from answerscape.functions.arithmetic import as_decimal, ratio
from answerscape.functions.constants import typed_literal
from answerscape.model import Model
from answerscape.operators.points import Histogram
from answerscape.settings import FitSettings


class _ScoreInterval(NamedTuple):
    """A language's score range between two selected centres. None means unbounded."""

    lang_index: int
    below: int | None = None
    above: int | None = None


class _Candidate(NamedTuple):
    """A candidate centre. Sorts by descending gain (``loss`` is its negation), then by position."""

    loss: int
    lang_index: int
    y: int
    gap: _ScoreInterval

    @property
    def sides(self) -> tuple[_ScoreInterval, _ScoreInterval]:
        return self.gap._replace(above=self.y), self.gap._replace(below=self.y)


def build_greedy_initial_model(
    histogram: Histogram, name: str, k: int, settings: FitSettings = FitSettings()
) -> Model:
    """Choose ``k`` distinct point values as initial centres, or all of them if there are fewer."""
    initial_candidates = _find_initial_candidates(histogram, settings.spread)
    best_by_interval: dict[_ScoreInterval, _Candidate | None] = {}
    while True:
        selected = _select_greedily(initial_candidates, best_by_interval, k)
        pending_intervals = [
            interval
            for candidate in selected[: k - 1]
            for interval in candidate.sides
            if interval not in best_by_interval
        ]
        if not pending_intervals:
            break
        best_by_interval |= dict.fromkeys(pending_intervals) | _find_best_candidates(
            histogram, pending_intervals
        )
    positions = sorted((candidate.lang_index, candidate.y) for candidate in selected)
    centres = [
        (slot, lang_index * settings.spread, y)
        for slot, (lang_index, y) in enumerate(positions)
    ]
    return Model.of(name, centres, settings=settings)


def _select_greedily(
    initial_candidates: Sequence[_Candidate],
    best_by_interval: Mapping[_ScoreInterval, _Candidate | None],
    k: int,
) -> list[_Candidate]:
    """Select up to ``k`` candidates by gain, using only the intervals evaluated so far.

    Selecting a candidate splits its interval and queues the best candidate on each side.
    """
    heap, selected = sorted(initial_candidates), []
    while heap and len(selected) < k:
        selected.append(heapq.heappop(heap))
        for candidate in filter(None, map(best_by_interval.get, selected[-1].sides)):
            heapq.heappush(heap, candidate)
    return selected


def _find_initial_candidates(histogram: Histogram, spread: int) -> list[_Candidate]:
    """Return each language's value nearest its mean, with a gain of ``spread**2`` per point.

    Without a centre in its own language, a point is at least ``spread`` from the nearest one.
    """
    means = histogram.cells.groupBy("lang_index").agg(
        ratio(F.sum(as_decimal("y") * col("weight")), F.sum("weight")).alias("mean")
    )
    nearest_to_mean = F.min(struct(F.abs(col("y") - col("mean")), "y"))["y"]
    central_values = (
        histogram.cells.join(means, "lang_index")
        .groupBy("lang_index")
        .agg(nearest_to_mean)
    )
    return [
        _Candidate(
            -histogram.sizes[lang_index] * spread**2,
            lang_index,
            y,
            _ScoreInterval(lang_index),
        )
        for lang_index, y in collect_bounded(central_values, "central values")
    ]


def _find_best_candidates(
    histogram: Histogram, intervals: Sequence[_ScoreInterval]
) -> dict[_ScoreInterval, _Candidate]:
    """Return the candidate with the highest exact gain in each non-empty interval.

    Adding a centre ``low`` next to a single centre ``high`` reduces the squared error of each point
    below their midpoint by ``(high - low) * (low + high - 2 * y)``. Running totals give the summed
    reduction at any midpoint. A candidate's gain is the reduction for its two new pairs of adjacent
    centres minus that of the old pair. Ties are broken by the lowest score.
    """
    intervals_by_language = [
        [
            interval._asdict()
            for interval in intervals
            if interval.lang_index == lang_index
        ]
        for lang_index in range(histogram.language_count)
    ]
    bounds = typed_literal(
        intervals_by_language, "array<array<struct<below bigint, above bigint>>>"
    )
    y, lower_bound, upper_bound = map(col, ("y", "below", "above"))

    def midpoint_struct(
        low: Column, high: Column, sign: int, weight: Column = lit(0)
    ) -> Column:
        fields = {
            "twice_middle": low + high,
            "width": sign * (high - low),
            "points": weight,
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    midpoints = [
        midpoint_struct(y, y, 0, col("weight")),
        midpoint_struct(lower_bound, y, 1),
        midpoint_struct(y, upper_bound, 1),
    ]
    interval_window = Window.partitionBy(*_ScoreInterval._fields)

    def reduction_per_width(window: Window) -> Column:
        twice_midpoint = as_decimal("twice_middle")
        weight = col("points")
        return twice_midpoint * F.sum(weight).over(window) - F.sum(
            twice_midpoint * weight
        ).over(window)

    # Above the highest selected centre, the reduction comes from the points above the midpoint.
    reduction = reduction_per_width(interval_window.orderBy("twice_middle")) - when(
        upper_bound.isNull(), reduction_per_width(interval_window)
    ).otherwise(0)
    best_candidates = (
        histogram.cells.select("*", inline(get(bounds, "lang_index")))
        .filter(
            (lower_bound.isNull() | (lower_bound < y))
            & (upper_bound.isNull() | (y < upper_bound))
        )
        .select(
            "*",
            inline(array(*midpoints, midpoint_struct(lower_bound, upper_bound, -1))),
        )
        .withColumn("saving", col("width") * reduction)
        .groupBy(*_ScoreInterval._fields, "y")
        .agg(F.sum("saving").alias("gain"))
        .groupBy(*_ScoreInterval._fields)
        .agg(F.min(struct(-col("gain"), "y")))
    )
    results = (
        (_ScoreInterval(*interval), loss, y)
        for *interval, (loss, y) in collect_bounded(best_candidates, "candidates")
    )
    return {
        interval: _Candidate(int(loss), interval.lang_index, y, interval)
        for interval, loss, y in results
    }
