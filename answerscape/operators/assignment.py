"""Nearest-centre assignment using a lookup table of score bands.

All points of a language lie on one vertical line, along which each centre is nearest for at most
one contiguous band of scores. A model therefore reduces to a short list of bands per language,
whose size does not depend on the data. The bands are embedded in the query plan as a literal, so
each row looks up its band locally, with no join, shuffle or distance computation to other centres.
The result is still exact: every centre is considered for every band, and ties go to the lowest slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, inline, try_element_at

from answerscape.functions.arithmetic import as_decimal, squared_norm
from answerscape.functions.constants import typed_literal
from answerscape.model import Model
from answerscape.operators.points import Histogram

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_BAND_SCHEMA = (
    "band_start bigint, band_stop bigint, slot bigint, x bigint, dx bigint, cy bigint"
)
_BANDS_BY_LANGUAGE_SCHEMA = f"array<array<struct<{_BAND_SCHEMA}>>>"


class _CandidateCentre(NamedTuple):
    """A centre relative to one language's line. Sorts by y, then horizontal distance, then slot."""

    cy: int
    gap: int
    slot: int
    dx: int


def label(df: DataFrame, models: Sequence[Model], language_count: int) -> DataFrame:
    """Assign points or cells to their nearest centre in each model.

    Args:
        df: Rows with ``y`` and a ``lang_index`` below ``language_count``. If there is a
            ``model_name`` column, each row is labelled only by the model it names.
        models: The models to apply. Each produces one label per row.

    Returns:
        ``df`` with ``model_name``, ``slot``, ``x`` and the offset ``dx, dy`` from the centre.
    """
    bands = {model.name: _bands_by_language(model, language_count) for model in models}
    if "model_name" not in df.columns:
        df = df.withColumn(
            "model_name", explode(typed_literal(list(bands), "array<string>"))
        )
    model_bands = try_element_at(
        typed_literal(bands, f"map<string, {_BANDS_BY_LANGUAGE_SCHEMA}>"), "model_name"
    )
    return (
        df.select("*", inline(get(model_bands, "lang_index")))
        .filter("band_start <= y AND y < band_stop")
        .selectExpr("* EXCEPT (band_start, band_stop, cy)", "y - cy AS dy")
    )


def label_cells(histogram: Histogram, models: Sequence[Model]) -> DataFrame:
    """Apply ``label`` to the cells of a histogram."""
    return label(histogram.cells, models, histogram.language_count)


def nearest_slot(
    model: Model, language_count: int, lang_col: str, y_col: str
) -> Column:
    """Return the slot ``label`` assigns to the point in the given columns; null if either is null."""
    bands = typed_literal(
        _bands_by_language(model, language_count), _BANDS_BY_LANGUAGE_SCHEMA
    )
    candidates = F.filter(
        get(bands, lang_col), lambda band: col(y_col) < band["band_stop"]
    )
    return get(candidates, 0)["slot"]


def dist2() -> Column:
    """Return the squared distance from a labelled row to its centre."""
    return squared_norm("dx", "dy")


def cell_squared_error() -> Column:
    """Return the exact sum of squared distances from a labelled cell's points to their centre."""
    return (as_decimal("dx") * col("dx") + as_decimal("dy") * col("dy")) * col("weight")


def _bands_by_language(model: Model, language_count: int) -> list[list[dict[str, int]]]:
    return [_compute_bands(model, lang_index) for lang_index in range(language_count)]


def _compute_bands(model: Model, lang_index: int) -> list[dict[str, int]]:
    """Compute a language's bands as the lower envelope of the centres' distance functions."""
    x = lang_index * model.settings.spread
    boundary = (
        _manhattan_distance_boundary
        if model.settings.medians
        else _squared_distance_boundary
    )
    candidates = sorted(
        _CandidateCentre(cy, abs(x - cx), slot, x - cx)
        for (cx, cy), slot in model.clusters.items()
    )
    envelope: list[_CandidateCentre] = []
    starts: list[int] = []
    for _, group in groupby(candidates, key=attrgetter("cy")):
        candidate = next(group)
        # Drop centres that are dominated from the start of their band, as they are never nearest.
        while envelope and boundary(envelope[-1], candidate) <= starts[-1]:
            del envelope[-1], starts[-1]
        start = boundary(envelope[-1], candidate) if envelope else _LOWEST
        if start < _HIGHEST:
            envelope.append(candidate)
            starts.append(start)
    return [
        {
            "band_start": start,
            "band_stop": stop,
            "slot": slot,
            "x": x,
            "dx": dx,
            "cy": cy,
        }
        for (cy, _, slot, dx), start, stop in zip(
            envelope, starts, [*starts[1:], _HIGHEST]
        )
    ]


def _squared_distance_boundary(lower: _CandidateCentre, upper: _CandidateCentre) -> int:
    """Return the lowest score assigned to ``upper`` rather than ``lower`` by squared distance.

    The difference between the two distances is linear in the score. Ties go to the lower slot, so
    the higher slot must be closer by at least 1.
    """
    margin = (
        upper.gap**2
        + upper.cy**2
        - lower.gap**2
        - lower.cy**2
        + (upper.slot > lower.slot)
    )
    return _ceiling_div(margin, 2 * (upper.cy - lower.cy))


def _manhattan_distance_boundary(
    lower: _CandidateCentre, upper: _CandidateCentre
) -> int:
    """Return the boundary score by Manhattan distance, where one centre may dominate everywhere."""
    margin = upper.gap - lower.gap + (upper.slot > lower.slot)
    delta_y = upper.cy - lower.cy
    if margin <= -delta_y:
        return _LOWEST
    if margin > delta_y:
        return _HIGHEST
    return _ceiling_div(margin + lower.cy + upper.cy, 2)


def _ceiling_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
