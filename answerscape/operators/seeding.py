"""Initial centres for k-means.

The standard initialisation samples the same number of points from every language, however rare:
without replacement if the language has enough points, and with replacement otherwise. Sampling is
over points rather than distinct values, so duplicate centres are expected.
"""

from __future__ import annotations

import random
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from answerscape.bounded import collect_bounded, create_local_df, create_broadcast_df
from answerscape.errors import DataQualityError
from answerscape.functions.draws import random_below
from answerscape.model import Model
from answerscape.operators.points import Histogram
from answerscape.operators.quantiles import with_cumulative_weight
from answerscape.operators.sampling import take_random_per_language
from answerscape.settings import SEED, FitSettings


class SeedingRequest(NamedTuple):
    """A request for one model's initial centres: ``k`` for each language."""

    name: str
    k: int
    seed: int = SEED


def require_every_language(
    languages: Sequence[str], present_indices: Collection[int]
) -> None:
    """Raise ``DataQualityError`` if any language's index is missing from ``present_indices``."""
    if missing := [
        name for index, name in enumerate(languages) if index not in present_indices
    ]:
        raise DataQualityError(f"no points for language: {', '.join(missing)}")


def seed_centroids(
    points: DataFrame, languages: Sequence[str], num_centres: int, seed: int = SEED
) -> DataFrame:
    """Sample ``num_centres`` questions as initial centres: ``slot, lang_index, qid, y``."""
    per_language, remainder = divmod(num_centres, len(languages))
    if remainder or per_language <= 0:
        raise ValueError(
            f"{num_centres} centres are no positive multiple of {len(languages)} languages"
        )
    pool_size = F.size("pool")
    pool_index = when(pool_size == per_language, col("draw")).otherwise(
        random_below(pool_size, seed, "lang_index", "draw")
    )
    sampled = (
        take_random_per_language(points, per_language, seed)
        .groupBy("lang_index")
        .agg(sort_array(collect_list(struct("draw", "qid", "y"))).alias("pool"))
        .withColumn("draw", explode(sequence(lit(0), lit(per_language - 1))))
        .withColumn("point", get("pool", pool_index.cast("int")))
        .withColumn("slot", col("lang_index") * per_language + col("draw"))
        .select("slot", "lang_index", "point.qid", "point.y")
    )
    centres = collect_bounded(sampled, "starting centres")
    require_every_language(languages, {row.lang_index for row in centres})
    return create_local_df(
        points.sparkSession,
        sorted(centres),
        "slot bigint, lang_index int, qid bigint, y bigint",
    )


def sample_initial_models(
    histogram: Histogram,
    requests: Sequence[SeedingRequest],
    settings: FitSettings = FitSettings(),
) -> list[Model]:
    """Apply the standard initialisation to several models using only the histogram.

    Each point is sampled by drawing a rank within the language and looking up the cell containing
    that rank. This gives the same distribution as ``seed_centroids`` without a second pass over
    the points. A language without points gets no centres.
    """
    ranks = create_broadcast_df(
        histogram.spark,
        [
            (req.name, lang_index * req.k + position, lang_index, rank)
            for req in requests
            for lang_index, size in histogram.sizes.items()
            for position, rank in enumerate(_sample_ranks(req, lang_index, size))
        ],
        "model_name string, slot bigint, lang_index int, rank bigint",
    )
    cum_weight = col("up_to_y")
    sampled = (
        with_cumulative_weight(histogram.cells, ["lang_index"], "y")
        .join(ranks, "lang_index")
        .filter(col("rank").between(cum_weight - col("weight"), cum_weight - 1))
        .select("model_name", "slot", "lang_index", "y")
    )
    centres = {req.name: [] for req in requests}
    for name, slot, lang_index, y in collect_bounded(sampled, "starting centres"):
        centres[name].append((slot, lang_index * settings.spread, y))
    return [
        Model.of(req.name, centres[req.name], settings=settings, k=req.k)
        for req in requests
    ]


def _sample_ranks(request: SeedingRequest, lang_index: int, size: int) -> list[int]:
    rng = random.Random(f"{request.seed}:{lang_index}")
    if size >= request.k:
        return rng.sample(range(size), request.k)
    return rng.choices(range(size), k=request.k)
