"""Nested mini-batch k-means (Newling and Fleuret, 2016).

The cost of a full fit is dominated by joining questions to their answers, not by the iterations.
Batches therefore sample whole threads at scan time, so posts outside the sample are never shuffled.

A few very high scores account for most of the squared error, and a small random batch would miss
them. Sampling is stratified: threads with those scores appear in every batch with weight 1, while
sampled threads are weighted by the inverse of the sampling fraction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from answerscape.bounded import broadcast_if_small
from answerscape.functions.draws import random_fraction
from answerscape.functions.posts import thread_id
from answerscape.model import Model
from answerscape.operators.kmeans import fit
from answerscape.operators.points import Histogram, count_cells, build_question_points
from answerscape.operators.threads import select_answers
from answerscape.session import checkpoint
from answerscape.settings import SEED

BATCH_FRACTION = 1 / 16
TOP_ANSWER_COUNT = 2000

# Size of each batch relative to the final batch.
_RELATIVE_BATCH_SIZES = (1 / 4, 1)
_TOP_ANSWER_STRATUM = -1


def sample_nested_batches(
    postings: DataFrame,
    languages: Sequence[str],
    fraction: float = BATCH_FRACTION,
    outstanding_answers: int = TOP_ANSWER_COUNT,
    seed: int = SEED,
) -> Iterator[Histogram]:
    """Yield histogram estimates from growing random samples, each a superset of the previous one.

    Args:
        fraction: Fraction of all threads in the largest batch, regardless of input size.
        outstanding_answers: Number of top-scoring answers whose threads appear in every batch.
            Finding them requires a scan of the answer scores; with 0, posts are read only once.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the batch share must be above 0 and at most 1")
    sorted_answers = select_answers(postings).orderBy(desc("answer_score"), "qid")
    top_thread_ids = sorted_answers.limit(outstanding_answers).select("qid").distinct()
    top_threads = broadcast_if_small(
        top_thread_ids.withColumn("first_batch", lit(_TOP_ANSWER_STRATUM)),
        outstanding_answers,
    )

    draw = random_fraction(seed, thread_id())
    first_batch = sum(
        (draw >= fraction * scale).cast("int") for scale in _RELATIVE_BATCH_SIZES
    )
    sampled = (
        postings.join(top_threads, thread_id() == col("qid"), "left")
        .select(
            *postings.columns, coalesce("first_batch", first_batch).alias("first_batch")
        )
        .filter(col("first_batch") < len(_RELATIVE_BATCH_SIZES))
    )
    points = build_question_points(sampled, languages, by=["first_batch"])
    cells = checkpoint(count_cells(points, "first_batch"))
    for batch_index, scale in enumerate(_RELATIVE_BATCH_SIZES):
        sampling_weight = when(col("first_batch") == _TOP_ANSWER_STRATUM, 1).otherwise(
            1 / (fraction * scale)
        )
        weight = F.sum(F.round(col("weight") * sampling_weight).cast("bigint")).alias(
            "weight"
        )
        batch = (
            cells.filter(col("first_batch") <= batch_index)
            .groupBy("lang_index", "y")
            .agg(weight)
        )
        yield Histogram.of_cells(batch)


def fit_minibatch(batches: Iterable[Histogram], model: Model) -> Model:
    """Fit the model to each batch in turn, warm-starting from the previous centres."""
    for batch in batches:
        model = fit(batch, model.restarted())
    return model
