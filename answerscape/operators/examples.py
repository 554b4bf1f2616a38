"""Find exemplar and outlier questions for a fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from answerscape.functions.arithmetic import ratio
from answerscape.model import Model
from answerscape.operators.assignment import (
    cell_squared_error,
    dist2,
    label,
    label_cells,
)
from answerscape.operators.points import Histogram
from answerscape.operators.ranking import top_n_per_group


def find_exemplars(
    points: DataFrame, histogram: Histogram, model: Model, count: int = 3
) -> DataFrame:
    """Return the labelled points nearest to each centre, with ``dist2`` and ``exemplar_rank``."""
    labelled = label(points, [model], histogram.language_count).withColumn(
        "dist2", dist2()
    )
    return top_n_per_group(labelled, ["slot"], ["dist2", "qid"], count, "exemplar_rank")


def find_outliers(
    points: DataFrame, histogram: Histogram, model: Model, count: int = 100
) -> DataFrame:
    """Return the labelled points farthest from their assigned centres.

    Adds ``dist2``, ``outlier_rank`` and ``error_share``, the point's fraction of the model's total
    squared error. The total comes from the histogram, so the points are scanned only once.
    """
    total_error = (
        label_cells(histogram, [model]).agg(F.sum(cell_squared_error())).scalar()
    )
    sort_keys = (desc("dist2"), "qid")
    rank = row_number().over(Window.partitionBy("model_name").orderBy(*sort_keys))
    return (
        label(points, [model], histogram.language_count)
        .withColumn("dist2", dist2())
        .orderBy(*sort_keys)
        .limit(count)
        .withColumn("outlier_rank", rank)
        .withColumn("error_share", ratio("dist2", total_error))
    )
