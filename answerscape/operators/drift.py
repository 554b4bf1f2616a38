"""Detect score distribution drift between a model's training data and new questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt

from answerscape.functions.arithmetic import ratio

# 99th percentile of the Kolmogorov distribution.
_KS_CRITICAL_VALUE = 1.628


def compute_score_drift(old_cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on each language's old and new scores.

    Returns:
        ``lang_index, old_points, new_points``; ``distance``, the maximum difference between the
        empirical CDFs; and ``drifted``, whether that difference is significant at the 1% level.
        The last two are null unless the language has points in both inputs.
    """
    lang_window = Window.partitionBy("lang_index")
    old_cdf, new_cdf = (
        ratio(F.sum(side).over(lang_window.orderBy("y")), F.sum(side).over(lang_window))
        for side in ("old", "new")
    )
    sample_size_factor = sqrt(ratio(lit(1), "old_points") + ratio(lit(1), "new_points"))
    return (
        old_cells.withColumnRenamed("weight", "old")
        .unionByName(
            new_cells.withColumnRenamed("weight", "new"), allowMissingColumns=True
        )
        .fillna(0, ["old", "new"])
        .withColumn("gap", F.abs(old_cdf - new_cdf))
        .groupBy("lang_index")
        .agg(
            F.sum("old").alias("old_points"),
            F.sum("new").alias("new_points"),
            F.max("gap").alias("distance"),
        )
        .withColumn(
            "drifted", col("distance") > _KS_CRITICAL_VALUE * sample_size_factor
        )
    )
