"""Exact order statistics of weighted histogram cells.

The cumulative weight identifies the cell containing the point of a given rank. The window sorts a
cluster's distinct values rather than its individual points, so it scales to any cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from answerscape.functions.arithmetic import truncated_div


def with_cumulative_weight(
    cells: DataFrame, group_cols: Sequence[str], *value_cols: str
) -> DataFrame:
    """Add the columns required by ``median`` and ``percentile``.

    ``size`` is the total weight of the cell's group. ``up_to_<value>`` is the group's cumulative
    weight up to and including that value.
    """
    window = Window.partitionBy(*group_cols)
    cum_weights = {
        f"up_to_{col}": F.sum("weight").over(window.orderBy(col)) for col in value_cols
    }
    return cells.withColumns({**cum_weights, "size": F.sum("weight").over(window)})


def percentile(value: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent`` of the points at or below it."""
    return F.min(
        when(F.col(f"up_to_{value}") * 100 >= F.col("size") * percent, F.col(value))
    )


def median(value: str) -> Column:
    """Aggregate to the middle value, or the truncated mean of the two middle values."""
    upper_median = F.min(
        when(F.col(f"up_to_{value}") * 2 > F.col("size"), F.col(value))
    )
    return truncated_div(percentile(value, 50) + upper_median, lit(2))
