"""Select k by applying the elbow method to the SSE curve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lit, min_by, struct, when

from answerscape.settings import ELBOW_RULES

# A step counts as flat when its SSE change is below this fraction of the maximum change.
ELBOW_THRESHOLD = 0.1


def require_enough_models(model_count: int) -> None:
    """Fail fast with ``ValueError`` if there are fewer than two models to compare."""
    if model_count < 2:
        raise ValueError(f"choosing k needs at least two models, got {model_count}")


def find_elbow(curve: DataFrame, rules: Sequence[str] = ELBOW_RULES) -> DataFrame:
    """Select one row of ``curve`` (``model_name, k, sse``) per rule: ``rule, model_name, k, sse``.

    Each rule selects the first model whose SSE change from the previous model is below a tenth of
    the maximum change, falling back to the first model with the highest SSE.

    ``signed`` uses the raw difference. A decrease in SSE is negative and nearly always qualifies,
    so on a decreasing curve this rule selects the second k. ``gain`` treats a decrease as positive,
    so it selects the k at which adding centres gives diminishing returns.
    """
    window = Window.partitionBy("rule").orderBy("k", "model_name")
    sse_delta = col("sse") - lag("sse").over(window)
    is_flat = col("change") < ELBOW_THRESHOLD * F.max("change").over(
        Window.partitionBy("rule")
    )
    model = struct("k", "model_name", "sse")
    selected_model = coalesce(
        F.min(when(col("flat"), model)),
        min_by(model, struct(-col("sse"), "k", "model_name")),
    )
    return (
        curve.withColumn("rule", explode(lit(list(rules))))
        .withColumn(
            "change", when(col("rule") == "gain", -sse_delta).otherwise(sse_delta)
        )
        .withColumn("flat", is_flat)
        .groupBy("rule")
        .agg(selected_model.alias("picked"))
        .select("rule", "picked.model_name", "picked.k", "picked.sse")
    )
