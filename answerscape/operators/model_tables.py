"""Convert models to DataFrames for joining with results or for storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from answerscape.bounded import create_local_df
from answerscape.functions.arithmetic import squared_norm
from answerscape.model import Model, total_centre_shift


def build_model_table(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    """Return ``model_name, k, iterations, converged``, one row per model."""
    return create_local_df(
        spark,
        [(model.name, model.k, model.iterations, model.converged) for model in models],
        "model_name string, k int, iterations int, converged boolean",
    )


def build_centre_table(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    """Return one row per model and slot.

    The columns are those of ``build_model_table`` plus ``slot, start_x, start_y, cx, cy``.
    """
    return create_local_df(
        spark,
        [
            (
                model.name,
                model.k,
                model.iterations,
                model.converged,
                slot,
                *start,
                *centre,
            )
            for model in models
            for slot, start, centre in zip(
                model.slots.tolist(), model.start.tolist(), model.centres.tolist()
            )
        ],
        "model_name string, k int, iterations int, converged boolean, "
        "slot bigint, start_x bigint, start_y bigint, cx bigint, cy bigint",
    )


def build_trace_table(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    """Return this run's centre updates, one row per model, iteration and slot.

    The columns are ``model_name, iteration, slot, cx, cy, new_cx, new_cy``, the centre's squared
    ``shift``, the iteration's ``total_shift``, and whether the fit ``converged`` in that iteration.
    """
    rows = []
    for model in models:
        first_iteration = model.iterations - len(model.history) + 1
        centre_updates = zip(model.history, (*model.history[1:], model.centres))
        for iteration, (before, after) in enumerate(
            centre_updates, start=first_iteration
        ):
            total_shift = total_centre_shift(before, after)
            converged = total_shift < model.settings.eta
            rows.append(
                (
                    model.name,
                    iteration,
                    total_shift,
                    converged,
                    model.slots,
                    *before.T,
                    *after.T,
                )
            )
    slot_cols = ("slot", "cx", "cy", "new_cx", "new_cy")
    schema = "model_name string, iteration int, total_shift double, converged boolean, "
    schema += ", ".join(f"{name} array<bigint>" for name in slot_cols)
    shift = squared_norm(col("new_cx") - col("cx"), col("new_cy") - col("cy"))
    iteration_cols = ("total_shift", "converged")
    return (
        create_local_df(spark, rows, schema)
        .select(
            "model_name", "iteration", *iteration_cols, inline(arrays_zip(*slot_cols))
        )
        .select(
            "model_name", "iteration", *slot_cols, shift.alias("shift"), *iteration_cols
        )
    )
