"""Queries that run the end-to-end analysis on the raw ``posting_lines`` dump and write reports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from answerscape.operators.profiles import PROFILE_COLUMNS
from answerscape.plans.analysis import AnalysisPipeline
from answerscape.queries.inputs import QueryInputs
from answerscape.settings import AnalysisSettings
from answerscape.sources.outputs import REPORT_COLUMNS

_SLOT_COLUMNS = ("slot", "start_x", "start_y", "cx", "cy", *PROFILE_COLUMNS)


def language_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the dump's questions by language and best answer score, with 45 centres per language.

    Returns one row per slot, with its initial and fitted centres and its cluster's size, dominant
    language, share and median score. Slots that duplicate a lower-numbered slot have size 0.
    """
    with _open_analysis(QueryInputs(spark, folder)) as pipeline:
        return pipeline.cluster().select(*_SLOT_COLUMNS)


def replay_language_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the dump from the stored initial centres to reproduce a report exactly.

    Returns one row per non-empty cluster, with its centre, profile and report rank.
    """
    inputs = QueryInputs(spark, folder)
    with _open_analysis(inputs) as pipeline:
        return pipeline.replay(inputs.default_start()).select(*REPORT_COLUMNS)


def sweep_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the dump for each k from 25 to 55 and compute each model's SSE.

    Returns the ``language_clusters`` rows for every ``k``, each with that model's total ``sse``.
    """
    with _open_analysis(QueryInputs(spark, folder)) as pipeline:
        return pipeline.sweep().select("k", *_SLOT_COLUMNS, "sse")


def best_k_report(spark: SparkSession, folder: str) -> DataFrame:
    """Select k for the dump with the elbow method and report the clusters for that k.

    Returns the ``language_clusters`` rows for the selected ``k``. ``sse_by_k`` is the SSE curve
    used to select it.
    """
    with _open_analysis(QueryInputs(spark, folder)) as pipeline:
        return pipeline.best_k().select("k", *_SLOT_COLUMNS, "sse_by_k")


def full_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the default, sweep and best-k reports in one run, and summarise each.

    Returns one row per report. ``start_ys`` holds the sampled initial scores in slot order, so the
    fit can be reproduced.
    """
    with _open_analysis(QueryInputs(spark, folder)) as pipeline:
        return pipeline.full()


@contextmanager
def _open_analysis(inputs: QueryInputs) -> Iterator[AnalysisPipeline]:
    settings = AnalysisSettings(inputs.languages)
    with inputs.dump() as dump_path:
        yield AnalysisPipeline(
            inputs.spark, dump_path, inputs.scratch("analysis"), settings
        )
