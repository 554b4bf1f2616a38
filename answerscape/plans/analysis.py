"""End-to-end analysis pipeline, from raw post files to question cluster reports.

Each job shuffles the posts once, to build the score histogram. Initialisation, fitting, SSE and
cluster profiles are then computed from that histogram, for all values of k together.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, lit, sort_array, struct

from answerscape.bounded import (
    collect_bounded,
    coalesce_by_row_count,
    create_broadcast_df,
)
from answerscape.model import Model
from answerscape.operators.kmeans import fit_all
from answerscape.operators.model_tables import build_trace_table
from answerscape.operators.points import Histogram, require_point_count
from answerscape.operators.profiles import rank_clusters, compute_slot_profiles
from answerscape.operators.seeding import (
    SeedingRequest,
    sample_initial_models,
    require_every_language,
)
from answerscape.operators.selection import find_elbow, require_enough_models
from answerscape.plans.ingest import load_dump_points
from answerscape.plans.models import train
from answerscape.session import checkpoint
from answerscape.settings import AnalysisSettings
from answerscape.sources.model_store import ModelStore
from answerscape.sources.outputs import write_reports, write_table

_log = logging.getLogger(__name__)


class AnalysisPipeline:
    """Jobs that read the text files in ``dump_path`` and write to subfolders of ``output``.

    Each job overwrites its output tables. Unless stated otherwise, it writes ``quarantine``,
    ``report`` and ``report_text``, and returns the result of ``compute_slot_profiles``: one row per
    slot of the reported models, with its initial centre, fitted centre and profile.
    """

    def __init__(
        self,
        spark: SparkSession,
        dump_path: str,
        output: str,
        settings: AnalysisSettings = AnalysisSettings(),
    ) -> None:
        self._spark = spark
        self._dump = dump_path
        self._output = output
        self._settings = settings

    def cluster(self) -> DataFrame:
        """Fit one model from sampled initial centres and write its cluster report."""
        _, slot_profiles = self._fit(*self._draw([self._settings.per_language]))
        write_reports(rank_clusters(slot_profiles), self._output)
        return slot_profiles

    def replay(self, initial_model: Model) -> DataFrame:
        """Fit from the given initial centres, write the report and return the ranked clusters."""
        _, slot_profiles = self._fit(self._histogram(), [initial_model])
        ranked = rank_clusters(slot_profiles)
        write_reports(ranked, self._output)
        return ranked

    def train(self, store: ModelStore) -> Model:
        """Fit the same model as ``cluster`` and save it to label later dumps. Writes no report."""
        histogram, (initial_model,) = self._draw([self._settings.per_language])
        return train(histogram, initial_model, self._settings.languages, store)

    def sweep(self) -> DataFrame:
        """Write a cluster report for each k, and each model's SSE to the ``errors`` table."""
        _, slot_profiles = self._fit(*self._draw(self._settings.ks))
        self._write_errors(slot_profiles)
        write_reports(rank_clusters(slot_profiles), self._output, ["k"])
        return slot_profiles

    def best_k(self) -> DataFrame:
        """Sweep k, write ``errors`` and ``chosen_k``, and report the clusters for the chosen k.

        The result includes the full SSE curve in ``sse_by_k``.
        """
        require_enough_models(len(self._settings.ks))
        _, slot_profiles = self._fit(*self._draw(self._settings.ks))
        errors = self._write_errors(slot_profiles)
        best_profiles = slot_profiles.filter(col("k") == self._choose_k(errors))
        write_reports(rank_clusters(best_profiles), self._output)
        sse_curve = sorted(collect_bounded(errors.select("k", "sse"), "errors"))
        return best_profiles.withColumn("sse_by_k", lit([sse for _, sse in sse_curve]))

    def full(self) -> DataFrame:
        """Combine ``cluster``, ``sweep`` and ``best_k`` in one run, fitting each k once.

        Reports are partitioned by ``section`` (default, sweep or best) and ``k``. The ``trace``
        table records each centre's movement in every iteration.

        Returns:
            One row per report: ``section, k, points, start_ys, iterations, clusters, sse``.
        """
        default_k = self._settings.per_language
        ks = self._settings.ks
        require_enough_models(len(ks))
        models, slot_profiles = self._fit(*self._draw({default_k, *ks}))
        write_table(build_trace_table(self._spark, models), self._output, "trace")
        best_k = self._choose_k(
            self._write_errors(slot_profiles.filter(col("k").isin(*ks)))
        )
        sections = create_broadcast_df(
            self._spark,
            [("default", default_k), *(("sweep", k) for k in ks), ("best", best_k)],
            "section string, k int",
        )
        write_reports(
            rank_clusters(slot_profiles).join(sections, "k"),
            self._output,
            ["section", "k"],
        )
        summary = _summarise_models(slot_profiles).join(sections, "k")
        return summary.select(
            "section", "k", "points", "start_ys", "iterations", "clusters", "sse"
        )

    def _histogram(self) -> Histogram:
        points = load_dump_points(self._spark, self._dump, self._output, self._settings)
        histogram = Histogram.of_points(points)
        _log.info(
            "found %d points in %d languages", histogram.points, len(histogram.sizes)
        )
        require_point_count(histogram.points, self._settings.expected_points)
        return histogram

    def _draw(self, ks: Iterable[int]) -> tuple[Histogram, list[Model]]:
        settings = self._settings
        histogram = self._histogram()
        if not settings.skip_empty_languages:
            require_every_language(settings.languages, histogram.sizes)
        seeding_requests = [
            SeedingRequest(f"k{k}", k, settings.seed) for k in sorted(ks)
        ]
        return histogram, sample_initial_models(
            histogram, seeding_requests, settings.fit
        )

    def _fit(
        self, histogram: Histogram, initial_models: Sequence[Model]
    ) -> tuple[list[Model], DataFrame]:
        models = fit_all(histogram, initial_models)
        slot_profiles = checkpoint(
            compute_slot_profiles(histogram, models, self._settings.languages)
        )
        return models, coalesce_by_row_count(
            slot_profiles, sum(len(model.slots) for model in models)
        )

    def _write_errors(self, slot_profiles: DataFrame) -> DataFrame:
        errors = _summarise_models(slot_profiles).select(
            "model_name", "k", "iterations", "converged", "sse"
        )
        return write_table(errors, self._output, "errors")

    def _choose_k(self, errors: DataFrame) -> int:
        elbow = find_elbow(errors, [self._settings.elbow_rule])
        best = write_table(elbow, self._output, "chosen_k").first()
        _log.info("the %s rule picks k = %d", best.rule, best.k)
        return best.k


def _summarise_models(slot_profiles: DataFrame) -> DataFrame:
    initial_centres = sort_array(collect_list(struct("slot", "start_y")))
    return slot_profiles.groupBy(
        "model_name", "k", "iterations", "converged", "sse"
    ).agg(
        F.sum("size").alias("points"),
        initial_centres["start_y"].alias("start_ys"),
        count_if(col("size") > 0).alias("clusters"),
    )
