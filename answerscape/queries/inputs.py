"""Shared query inputs derived from the input tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from answerscape.functions.languages import language_name
from answerscape.model import Model
from answerscape.operators.assignment import label
from answerscape.operators.changes import ChangeSet, get_latest_changes
from answerscape.operators.kmeans import fit, fit_all
from answerscape.operators.parsing import parse_posts
from answerscape.operators.points import Histogram, count_cells, build_question_points
from answerscape.session import new_scratch_path, temporary_folder
from answerscape.sources.dump import write_lines
from answerscape.sources.tables import Tables

DEFAULT_MODEL = "k45"
K_SWEEP = "k_sweep"
TUNING = "tuning"


class QueryInputs(Tables):
    """The input tables, with helpers for commonly derived DataFrames and models."""

    def points(self) -> DataFrame:
        """Build the question points from ``postings``."""
        return build_question_points(self.postings, self.languages)

    def cells(self) -> DataFrame:
        """Aggregate the points into histogram cells, for queries that read them once."""
        return count_cells(self.points())

    def histogram(self) -> Histogram:
        """Materialise the histogram of the points, for queries that read it repeatedly."""
        return Histogram.of_points(self.points())

    def dump_cells(self) -> DataFrame:
        """Compute the histogram cells of the raw dump, whose posts differ from ``postings``."""
        return count_cells(
            build_question_points(parse_posts(self.posting_lines), self.languages)
        )

    def changed_postings(self) -> DataFrame:
        """Return ``postings`` with ``posting_changes`` applied."""
        return ChangeSet(get_latest_changes(self.posting_changes)).apply(self.postings)

    def changed_points(self) -> DataFrame:
        """Build the question points from ``changed_postings``."""
        return build_question_points(self.changed_postings(), self.languages)

    def label(self, df: DataFrame, models: Sequence[Model]) -> DataFrame:
        """Assign each point or cell to its nearest centre in each model."""
        return label(df, models, len(self.languages))

    def by_language(self, df: DataFrame) -> DataFrame:
        """Replace ``lang_index`` with a leading ``language`` column."""
        return df.select(language_name(self.languages).alias("language"), "*").drop(
            "lang_index"
        )

    def default_start(self) -> Model:
        """Load the default model with its stored initial centres."""
        return self.start_model(DEFAULT_MODEL)

    def default_fit(self) -> tuple[Histogram, Model]:
        """Return the histogram and the default model fitted to it."""
        histogram = self.histogram()
        return histogram, fit(histogram, self.default_start())

    def study_fits(self, study: str) -> tuple[Histogram, list[Model]]:
        """Return the histogram and all models in ``study`` fitted to it."""
        histogram = self.histogram()
        return histogram, fit_all(histogram, self.start_models(study))

    @contextmanager
    def dump(self) -> Iterator[str]:
        """Yield a temporary folder containing ``posting_lines`` as text files, deleted on exit."""
        with temporary_folder(self.spark, "dump") as temp_dir:
            write_lines(self.posting_lines, dump_path := (temp_dir / "files").path)
            yield dump_path

    def scratch(self, purpose: str) -> str:
        """Return a new scratch path for a job's output."""
        return new_scratch_path(self.spark, purpose)
