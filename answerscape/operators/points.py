"""Convert answered questions to points and build the histogram used for model fitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from answerscape.bounded import collect_bounded, coalesce_by_row_count, create_local_df
from answerscape.errors import DataQualityError
from answerscape.functions.languages import language_index, language_name
from answerscape.operators.threads import answered, summarise_threads
from answerscape.session import checkpoint
from answerscape.settings import FitSettings

OUTCOMES = ("unanswered", "no_tag", "unlisted_tag", "point")


def encode_language(df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Add ``lang_index``, and drop rows whose tag does not exactly match a listed language."""
    return df.withColumn("lang_index", language_index(languages)).filter(
        col("lang_index") >= 0
    )


def build_question_points(
    postings: DataFrame, languages: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``qid, lang_index, y`` for each answered question in a listed language.

    Posts are processed separately per group of ``by`` columns, which are kept in the output.
    """
    return encode_language(answered(summarise_threads(postings, by)), languages).select(
        *by, "qid", "lang_index", col("high_score").cast("bigint").alias("y")
    )


def with_language_axis(
    df: DataFrame, languages: Sequence[str], spread: int = FitSettings.spread
) -> DataFrame:
    """Add the ``language`` name and its ``x`` coordinate, both derived from ``lang_index``."""
    return df.withColumns(
        {
            "language": language_name(languages),
            "x": col("lang_index").cast("bigint") * spread,
        }
    )


def vectorize(
    points: DataFrame, languages: Sequence[str], spread: int = FitSettings.spread
) -> DataFrame:
    """Convert points to the output schema: ``qid, language, x, y``."""
    return with_language_axis(points, languages, spread).select(
        "qid", "language", "x", "y"
    )


def count_cells(points: DataFrame, *by: str) -> DataFrame:
    """Aggregate identical points into ``lang_index, y, weight``, per group of ``by`` columns."""
    return points.groupBy(*by, "lang_index", "y").agg(count("*").alias("weight"))


@dataclass(frozen=True)
class Histogram:
    """Histogram cells, materialised for repeated reads.

    Scores are small integers with a long thin tail, so billions of points aggregate to thousands
    of cells without losing anything needed for fitting or reporting. Posts are read once; all
    downstream steps read the cells.

    Attributes:
        cells: ``lang_index, y, weight``.
        sizes: Point count per ``lang_index``, for the languages that have any.
        widest: The maximum number of cells in any one language.
    """

    cells: DataFrame
    sizes: Mapping[int, int]
    widest: int

    @classmethod
    def of_points(cls, points: DataFrame) -> Histogram:
        """Build a histogram by aggregating ``points`` into cells and checkpointing them."""
        return cls.of_cells(count_cells(points))

    @classmethod
    def of_cells(cls, cells: DataFrame) -> Histogram:
        """Build a histogram by checkpointing pre-aggregated cells."""
        return cls.of_stored(checkpoint(cells))

    @classmethod
    def of_stored(cls, cells: DataFrame) -> Histogram:
        """Build a histogram from cells that are already materialised."""
        totals = cells.groupBy("lang_index").agg(
            F.sum("weight").alias("points"), count("*").alias("cells")
        )
        language_totals = collect_bounded(totals, "language totals")
        return cls(
            coalesce_by_row_count(cells, sum(row.cells for row in language_totals)),
            sizes={row.lang_index: row.points for row in language_totals},
            widest=max((row.cells for row in language_totals), default=0),
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that ``cells`` belongs to."""
        return self.cells.sparkSession

    @property
    def language_count(self) -> int:
        """The exclusive upper bound of ``lang_index`` in the cells."""
        return max(self.sizes, default=-1) + 1

    @property
    def points(self) -> int:
        """The number of points."""
        return sum(self.sizes.values())


def require_point_count(actual: int, expected: int | None) -> None:
    """Raise ``DataQualityError`` if ``expected`` is set and the point count differs from it."""
    if expected is not None and actual != expected:
        raise DataQualityError(f"expected {expected} points, found {actual}")


def count_question_outcomes(
    postings: DataFrame, languages: Sequence[str], expected_points: int | None = None
) -> DataFrame:
    """Count the questions that produce a point, and the excluded questions by reason.

    Returns ``outcome, questions`` with a row for each of ``OUTCOMES``.
    """
    outcome = (
        when(col("best_score").isNull(), "unanswered")
        .when(col("tag").isNull(), "no_tag")
        .when(language_index(languages) < 0, "unlisted_tag")
        .otherwise("point")
    )
    totals = summarise_threads(postings).groupBy(outcome).count()
    counts = dict.fromkeys(OUTCOMES, 0) | dict(
        collect_bounded(totals, "outcomes", len(OUTCOMES))
    )
    require_point_count(counts["point"], expected_points)
    return create_local_df(
        postings.sparkSession, counts.items(), "outcome string, questions bigint"
    )
