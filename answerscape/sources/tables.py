"""Readers for the input tables, stored as Parquet in a single folder."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from answerscape import schemas
from answerscape.bounded import collect_bounded
from answerscape.errors import DataQualityError
from answerscape.model import Model
from answerscape.settings import FitSettings

# Capped because the language list is embedded in query plans as a literal.
MAX_LANGUAGES = 10_000
BATCH_BYTES = 64 << 30


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files in ``folder`` and its subfolders as a stream.

    A backlog is processed in batches of about ``batch_bytes``. No job depends on batch order.
    """
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


class Tables:
    """Lazily loads the input tables stored at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @cached_property
    def postings(self) -> DataFrame:
        """Typed posts."""
        return self._read("postings", schemas.POSTINGS_SCHEMA)

    @cached_property
    def posting_lines(self) -> DataFrame:
        """An archived raw dump, one row per line."""
        return self._read("posting_lines", schemas.POSTING_LINES_SCHEMA)

    @cached_property
    def posting_changes(self) -> DataFrame:
        """The archived feed of changes made after ``postings`` was exported."""
        return self._read("posting_changes", schemas.POSTING_CHANGES_SCHEMA)

    @cached_property
    def languages(self) -> tuple[str, ...]:
        """The languages to analyse, ordered by ``lang_index``."""
        rows = collect_bounded(
            self._read("languages", schemas.LANGUAGES), "languages", MAX_LANGUAGES
        )
        names = {row.lang_index: row.lang_name for row in rows}
        if names.keys() != set(range(len(rows))):
            raise DataQualityError("lang_index must run from 0 without gaps or repeats")
        return tuple(names[index] for index in range(len(rows)))

    def start_model(self, name: str, settings: FitSettings = FitSettings()) -> Model:
        """Load the named model with its stored initial centres."""
        return Model.of(name, self._start_centres([name])[name], settings=settings)

    def start_models(self, study: str | None = None) -> list[Model]:
        """Load the models in ``fit_settings`` by ascending k, optionally filtered by study."""
        settings_df = self._read("fit_settings", schemas.FIT_SETTINGS_SCHEMA)
        if study is not None:
            settings_df = settings_df.filter(col("study") == study)
        rows = collect_bounded(settings_df, "fit settings")
        centres = self._start_centres([row.model_name for row in rows])
        return [
            Model.of(
                row.model_name,
                centres[row.model_name],
                settings=FitSettings(row.spread, row.eta, row.max_iter),
                k=row.per_language,
            )
            for row in sorted(rows, key=lambda row: (row.per_language, row.model_name))
        ]

    def _start_centres(
        self, names: Sequence[str]
    ) -> dict[str, list[tuple[int, int, int]]]:
        centres_df = self._read("start_centres", schemas.START_CENTRES_SCHEMA)
        filtered_df = centres_df.filter(col("model_name").isin(names))
        centres = defaultdict(list)
        for name, slot, cx, cy in collect_bounded(filtered_df, "starting centres"):
            centres[name].append((slot, cx, cy))
        if missing := [name for name in names if name not in centres]:
            raise DataQualityError(
                f"no starting centres for model: {', '.join(missing)}"
            )
        return centres

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
