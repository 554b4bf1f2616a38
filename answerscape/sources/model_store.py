"""Model persistence, including all state needed for inference or to resume training."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from answerscape.bounded import broadcast_if_small, collect_bounded, create_local_df
from answerscape.model import Model
from answerscape.settings import FitSettings
from answerscape.sources.versioned import VersionedTable

_CENTRES_SCHEMA = (
    "model_name string, k int, iterations int, converged boolean, "
    "spread bigint, eta double, max_iter int, medians boolean, slot bigint, cx bigint, cy bigint"
)
_PROFILE_COLUMN_TYPES = {
    "size": "bigint",
    "language": "string",
    "language_pct": "double",
    "median_score": "bigint",
}
_STORE_SCHEMA = ", ".join(
    [
        _CENTRES_SCHEMA,
        "languages array<string>",
        *map(" ".join, _PROFILE_COLUMN_TYPES.items()),
    ]
)


@dataclass(frozen=True)
class SavedModels:
    """Models and metadata loaded from a ``ModelStore``.

    Attributes:
        models: The models, sorted by k, then name.
        languages: The languages encoded on the models' x axis, in order.
        profiles: ``model_name, slot, size, language, language_pct, median_score``, small enough to
            use as a lookup table in any join. Profile columns are null if no profile was saved.
    """

    models: list[Model]
    languages: tuple[str, ...]
    profiles: DataFrame

    def only_model(self) -> Model:
        """Return the single saved model. Raises ``ValueError`` unless there is exactly one."""
        if len(self.models) != 1:
            raise ValueError(f"expected one saved model, found {len(self.models)}")
        return self.models[0]


class ModelStore:
    """A versioned table with one row per model and slot. Saves are atomic."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._table = VersionedTable(spark, folder, _STORE_SCHEMA)

    def is_empty(self) -> bool:
        """Return whether the store has no committed version."""
        return self._table.latest() is None

    def save(
        self,
        models: Sequence[Model],
        languages: Sequence[str],
        profiles: DataFrame | None = None,
    ) -> None:
        """Overwrite the store. ``profiles`` is the output of ``compute_cluster_profiles``."""
        centre_rows = []
        for model in models:
            state = (model.name, model.k, model.iterations, model.converged)
            model_fields = (*state, *astuple(model.settings))
            centres = zip(model.slots.tolist(), model.centres.tolist())
            centre_rows += [(*model_fields, slot, *centre) for slot, centre in centres]
        df = create_local_df(self._table.spark, centre_rows, _CENTRES_SCHEMA)
        if profiles is None:
            df = df.withColumns(
                {
                    name: lit(None).cast(dtype)
                    for name, dtype in _PROFILE_COLUMN_TYPES.items()
                }
            )
        else:
            df = df.join(profiles, ["model_name", "slot"], "left")
        self._table.replace(
            df.withColumn("languages", lit(list(languages))).coalesce(1)
        )

    def load(self) -> SavedModels:
        """Load the most recently saved models."""
        stored_df = self._table.read()
        rows_by_model = defaultdict(list)
        for row in collect_bounded(
            stored_df.drop("languages", *_PROFILE_COLUMN_TYPES), "saved centres"
        ):
            rows_by_model[row.model_name].append(row)
        if not rows_by_model:
            raise FileNotFoundError(f"no model has been saved in {self._folder}")
        models = [
            Model.of(
                name,
                [(row.slot, row.cx, row.cy) for row in (first, *rest)],
                settings=FitSettings(
                    first.spread, first.eta, first.max_iter, first.medians
                ),
                k=first.k,
                iterations=first.iterations,
                converged=first.converged,
            )
            for name, (first, *rest) in rows_by_model.items()
        ]
        slot_count = sum(map(len, rows_by_model.values()))
        return SavedModels(
            sorted(models, key=lambda model: (model.k or 0, model.name)),
            tuple(stored_df.select("languages").first().languages),
            broadcast_if_small(
                stored_df.select("model_name", "slot", *_PROFILE_COLUMN_TYPES),
                slot_count,
            ),
        )
