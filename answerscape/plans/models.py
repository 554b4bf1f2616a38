"""Jobs that train and save models, or refit, resume and apply saved ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from answerscape import schemas
from answerscape.bounded import collect_bounded, create_broadcast_df
from answerscape.model import Model
from answerscape.operators.assignment import dist2, label, label_cells
from answerscape.operators.kmeans import CLUSTER, fit, fit_all
from answerscape.operators.model_tables import build_centre_table
from answerscape.operators.points import Histogram, count_cells, build_question_points
from answerscape.operators.profiles import (
    compute_cluster_profiles,
    compute_model_errors,
)
from answerscape.operators.seeding import (
    SeedingRequest,
    sample_initial_models,
    require_every_language,
)
from answerscape.operators.shapes import fit_shapes, compute_thread_shapes
from answerscape.plans.ingest import load_dump_points
from answerscape.session import checkpoint
from answerscape.settings import AnalysisSettings
from answerscape.sources.model_store import ModelStore
from answerscape.sources.outputs import write_table
from answerscape.sources.versioned import VersionedTable


def train(
    histogram: Histogram,
    initial_model: Model,
    languages: Sequence[str],
    store: ModelStore,
) -> Model:
    """Fit a model and save it with its cluster profiles."""
    model = fit(histogram, initial_model)
    _save_with_profiles(histogram, [model], languages, store)
    return model


def refit(histogram: Histogram, store: ModelStore) -> list[Model]:
    """Refit the saved models on new points, warm-starting from their centres, and save them."""
    saved = store.load()
    models = fit_all(histogram, [model.restarted() for model in saved.models])
    _save_with_profiles(histogram, models, saved.languages, store)
    return models


def best_of_restarts(
    histogram: Histogram,
    store: ModelStore,
    settings: AnalysisSettings,
    num_restarts: int = 5,
) -> DataFrame:
    """Fit several independently initialised models together and save the one with the lowest SSE.

    Returns:
        The ``build_centre_table`` rows for all models, with ``run_no``, ``sse`` and ``is_best``.
    """
    if not settings.skip_empty_languages:
        require_every_language(settings.languages, histogram.sizes)
    runs = range(1, num_restarts + 1)
    seeding_requests = [
        SeedingRequest(f"run{run}", settings.per_language, settings.seed + run)
        for run in runs
    ]
    models = fit_all(
        histogram, sample_initial_models(histogram, seeding_requests, settings.fit)
    )
    errors = compute_model_errors(label_cells(histogram, models), models).select(
        "model_name", "sse"
    )
    sse_by_model = dict(collect_bounded(errors, "errors"))
    best_model = min(models, key=lambda model: sse_by_model[model.name])
    _save_with_profiles(histogram, [best_model], settings.languages, store)
    run_metrics = create_broadcast_df(
        histogram.spark,
        [
            (model.name, run, sse_by_model[model.name], model is best_model)
            for run, model in zip(runs, models)
        ],
        "model_name string, run_no int, sse double, is_best boolean",
    )
    return build_centre_table(histogram.spark, models).join(run_metrics, "model_name")


def resumable_fit(
    postings: DataFrame,
    initial_models: Sequence[Model],
    languages: Sequence[str],
    checkpoint_dir: str,
    stop_after: int | None = None,
    save_every: int = 50,
) -> list[Model]:
    """Fit models with checkpoints, so a later call with the same ``checkpoint_dir`` can resume.

    The histogram cells, which are the expensive part, are saved once. Each model's centres,
    iteration count and state are saved every ``save_every`` iterations. Saved work is not
    recomputed.

    Args:
        stop_after: Return once every model has finished or run this many iterations in total.
    """
    spark = postings.sparkSession
    cells_table = VersionedTable(spark, f"{checkpoint_dir}/cells", schemas.CELLS_SCHEMA)
    if cells_table.latest() is None:
        cells_table.replace(count_cells(build_question_points(postings, languages)))
    histogram = Histogram.of_stored(cells_table.read())

    store = ModelStore(spark, f"{checkpoint_dir}/models")
    models = (
        list(initial_models)
        if store.is_empty()
        else _load_resumed_models(store, initial_models, languages)
    )
    while pending := [model for model in models if model.steps_left(stop_after)]:
        next_save_iteration = min(
            m.iterations + min(save_every, m.steps_left(stop_after)) for m in pending
        )
        models = fit_all(histogram, models, pause_after=next_save_iteration)
        store.save(models, languages)
    return models


def label_dump(
    spark: SparkSession,
    dump_path: str,
    output: str,
    store: ModelStore,
    strict: bool = False,
) -> DataFrame:
    """Label a dump's questions with a saved model and write them to the ``labels`` table.

    Uses the saved model's languages and spread. ``cluster_language`` and ``cluster_median``
    describe the question's cluster at training time.
    """
    saved = store.load()
    points = load_dump_points(
        spark, dump_path, output, AnalysisSettings(saved.languages, strict=strict)
    )
    labels = (
        label(points, saved.models, len(saved.languages))
        .join(saved.profiles, list(CLUSTER))
        .select(
            "model_name",
            "qid",
            "x",
            "y",
            "slot",
            dist2().alias("dist2"),
            col("language").alias("cluster_language"),
            col("median_score").alias("cluster_median"),
        )
    )
    return write_table(labels, output, "labels")


def cluster_thread_shapes(postings: DataFrame, output: str) -> DataFrame:
    """Assign each answered question a ``cluster_no`` by thread shape, and write ``shape_model``."""
    shapes = checkpoint(compute_thread_shapes(postings))
    model = fit_shapes(shapes)
    write_table(model.to_table(postings.sparkSession), output, "shape_model")
    return model.label(shapes)


def _save_with_profiles(
    histogram: Histogram,
    models: Sequence[Model],
    languages: Sequence[str],
    store: ModelStore,
) -> None:
    store.save(
        models,
        languages,
        compute_cluster_profiles(label_cells(histogram, models), languages),
    )


def _load_resumed_models(
    store: ModelStore, initial_models: Sequence[Model], languages: Sequence[str]
) -> list[Model]:
    saved = store.load()
    models_by_name = {model.name: model for model in saved.models}
    models_match = {m.name: m.settings for m in saved.models} == {
        m.name: m.settings for m in initial_models
    }
    if not models_match or saved.languages != tuple(languages):
        raise ValueError(
            "the saved progress belongs to other models, settings or languages"
        )
    return [models_by_name[initial_model.name] for initial_model in initial_models]
