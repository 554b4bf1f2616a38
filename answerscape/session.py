"""Spark session setup and shared storage for checkpoints and intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from answerscape.sources.folders import Folder, ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Fits and streams run the same few plans repeatedly. With a larger codegen cache and a class
    # loader shared by all streams, each plan is compiled only once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("answerscape")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(config or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, without overriding keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None:
        sc.setCheckpointDir(configured_dir or _get_local_folder(spark))
    elif configured_dir and not Folder(spark, configured_dir).holds(
        Folder(spark, current_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    return sc.getCheckpointDir()


def temporary_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Create a scratch folder under the shared folder, deleted when its ``with`` block exits."""
    return ScratchFolder(spark, get_shared_folder(spark), prefix)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, cleaned up when the application exits."""
    return f"{temporary_folder(spark, prefix).path}/{prefix}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss.

    Upstream shuffle files are removed immediately instead of at a later garbage collection.
    """
    get_shared_folder(df.sparkSession)
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        # The cleanup setting is captured at plan creation, so build a new plan here.
        cleanup_enabled_df = df.select("*")
    return cleanup_enabled_df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session uses a local master."""
    return spark.sparkContext.master.startswith("local")


def _get_local_folder(spark: SparkSession) -> str:
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="answerscape-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
