"""Replay an archived table through a streaming job, for backfills or testing.

Rows are copied unchanged to a landing folder in a few batches. After each batch, the job resumes
from its checkpoint, processes the available data and stops, as it would in a scheduled run. The
temporary copy is deleted afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from answerscape.session import temporary_folder
from answerscape.sources.dump import stream_lines, write_lines
from answerscape.sources.folders import Folder
from answerscape.sources.tables import stream_table
from answerscape.streaming.job import StreamJob

DELIVERIES = 3

# Batch boundaries are accurate to within 1% of the row count.
_QUANTILE_ACCURACY = 100


def replay_dump(lines: DataFrame, job: StreamJob, deliveries: int = DELIVERIES) -> None:
    """Replay ``file_name, line_text`` rows as text files, keeping each file in a single batch."""
    with temporary_folder(job.spark, "replay") as temp_folder:
        write_lines(lines, (temp_folder / "staging").path)
        files = _list_partitions(temp_folder / "staging")
        batches = [
            files[index::deliveries] for index in range(min(deliveries, len(files)))
        ]
        _deliver(
            batches, temp_folder / "landing", job, partial(stream_lines, job.spark)
        )


def replay_feed(
    changes: DataFrame, job: StreamJob, deliveries: int = DELIVERIES
) -> None:
    """Replay the change feed in ``logged_at`` order."""
    replay(changes, job, unix_micros("logged_at"), deliveries)


def replay(
    df: DataFrame, job: StreamJob, order: Column, deliveries: int = DELIVERIES
) -> None:
    """Replay ``df`` as Parquet files in batches of roughly equal size, by ascending ``order``."""
    quantiles = [index / deliveries for index in range(1, deliveries + 1)]
    (upper_bounds,) = df.agg(
        percentile_approx(order, quantiles, _QUANTILE_ACCURACY)
    ).first()
    batch_index = sum(
        ((order > bound).cast("int") for bound in (upper_bounds or [])[:-1]), lit(0)
    )

    with temporary_folder(job.spark, "replay") as temp_folder:
        staging = temp_folder / "staging"
        df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            staging.path
        )
        partitions = sorted(
            _list_partitions(staging), key=lambda p: int(p.path.rpartition("=")[2])
        )
        read_stream = partial(stream_table, job.spark, schema=df.schema)
        _deliver(
            [[partition] for partition in partitions],
            temp_folder / "landing",
            job,
            read_stream,
        )


def _list_partitions(staging: Folder) -> list[Folder]:
    return [staging / name for name in staging.names() if "=" in name]


def _deliver(
    deliveries: Sequence[Sequence[Folder]],
    landing: Folder,
    job: StreamJob,
    read_stream: Callable[[str], DataFrame],
) -> None:
    landing.create()
    for batch in deliveries or [[]]:
        for partition in batch:
            partition.move_into(landing)
        job.catch_up(read_stream(landing.path))
