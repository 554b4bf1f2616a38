"""Helpers for processing rows in Python workers as size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from answerscape.llm.arrays import lengths_to_offsets, run_starts
from answerscape.llm.expressions import as_valid_text
from answerscape.llm.texts import Texts

Value = TypeVar("Value")
Columns = dict[str, object]

# Intermediate arrays need tens of bytes per byte of text, or one feature vector per row.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 1 << 10
_KEY_BYTES = 64


def share(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a model of bounded size and return a function that loads it in a task."""
    payload = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(payload.value)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``, or a single element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def text_slices(
    values: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a text column into slices small enough to process in memory."""
    return slice_by_weight(byte_lengths(values) + _ROW_BYTES, limit)


def apply_text_udf(
    func_factory: Callable[[], Callable[[Texts], Columns]],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a struct from each row's text with an Arrow UDF. Other columns stay in the JVM.

    ``func_factory`` runs once per task and returns the function that maps texts to struct fields.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in _iter_releasing_memory(batches):
            for rows in text_slices(batch, slice_bytes):
                yield pa.record_batch(
                    func(Texts.of(batch[rows])), arrow_schema
                ).to_struct_array()

    return arrow_udf(process_texts, return_type)(as_valid_text(column))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch, Texts], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of rows and its ``text`` column, emitting any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_releasing_memory(batches):
            for chunk in map(batch.__getitem__, text_slices(batch["text"])):
                yield pa.record_batch(
                    func(chunk, Texts.of(chunk["text"])), arrow_schema
                )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    size_func: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Group by the numeric column ``sort_cols[0]`` and apply ``func`` to slices of whole groups.

    Small groups are batched together, so cost scales with data size rather than group count.
    ``size_func`` returns the size of each row in bytes. The caller must bound the group size. If
    ``sort_cols`` defines a total order, a retried task sees the same slices in the same order, so
    its output is deterministic.
    """
    sorted_df = df.repartition(sort_cols[0]).sortWithinPartitions(*sort_cols)
    return map_contiguous_groups(sorted_df, sort_cols[0], func, schema, size_func)


def map_contiguous_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    size_func: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Like ``map_groups``, for input where rows with the same ``key`` are already contiguous."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _group_slices(_iter_releasing_memory(batches), key, size_func):
            for columns in func(groups):
                yield pa.record_batch(columns, arrow_schema)

    return df.mapInArrow(process_groups, schema)


def _iter_releasing_memory(batches: Iterator[Value]) -> Iterator[Value]:
    """Release unused Arrow memory after each batch, as reused workers would otherwise retain it."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def _group_slices(
    batches: Iterator[pa.RecordBatch],
    key: str,
    size_func: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole groups, buffering each batch's last slice as groups can span batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        bounds = np.append(run_starts(rows[key].to_numpy()), len(rows))
        sizes = np.add.reduceat(
            size_func(rows).astype(np.int64) + _KEY_BYTES, bounds[:-1]
        )
        chunks = [
            rows[bounds[s.start] : bounds[s.stop]]
            for s in slice_by_weight(sizes, SLICE_BYTES)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending
