"""Size-checked helpers for all transfers of small tables between the driver and Spark.

Settings, centres, hot keys and per-language totals are inherently small. Posts, points and score
histograms are not, and are never collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from answerscape.errors import SizeLimitError

SMALL_TABLE_MAX_ROWS = 1_000_000
SMALL_TABLE_MAX_BYTES = 128 << 20

_ROWS_PER_PARTITION = 100_000
_BYTES_PER_TASK = 500_000


def collect_bounded(
    df: DataFrame, description: str, limit: int = SMALL_TABLE_MAX_ROWS
) -> list[Row]:
    """Collect all rows to the driver. Raise ``SizeLimitError`` above ``limit``; never truncate."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"expected at most {limit:,} rows of {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from Python tuples, in as few partitions as the task size limit allows.

    The rows are converted through Arrow, so reading them needs no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    table = pa.Table.from_arrays(arrays, schema=arrow_schema)
    return spark.createDataFrame(table, spark_schema).coalesce(
        table.nbytes // _BYTES_PER_TASK + 1
    )


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a materialised aggregate to a partition count based on its row count.

    An aggregate is often far smaller than the data whose partitioning it inherits. If it fits in a
    single partition, grouping it again needs no shuffle.
    """
    return df.coalesce(row_count // _ROWS_PER_PARTITION + 1)


def estimate_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the approximate data size in bytes."""
    row_bytes = octet_length(struct("*").cast("string"))
    row_count, size_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return row_count, size_bytes or 0


def broadcast_if_small(df: DataFrame, max_rows: int, size_bytes: int = 0) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise leave it to a shuffle join.

    ``max_rows`` is an upper bound on its row count. Also pass ``size_bytes`` if rows may be wide.
    """
    return (
        broadcast(df)
        if max_rows <= SMALL_TABLE_MAX_ROWS and size_bytes <= SMALL_TABLE_MAX_BYTES
        else df
    )


def create_broadcast_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, with a broadcast hint if it is small enough."""
    rows = list(rows)
    return broadcast_if_small(create_local_df(spark, rows, schema), len(rows))
