"""A versioned Parquet table with atomic overwrites, appends and upserts.

Each write goes to a new subfolder and becomes visible only once a commit marker of the same name
exists in ``_commits``. A version is either a full snapshot or a delta of new rows, so the cost of
an upsert scales with its input rather than the table size. Deltas are merged into the latest
snapshot on read. Files are never modified or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from answerscape.bounded import create_local_df
from answerscape.operators.skew import KeySet
from answerscape.sources.folders import Folder

_DELTA, _FULL = "delta", "full"


class _Version(NamedTuple):
    """A table version, ordered by number. A compacted snapshot sorts after its last delta."""

    number: int
    kind: str
    token: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.token}"


class VersionedTable:
    """A table stored in ``folder``. It reads as empty until the first version is committed.

    Args:
        schema: The table schema as a DDL string.
        key: The merge key columns for ``upsert``. Tables without a key use ``append`` instead.
        max_deltas: The number of deltas that triggers compaction into a full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str] = (),
        max_deltas: int = 32,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._commits = Folder(spark, f"{folder}/_commits")
        self._schema = schema
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._key = list(key)
        self._max_deltas = max_deltas

    def latest(self) -> int | None:
        """Return the latest committed version number, or None if there are no commits."""
        return max((version.number for version in self._versions()), default=None)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, defaulting to the latest version."""
        snapshot, deltas = self._layers(as_of)
        base_df = (
            self._read(snapshot)
            if snapshot
            else create_local_df(self.spark, [], self._schema)
        )
        if not deltas:
            return base_df
        if not self._key:
            return base_df.unionByName(self._read(*deltas).select(*self._columns))
        latest_df = self._newest(deltas)
        upserts_df = latest_df.filter(~col("_deleted")).select(*self._columns)
        if not snapshot:
            return upserts_df
        return upserts_df.unionByName(
            KeySet(latest_df.select(*self._key)).drop(base_df)
        )

    def delta(self, number: int) -> DataFrame:
        """Read the rows written by the append or upsert with this version number."""
        (delta,) = (
            v for v in self._versions() if (v.number, v.kind) == (number, _DELTA)
        )
        return self._read(delta).select(*self._columns)

    def replace(self, df: DataFrame, number: int | None = None) -> bool:
        """Overwrite the table with ``df``.

        For idempotent retries, pass an increasing version ``number`` with each write. If that
        version is already committed, the write is skipped and False is returned.
        """
        return self._write_once(df.select(*self._columns), _FULL, number)

    def append(self, df: DataFrame, number: int | None = None) -> bool:
        """Append ``df`` to the table. See ``replace`` for ``number``."""
        if self._key:
            raise ValueError("a table with a key takes upserts, not appends")
        return self._write_delta(df, number, deleted=lit(False))

    def upsert(
        self, df: DataFrame, number: int | None = None, deleted: Column | None = None
    ) -> bool:
        """Upsert ``df``, replacing all stored rows that have a matching key.

        ``df`` must have at most one row per key. Where ``deleted`` is true, the key is deleted
        instead. See ``replace`` for ``number``.
        """
        if not self._key:
            raise ValueError("a table without a key cannot be upserted")
        return self._write_delta(df, number, lit(False) if deleted is None else deleted)

    def compact(self) -> None:
        """Compact the deltas into a full snapshot so that reads need only a plain scan."""
        if deltas := self._layers()[1]:
            self._write(self.read(), _FULL, deltas[-1].number)

    def superseded(self) -> list[str]:
        """List the marker and data paths the last two versions don't need, for a retention job."""
        versions = self._versions()
        snapshot = self._layers(versions[-1].number - 1)[0] if versions else None
        names = [
            version.name for version in versions if snapshot and version < snapshot
        ]
        return [
            "/".join(path)
            for path in product((self._commits.path, self._folder), names)
        ]

    def _versions(self) -> list[_Version]:
        parts = (name.split("-") for name in self._commits.names())
        return sorted(
            _Version(int(number), kind, token) for number, kind, token in parts
        )

    def _layers(
        self, as_of: int | None = None
    ) -> tuple[_Version | None, list[_Version]]:
        snapshot, deltas = None, []
        for version in self._versions():
            if as_of is not None and version.number > as_of:
                break
            if version.kind == _FULL:
                snapshot, deltas = version, []
            else:
                deltas.append(version)
        return snapshot, deltas

    def _newest(self, deltas: Sequence[_Version]) -> DataFrame:
        if len(deltas) == 1:
            return self._read(deltas[0])
        delta_dfs = (self._read(v).withColumn("_number", lit(v.number)) for v in deltas)
        row_num = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc("_number"))
        )
        return (
            reduce(DataFrame.union, delta_dfs)
            .withColumn("_age", row_num)
            .filter(col("_age") == 1)
        )

    def _read(self, *versions: _Version) -> DataFrame:
        # All versions must be of the same kind, since the first one determines the schema.
        schema = (
            self._schema
            if versions[0].kind == _FULL
            else f"{self._schema}, _deleted boolean"
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{self._folder}/{v.name}" for v in versions)
        )

    def _write_delta(self, df: DataFrame, number: int | None, deleted: Column) -> bool:
        delta_df = df.select(*self._columns, deleted.alias("_deleted"))
        written = self._write_once(delta_df, _DELTA, number)
        if len(self._layers()[1]) >= self._max_deltas:
            self.compact()
        return written

    def _write_once(self, df: DataFrame, kind: str, number: int | None) -> bool:
        latest_number = self.latest()
        next_number = 0 if latest_number is None else latest_number + 1
        if number is not None and number < next_number:
            return False
        self._write(df, kind, next_number if number is None else number)
        return True

    def _write(self, df: DataFrame, kind: str, number: int) -> None:
        version = _Version(number, kind, uuid.uuid4().hex)
        df.write.parquet(f"{self._folder}/{version.name}")
        self._commits.touch(version.name)
