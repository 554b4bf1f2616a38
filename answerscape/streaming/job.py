"""Base classes for streaming jobs: storage layout, checkpointing and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from answerscape.bounded import create_local_df
from answerscape.session import default_settings, is_single_machine
from answerscape.sources.folders import Folder
from answerscape.sources.versioned import VersionedTable

# No job waits for a watermark before emitting rows, so no-data micro-batches are unnecessary.
STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# State that is never evicted grows with the data, so store it in RocksDB instead of on the heap.
GROWING_STATE_SETTINGS = {
    **STREAM_SETTINGS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder``.

    The job can be stopped or crash at any time. Restarting it with the same folder and source
    resumes processing without data loss or double counting.

    Attributes:
        settings: Default Spark settings for the stream. Values set on the session take precedence.
    """

    settings: Mapping[str, str] = STREAM_SETTINGS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, source: DataFrame, **trigger) -> StreamingQuery:
        """Start the query on ``source``, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self._writer(source).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        settings = dict(self.settings)
        if is_single_machine(self.spark):
            # State partitions are never coalesced, and each of the default 200 would commit files.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        with default_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, source: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(source, availableNow=True).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @abstractmethod
    def _writer(self, source: DataFrame) -> DataStreamWriter:
        """Transform ``source`` and return a writer configured with the job's sink."""


class AppendJob(StreamJob):
    """A job with append-only output. Spark's file sink commits each batch exactly once."""

    schema: str
    partition_by: Sequence[str] = ()

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def result(self) -> DataFrame:
        return self._stored()

    def _stored(self) -> DataFrame:
        table_folder = Folder(self.spark, f"{self.folder}/table")
        if not table_folder.has("_spark_metadata"):
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(table_folder.path)

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        writer = self.transform(source).writeStream.format("parquet")
        return writer.partitionBy(*self.partition_by).option(
            "path", f"{self.folder}/table"
        )


class UpsertJob(StreamJob):
    """A job that runs a streaming aggregation and upserts the groups that each batch updates."""

    schema: str
    key: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, f"{folder}/table", self.schema, self.key)

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Aggregate ``source`` to one row per key."""

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            self.transform(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, updates: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(updates, batch_id):
            # A retried batch must still run to commit its state, even if its rows are already written.
            updates.write.format("noop").mode("append").save()
