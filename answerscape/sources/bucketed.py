"""Posts stored in two layouts, bucketed by id and by thread, so lookups never shuffle them.

Both layouts are bucketed Spark tables. A lookup scans only the buckets for its keys and shuffles
only the keys, regardless of their number. Each bucket is read by a single task, so rows with hot
keys are stored separately in unbucketed files that can be written and read in parallel.

Bucketing by id already distributes a hot thread's posts, so they are not stored twice. Hot-thread
posts in bucket ``n`` go to a separate partition, ``bucket = -1 - n``, which both lookups read.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from answerscape import schemas
from answerscape.bounded import collect_bounded, create_local_df
from answerscape.functions.posts import in_thread, thread_id
from answerscape.operators.changes import ThreadFilter
from answerscape.operators.skew import (
    MAX_BROADCAST_KEYS,
    MIN_HOT_ROWS,
    hot_keys,
    split_by_hot_keys,
)
from answerscape.session import checkpoint, default_settings
from answerscape.settings import SEED
from answerscape.sources.folders import Folder

# Sized so that one task can sort a bucket without spilling (about 300 MB).
POSTS_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 8
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000
# Minimum expected number of sampled rows per full bucket or hot key.
_SAMPLED_POSTS = 100

# Posts are over 10x larger in memory than on disk, so a default-sized input split would spill.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "32m"}
# Each task writes at most two partitions. Staying below the writer limit avoids a sort.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
_SCHEMAS = {
    "id": schemas.POSTINGS_SCHEMA,
    "thread": f"{schemas.POSTINGS_SCHEMA}, thread bigint",
}


class BucketedPosts:
    """A bucketed copy of the posts in ``folder``, committed by a marker with the bucket count.

    Read methods return context managers; their DataFrames are valid only inside the ``with`` block.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._commits = Folder(spark, f"{folder}/_tables")

    def store_once(
        self,
        postings: DataFrame,
        posts_per_bucket: int = POSTS_PER_BUCKET,
        min_hot_rows: int = MIN_HOT_ROWS,
    ) -> None:
        """Write both layouts unless already committed. Hot threads are written in parallel."""
        if self._commits.names():
            return
        posts = postings.select(*schemas.POST_COLUMNS)
        buckets, hot_ids, hot_threads = _estimate_bucketing(
            posts, posts_per_bucket, min_hot_rows
        )
        name = f"{buckets}-{uuid.uuid4().hex}"
        by_id = self._layout(name, "id")
        by_thread = self._layout(name, "thread")
        with default_settings(self._spark, _SMALL_SPLITS | _UNSORTED_WRITES):
            by_id.write(_key_by_id(posts), hot_ids, threads_apart=hot_threads)
            by_thread.write(_key_by_thread(posts), hot_threads)
            if hot_ids:
                hot_id_posts = by_id.write_hot(_key_by_id(posts), hot_ids)
                by_thread.write_hot(_key_by_thread(hot_id_posts), hot_threads)
        self._commits.touch(name)

    def with_ids_of(self, posts: DataFrame) -> AbstractContextManager[DataFrame]:
        """Look up stored posts by the ids in ``posts``, which must have one row per id."""
        return self._stored("id").matching(_key_by_id(posts))

    def in_threads_of(
        self, posts: DataFrame | ThreadFilter
    ) -> AbstractContextManager[DataFrame]:
        """Look up all stored posts in the threads that ``posts`` belong to.

        Pass an existing ``ThreadFilter`` to avoid recomputing the thread keys.
        """
        thread_filter = (
            posts if isinstance(posts, ThreadFilter) else ThreadFilter(posts)
        )
        return self._stored("thread").matching(thread_filter.keys)

    def threads(self) -> AbstractContextManager[list[DataFrame]]:
        """Read all threads as DataFrames of posts with a ``thread`` column.

        No thread spans DataFrames. The first can be grouped by ``thread`` without a shuffle; a
        second holds the hot threads, if any.
        """
        return self._stored("thread").parts()

    def _stored(self, key: str) -> _BucketLayout:
        (name,) = self._commits.names()
        return self._layout(name, key)

    def _layout(self, name: str, key: str) -> _BucketLayout:
        return _BucketLayout(
            self._spark, f"{self._folder}/{name}", key, int(name.partition("-")[0])
        )


class _BucketLayout:
    """The post files in ``folder``, bucketed by the ``key`` column."""

    def __init__(
        self, spark: SparkSession, folder: str, key: str, buckets: int
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._key = key
        self._buckets = buckets
        self._bucketed = Folder(spark, f"{folder}/by_{key}")
        self._hot = Folder(spark, f"{folder}/hot_{key}")

    def write(
        self,
        posts: DataFrame,
        hot_key_values: Sequence[int],
        threads_apart: Sequence[int] = (),
    ) -> None:
        """Save the list of hot keys and write posts with any other key to their buckets."""
        if hot_key_values:
            _, posts = split_by_hot_keys(posts, self._key, hot_key_values)
            keys = create_local_df(
                self._spark, zip(hot_key_values), f"{self._key} bigint"
            )
            keys.write.parquet(f"{self._hot.path}/keys")
        bucket = self._bucket()
        partition = when(thread_id().isin(list(threads_apart)), -1 - bucket).otherwise(
            bucket
        )
        bucketed_df = posts.repartition(self._buckets, self._key).withColumn(
            "bucket", partition
        )
        with self._table() as table:
            bucketed_df.write.insertInto(table)

    def write_hot(self, posts: DataFrame, hot_key_values: Sequence[int]) -> DataFrame:
        """Write the posts with a hot key and return a DataFrame over the written files."""
        hot_df, _ = split_by_hot_keys(posts, self._key, hot_key_values)
        hot_df.write.parquet(path := f"{self._hot.path}/posts", compression="zstd")
        return self._spark.read.schema(hot_df.schema).parquet(path)

    @contextmanager
    def parts(self) -> Iterator[list[DataFrame]]:
        """Yield a list of DataFrames: the bucketed posts, then the hot-key posts, if any."""
        with self._table() as table:
            self._spark.catalog.recoverPartitions(table)
            dfs = [self._spark.table(table)]
            if self._hot_keys:
                dfs.append(self._hot_posts())
            yield dfs

    @contextmanager
    def matching(self, posts: DataFrame) -> Iterator[DataFrame]:
        keys = posts.select(col(self._key).cast("bigint"))
        sizes, hot_lookup_keys = self._locate(keys)
        with self.parts() as (bucketed_df, *hot_dfs):
            matched_df = self._in_buckets(bucketed_df, keys, sizes)
            for hot_df in hot_dfs:
                matched_df = matched_df.unionByName(
                    self._among_hot(hot_df, hot_lookup_keys)
                )
            yield matched_df.select(*schemas.POST_COLUMNS)

    def _locate(self, keys: DataFrame) -> tuple[Mapping[int, int], list[int]]:
        """Return the count of ``keys`` per bucket and the hot keys among them."""
        key = col(self._key)
        counts_df = keys.groupBy(
            self._bucket(), when(key.isin(self._hot_keys), key)
        ).count()
        count_rows = collect_bounded(
            counts_df, "buckets", self._buckets + len(self._hot_keys)
        )
        sizes = Counter()
        for bucket, _, count in count_rows:
            sizes[bucket] += count
        return sizes, [hot_key for _, hot_key, _ in count_rows if hot_key is not None]

    def _in_buckets(
        self, bucketed_df: DataFrame, keys: DataFrame, sizes: Mapping[int, int]
    ) -> DataFrame:
        # A shuffle hash join avoids sorting the posts, but its hash table of keys cannot spill.
        join_hint = (
            "shuffle_hash"
            if max(sizes.values(), default=0) <= MAX_BROADCAST_KEYS
            else "merge"
        )
        # Match the bucket count, or Spark might shuffle the posts to co-partition with the keys.
        lookup_keys = keys.repartition(self._buckets, self._key).hint(join_hint)
        partitions = [
            partition for bucket in sizes for partition in (bucket, -1 - bucket)
        ]
        pruned_df = bucketed_df.filter(col("bucket").isin(partitions)).drop("bucket")
        return pruned_df.join(lookup_keys, self._key, "left_semi")

    def _among_hot(self, hot_df: DataFrame, lookup_keys: list[int]) -> DataFrame:
        return hot_df.filter(col(self._key).isin(lookup_keys))

    @cached_property
    def _hot_keys(self) -> list[int]:
        if not self._hot.has("keys"):
            return []
        keys = self._spark.read.schema(f"{self._key} bigint").parquet(
            f"{self._hot.path}/keys"
        )
        return [key for (key,) in collect_bounded(keys, "hot keys")]

    def _hot_posts(self) -> DataFrame:
        reader = self._spark.read.schema(schemas.POSTINGS_SCHEMA)
        paths = [f"{self._hot.path}/posts"] if self._hot.has("posts") else []
        if self._key == "id":
            return reader.parquet(*paths)
        by_id = Folder(self._spark, f"{self._folder}/by_id")
        paths += [
            f"{by_id.path}/{name}"
            for name in by_id.names()
            if name.startswith("bucket=-")
        ]
        return _key_by_thread(reader.parquet(*paths))

    def _bucket(self) -> Column:
        return pmod(F.hash(self._key), lit(self._buckets)).alias("bucket")

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register an external table and yield its name.

        Spark reads bucketing metadata only from the catalog. Dropping the table keeps its files.
        """
        name = f"answerscape_posts_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {name} ({_SCHEMAS[self._key]}, bucket int) USING parquet "
            "OPTIONS (compression 'zstd') PARTITIONED BY (bucket) "
            f"CLUSTERED BY ({self._key}) INTO {self._buckets} BUCKETS LOCATION {{path}}",
            path=self._bucketed.path,
        )
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")


def _estimate_bucketing(
    posts: DataFrame, posts_per_bucket: int, min_hot_rows: int
) -> tuple[int, list[int], list[int]]:
    """Estimate the bucket count, hot ids and hot threads from a single sample of the keys.

    The estimates affect only the physical layout, so sampling error cannot drop posts.
    """
    fraction = min(1.0, _SAMPLED_POSTS / min(posts_per_bucket, min_hot_rows))
    keys = posts.select("id", thread_id().alias("thread"))
    sample = checkpoint(keys.sample(fraction=fraction, seed=SEED))
    buckets = round(sample.count() / fraction) // posts_per_bucket
    hot_ids, hot_threads = (
        list(hot_keys(sample, key, round(min_hot_rows * fraction)))
        for key in keys.columns
    )
    return min(max(buckets, _MIN_BUCKETS), _MAX_BUCKETS), hot_ids, hot_threads


def _key_by_id(posts: DataFrame) -> DataFrame:
    return posts.withColumn("id", col("id").cast("bigint"))


def _key_by_thread(posts: DataFrame) -> DataFrame:
    return posts.filter(in_thread()).withColumn("thread", thread_id().cast("bigint"))
