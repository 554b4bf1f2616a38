"""Streaming jobs that update a cluster report or the cluster centres from the change feed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from answerscape import schemas
from answerscape.bounded import collect_bounded, create_local_df
from answerscape.functions.dates import utc_month
from answerscape.model import Model
from answerscape.operators.assignment import label
from answerscape.operators.changes import ChangeSet, ThreadFilter, get_latest_changes
from answerscape.operators.corrections import (
    to_ledger_entries,
    apply_cell_corrections,
    build_correction_entries,
    build_dated_correction_entries,
)
from answerscape.operators.kmeans import run_iteration
from answerscape.operators.model_tables import build_centre_table
from answerscape.operators.points import count_cells, build_question_points
from answerscape.operators.profiles import compute_cluster_profiles
from answerscape.operators.skew import MIN_HOT_ROWS
from answerscape.sources.bucketed import POSTS_PER_BUCKET, BucketedPosts
from answerscape.sources.folders import Folder
from answerscape.sources.versioned import VersionedTable
from answerscape.streaming.job import GROWING_STATE_SETTINGS, StreamJob

_REPORT = "slot bigint, size bigint, language string, language_pct double, median_score bigint"
_MONTHLY_CENTRES = "month_start date, slot bigint, cx bigint, cy bigint, points bigint"


class ClusterReport(StreamJob):
    """Incrementally update the report for fixed centres as the feed changes ``postings``.

    The streaming state holds the latest change per id. The job stores the score histogram and a
    ledger of corrections to ``postings``, which are bucketed once and never rewritten. Each batch
    reads only the buckets of the affected ids and threads, and shuffles only their posts. It then
    recomputes those threads, moves their points between histogram cells, and rebuilds the cluster
    profiles.

    Version ``n`` of each table is its state after ``n`` batches, so a retried batch starts from
    the same state and skips writes that are already committed.
    """

    settings = GROWING_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        postings: DataFrame,
        languages: Sequence[str],
        model: Model,
        posts_per_bucket: int = POSTS_PER_BUCKET,
        min_hot_rows: int = MIN_HOT_ROWS,
    ) -> None:
        super().__init__(spark, folder)
        self._postings = postings
        self._languages = languages
        self._model = model
        self._posts_per_bucket = posts_per_bucket
        self._min_hot_rows = min_hot_rows
        self._stored = BucketedPosts(spark, f"{folder}/posts")
        self._ledger = VersionedTable(
            spark, f"{folder}/ledger", schemas.LEDGER_ENTRIES_SCHEMA
        )
        self._cells = VersionedTable(spark, f"{folder}/cells", schemas.CELLS_SCHEMA)
        self._report = VersionedTable(spark, f"{folder}/report", _REPORT)

    def result(self) -> DataFrame:
        return self._report.read()

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        self._stored.store_once(
            self._postings, self._posts_per_bucket, self._min_hot_rows
        )
        if self._report.latest() is None:
            with self._stored.threads() as post_dfs:
                points = (
                    build_question_points(posts, self._languages, by=["thread"])
                    for posts in post_dfs
                )
                self._publish(count_cells(reduce(DataFrame.union, points)), 0)
        return (
            get_latest_changes(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, latest_changes: DataFrame, batch_id: int) -> None:
        read_version = batch_id
        write_version = batch_id + 1
        changes = ChangeSet(latest_changes)
        ledger = self._ledger.read(as_of=read_version)
        with self._stored.with_ids_of(changes.latest) as base_posts:
            self._ledger.append(
                build_correction_entries(
                    ledger, changes, looked_up=to_ledger_entries(base_posts)
                ),
                write_version,
            )

        cells = self._cells.read(as_of=read_version)
        new_entries = self._ledger.delta(write_version)
        affected_threads = ThreadFilter(new_entries)
        with self._stored.in_threads_of(affected_threads) as base_posts:
            entries = to_ledger_entries(base_posts).unionByName(ledger)
            cells = apply_cell_corrections(
                cells, entries, new_entries, self._languages, threads=affected_threads
            )
            self._publish(cells, write_version)

    def _publish(self, cells: DataFrame, version: int) -> None:
        self._cells.replace(cells, version)
        labelled_cells = label(
            self._cells.read(as_of=version), [self._model], len(self._languages)
        )
        self._report.replace(
            compute_cluster_profiles(labelled_cells, self._languages), version
        )


class MonthlyKMeans(StreamJob):
    """Run one k-means iteration over all current posts at the end of each UTC month of the feed.

    Each batch only appends its changes to a log partitioned by the month of ``logged_at``.
    Duplicate appends are harmless because only the latest change per id is used. A month's
    iteration runs when data for a later month arrives or ``close_month`` is called. If a change
    arrives for an already processed month, the iterations from that month on are recomputed.

    Each iteration reads only its own log partition. It stores the month's entries in a ledger of
    the posts, along with the month-end cells, which it derives from the previous month's cells by
    recomputing only the affected threads.
    """

    def __init__(
        self, spark: SparkSession, folder: str, languages: Sequence[str], start: Model
    ) -> None:
        super().__init__(spark, folder)
        self._languages = languages
        self._start = start
        self._log = Folder(spark, f"{folder}/log")
        self._centres = VersionedTable(
            spark, f"{folder}/centres", _MONTHLY_CENTRES, key=["month_start", "slot"]
        )

    def result(self) -> DataFrame:
        return self._centres.read()

    def close_month(self) -> None:
        """Run the iteration for the latest month too. Call only while the stream is stopped."""
        self._make_steps(stale_from=date.max, include_newest=True)

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        changes_with_month = source.withColumn("log_month", utc_month("logged_at"))
        return changes_with_month.writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("append").partitionBy("log_month").parquet(self._log.path)
        (first_month,) = changes.agg(F.min("log_month")).first()
        self._make_steps(stale_from=first_month or date.max, include_newest=False)

    def _make_steps(self, stale_from: date, include_newest: bool) -> None:
        months = self._logged_months()
        centres_by_month = self._saved_centres()
        model = self._start
        for index, month in enumerate(months):
            if month in centres_by_month and month < stale_from:
                model = Model.of(
                    model.name, centres_by_month[month], settings=model.settings
                )
            elif month in centres_by_month or month < months[-1] or include_newest:
                model = self._make_step(model, month, months[:index])

    def _make_step(
        self, model: Model, month: date, previous_months: Sequence[date]
    ) -> Model:
        model, point_count = run_iteration(
            self._cells_after(month, previous_months), model, len(self._languages)
        )
        month_cols = {
            "month_start": lit(month),
            "points": lit(point_count).cast("bigint"),
        }
        self._centres.upsert(
            build_centre_table(self.spark, [model]).withColumns(month_cols)
        )
        return model

    def _cells_after(self, month: date, previous_months: Sequence[date]) -> DataFrame:
        reader = self.spark.read.schema(schemas.POSTING_CHANGES_SCHEMA)
        changes = ChangeSet(
            get_latest_changes(reader.parquet(f"{self._log.path}/log_month={month}"))
        )
        empty_df = create_local_df(self.spark, [], schemas.DATED_ENTRIES_SCHEMA)
        entries = reduce(
            DataFrame.union, (self._ledger(m).read() for m in previous_months), empty_df
        )
        self._ledger(month).replace(build_dated_correction_entries(entries, changes))

        old_entries, new_entries = (
            df.filter(~col("deleted")) for df in (entries, self._ledger(month).read())
        )
        cells = self._cells(max(previous_months, default=date.min)).read()
        self._cells(month).replace(
            apply_cell_corrections(cells, old_entries, new_entries, self._languages)
        )
        return self._cells(month).read()

    def _ledger(self, month: date) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/ledger/{month}", schemas.DATED_ENTRIES_SCHEMA
        )

    def _cells(self, month: date) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/cells/{month}", schemas.CELLS_SCHEMA
        )

    def _logged_months(self) -> list[date]:
        partitions = (name.partition("log_month=") for name in self._log.names())
        return [date.fromisoformat(month) for _, _, month in partitions if month]

    def _saved_centres(self) -> dict[date, list[tuple[int, int, int]]]:
        centres_by_month = defaultdict(list)
        for row in collect_bounded(self._centres.read(), "monthly centres"):
            centres_by_month[row.month_start].append((row.slot, row.cx, row.cy))
        return centres_by_month
