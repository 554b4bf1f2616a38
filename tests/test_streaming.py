"""Tests that streaming jobs produce the same output regardless of arrival order or crashes."""

from datetime import date, timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from answerscape import schemas
from answerscape.operators import skew
from answerscape.operators.changes import ChangeSet, ThreadFilter
from answerscape.queries.streams_sql import (
    STREAM_LANGUAGE_ACTIVITY_SQL,
    STREAM_QUESTION_ANSWERS_SQL,
)
from answerscape.session import default_settings
from answerscape.sources import bucketed
from answerscape.sources.dump import stream_lines
from answerscape.sources.folders import Folder
from answerscape.sources.tables import Tables, stream_table
from answerscape.sources.versioned import VersionedTable
from answerscape.streaming import clusters
from answerscape.streaming.activity import LanguageActivity, QuestionAnswers
from answerscape.streaming.clusters import ClusterReport, MonthlyKMeans
from answerscape.streaming.posts import HighScores, IngestPostings, MergePostings
from answerscape.streaming.replay import replay
from tests import brute_force
from tests.helpers import (
    assert_same_table,
    make_changes,
    track_rows_read,
    sort_rows,
    make_model,
    get_physical_plan,
    make_postings,
    rows,
    run_sql,
    extract_scan_stages,
    write_dump,
)
from tests.made_up import LANGUAGES as ALL_LANGUAGES
from tests.made_up import answer, awkward_tables, change, question, make_scored_threads

LANGUAGES = ("Java", "Go")
CENTRES = make_model([(0, 0), (0, 10), (50_000, 0)])
ON_THE_LIMIT = timedelta(hours=24)
LATE = timedelta(hours=24, microseconds=1)
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def corrupt_files(folders):
    """Overwrite Parquet files with invalid bytes so that any job reading them fails."""
    files = [file for folder in folders for file in folder.glob("*.parquet")]
    assert files
    for file in files:
        file.write_bytes(b"spoilt")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append changes to the landing directory and run the job on all available data."""

    def append_and_run(job, *changes):
        landing_dir = str(tmp_path / "landing")
        if changes:
            make_changes(spark, changes).write.mode("append").parquet(landing_dir)
        query = job.start(
            stream_table(spark, landing_dir, schemas.POSTING_CHANGES_SCHEMA),
            availableNow=True,
        )
        query.awaitTermination()
        return query

    return append_and_run


@pytest.fixture
def crash(monkeypatch):
    """Inject a single job failure right after the n-th subsequent table commit."""

    def fail_after_commit(commit_number):
        original_touch = Folder.touch
        commit_counter = count(1)

        def commit_then_fail(self, name):
            original_touch(self, name)
            if next(commit_counter) == commit_number:
                raise OSError("this job is made to fail")

        monkeypatch.setattr(Folder, "touch", commit_then_fail)
        return pytest.raises(StreamingQueryException, match="made to fail")

    return fail_after_commit


def test_files_are_ingested_exactly_once_when_batch_is_replayed(
    spark, tmp_path, folder
):
    def ingest_files(files):
        job = IngestPostings(spark, folder)
        landing_dir = write_dump(tmp_path / "landing", files)
        job.catch_up(stream_lines(spark, landing_dir, files_per_batch=1))
        return job

    # The corrupt line is synthetic test data.
    ingest_files({"a": ["1,1,,,0,Java"] * 2, "b": ["oops", "2,2,,1,5,"]})
    for commit_file in (tmp_path / "job" / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    job = ingest_files({"c": ["2,3,,,0,"]})
    assert rows(job.result(), "file_name", "id") == [
        ("a", 1),
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]
    assert rows(job.quarantine()) == [("b", "oops")]


def test_high_scores_include_answers_arriving_before_their_question(
    spark, tmp_path, folder
):
    def process_posts(*posts):
        landing_dir = str(tmp_path / "landing")
        job = HighScores(spark, folder)
        make_postings(spark, posts).write.mode("append").parquet(landing_dir)
        job.catch_up(stream_table(spark, landing_dir, schemas.POSTINGS_SCHEMA))
        return rows(job.result())

    assert process_posts(answer(2, 1, 7), answer(9, 8, 1), question(5)) == []
    assert process_posts(question(1, "Java", score=3), answer(3, 1, 2)) == [
        (1, "Java", 7)
    ]
    assert process_posts(question(1, "Go", score=2), answer(6, 5, -4)) == [
        (1, "Go", 7),
        (5, "Java", 0),
    ]


def test_scores_and_reports_are_independent_of_arrival_order(spark, tmp_path):
    tables = awkward_tables()
    posts = tables["postings"]
    changes = tables["posting_changes"]
    postings = make_postings(spark, posts)
    random_order = xxhash64("id", "score", "tag")

    scores = HighScores(spark, str(tmp_path / "scores"))
    replay(postings, scores, random_order, deliveries=4)
    assert scores.table.latest() == 3
    assert rows(scores.result()) == sort_rows(
        (qid, thread.question.tag, brute_force.high_score(thread))
        for qid, thread in brute_force.threads(posts).items()
    )

    report = ClusterReport(
        spark, str(tmp_path / "report"), postings, LANGUAGES, CENTRES
    )
    replay(make_changes(spark, changes), report, random_order)
    points = list(
        brute_force.points(brute_force.merged(posts, changes), LANGUAGES).values()
    )
    profiles = enumerate(brute_force.profiles(points, CENTRES.centres, LANGUAGES))
    assert rows(report.result()) == [
        (slot, *profile) for slot, profile in profiles if profile[0]
    ]


def test_stale_change_does_not_overwrite_newer_change_after_crash(
    spark, folder, deliver, crash
):
    newer = [
        change(3, "delete", question(1), day=9),
        change(4, "update", answer(2, 1, 8), day=9),
    ]
    older = [
        change(1, "insert", question(1)),
        change(2, "update", answer(2, 1, 5), day=9),
    ]
    with crash(1):
        deliver(MergePostings(spark, folder), *newer)
    job = MergePostings(spark, folder)
    deliver(job, *older)
    assert rows(job.result(), "id", "change_id", "deleted") == [
        (1, 3, True),
        (2, 4, False),
    ]


def test_activity_deduplicates_changes_and_counts_late_ones_separately(
    spark, folder, deliver, crash
):
    first_change = change(1, "insert", question(1), delay=ON_THE_LIMIT)
    job = LanguageActivity(spark, folder, LANGUAGES)
    with crash(1):
        deliver(
            job, first_change, first_change, change(2, "insert", question(2, "java"))
        )
    deliver(job, first_change, change(3, "delete", question(1), delay=LATE))
    deliver(job, change(4, "update", question(1), day=60))
    deliver(
        job, first_change, change(5, "update", question(1), delay=timedelta(days=61))
    )
    assert rows(job.result()) == [
        (date(2025, 1, 1), "Java", 1, 0, 0, 2),
        (date(2025, 3, 2), "Java", 0, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    "order",
    [
        "unix_micros(logged_at)",
        "-unix_micros(logged_at)",
        "xxhash64(change_id, position)",
    ],
)
def test_event_time_jobs_match_batch_sql_in_any_arrival_order(
    spark, tmp_path, awkward_tables, order
):
    # Hashing the position lets a redelivered change land in a different batch than the original.
    feed = Tables(spark, awkward_tables).posting_changes
    feed = feed.withColumn("position", monotonically_increasing_id())
    for job, reference_sql in (
        (
            LanguageActivity(spark, str(tmp_path / "a"), ALL_LANGUAGES),
            STREAM_LANGUAGE_ACTIVITY_SQL,
        ),
        (
            QuestionAnswers(spark, str(tmp_path / "b"), min_hot_rows=5),
            STREAM_QUESTION_ANSWERS_SQL,
        ),
    ):
        replay(feed, job, expr(order))
        assert_same_table(
            job.result().toArrow(), run_sql(awkward_tables, reference_sql)
        )


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, folder):
    landing_dir = str(tmp_path / "landing")
    job = MergePostings(spark, folder)
    for n in range(3):
        make_changes(spark, [change(n, "insert", question(n))]).write.mode(
            "append"
        ).parquet(landing_dir)
    job.catch_up(
        stream_table(spark, landing_dir, schemas.POSTING_CHANGES_SCHEMA, batch_bytes=1)
    )
    assert (job.table.latest(), job.result().count()) == (2, 3)


def test_answer_join_uses_seven_day_window_and_prunes_week_partitions(
    spark, tmp_path, folder, deliver, crash
):
    early_answer = change(2, "insert", answer(2, 1))
    boundary_answer = change(3, "insert", answer(3, 1), 7)
    job = QuestionAnswers(spark, folder)
    deliver(job, early_answer, change(4, "insert", answer(4, 1), day=-0.001))
    with crash(1):
        deliver(job, early_answer, change(1, "insert", question(1), delay=ON_THE_LIMIT))
    deliver(
        job,
        boundary_answer,
        change(5, "insert", answer(5, 1), day=7.001),
        change(6, "insert", answer(6, 1), day=3, delay=LATE),
        change(7, "update", answer(7, 1), day=3),
        change(8, "insert", answer(8, 1), day=90),
        change(9, "insert", question(9), day=90),
    )
    assert rows(job.result(), "qid", "answer_id", "wait_seconds") == [
        (1, 2, 0),
        (1, 3, 604_800),
    ]
    corrupt_files(sorted((tmp_path / "job" / "inserts").glob("week=*"))[:-1])
    deliver(job, change(10, "insert", answer(10, 9), day=91))
    assert rows(job.result(), "qid", "answer_id") == [(1, 2), (1, 3), (9, 10)]


def test_single_change_reads_one_bucket_per_layout(spark, tmp_path, folder, deliver):
    postings = make_postings(spark, make_scored_threads({"Go": [3] * 1000}))
    job = ClusterReport(
        spark, folder, postings, LANGUAGES, CENTRES, posts_per_bucket=100
    )
    deliver(job, change(1, "update", question(8)))
    buckets = list((tmp_path / "job" / "posts").glob("*/by_*/bucket=*"))
    other_buckets = [
        bucket for bucket in buckets if 9 not in pq.read_table(bucket)["id"].to_pylist()
    ]
    assert (len(buckets), len(other_buckets)) == (40, 38)
    corrupt_files(other_buckets)
    deliver(job, change(2, "update", answer(9, 8, 12)))
    assert rows(job.result()) == [(1, 1, "Java", 100.0, 12), (2, 999, "Go", 100.0, 3)]


def test_batch_over_broadcast_limit_shuffles_only_replaced_posts(
    spark, folder, deliver, monkeypatch
):
    original_append = VersionedTable.append
    stages = []

    def explain_and_append(table, entries, number):
        stages.extend(extract_scan_stages(get_physical_plan(entries)))
        return original_append(table, entries, number)

    monkeypatch.setattr(VersionedTable, "append", explain_and_append)
    monkeypatch.setattr(clusters, "ChangeSet", partial(ChangeSet, max_broadcast_keys=0))
    postings = make_postings(spark, make_scored_threads({"Go": [3] * 100}))
    job = ClusterReport(spark, folder, postings, LANGUAGES, CENTRES)
    with default_settings(spark, NO_BROADCAST_SETTINGS):
        deliver(
            job, change(1, "update", question(8)), change(2, "update", answer(9, 8, 12))
        )
    assert rows(job.result()) == [(1, 1, "Java", 100.0, 12), (2, 99, "Go", 100.0, 3)]
    (stored_posts_stage,) = stages
    assert any("LeftSemi" in node for node in stored_posts_stage)


def test_batch_over_broadcast_limit_does_not_sample_buckets(
    spark, folder, deliver, monkeypatch
):
    original_hot_keys = skew.hot_keys
    sampled_plans = []

    def explain_and_sample(entries, *args):
        sampled_plans.append(get_physical_plan(entries))
        return original_hot_keys(entries, *args)

    monkeypatch.setattr(skew, "hot_keys", explain_and_sample)
    monkeypatch.setattr(clusters, "ChangeSet", partial(ChangeSet, max_broadcast_keys=0))
    postings = make_postings(
        spark, [question(1), *[answer(2, 1, 30)] * 2, answer(None, 1, 1)]
    )
    job = ClusterReport(spark, folder, postings, LANGUAGES, CENTRES)
    deliver(job, change(1, "update", answer(2, 1, 12)))
    assert rows(job.result()) == [(1, 1, "Java", 100.0, 12)]
    deliver(job, change(2, "delete", answer(2, 1, 12)))
    assert rows(job.result()) == [(0, 1, "Java", 100.0, 1)]
    assert sampled_plans and not any(
        "answerscape_posts_" in plan for plan in sampled_plans
    )


@pytest.mark.parametrize("hashed_keys", [0, 10_000], ids=["sorted", "hashed"])
def test_bucketed_threads_are_filtered_and_grouped_without_shuffle(
    spark, tmp_path, monkeypatch, hashed_keys
):
    monkeypatch.setattr(bucketed, "MAX_BROADCAST_KEYS", hashed_keys)
    store = bucketed.BucketedPosts(spark, str(tmp_path / "the job's posts"))
    store.store_once(
        make_postings(spark, make_scored_threads({"Go": [3] * 100})),
        posts_per_bucket=20,
    )
    changed_posts = make_postings(
        spark, [answer(900, 8), answer(901, 8), answer(902, None), question(20)]
    )
    with default_settings(spark, NO_BROADCAST_SETTINGS), store.in_threads_of(
        changed_posts
    ) as matched:
        (stage,) = extract_scan_stages(get_physical_plan(matched))
        assert any("LeftSemi" in node for node in stage)
        assert rows(matched, "id") == [(8,), (9,), (20,), (21,)]
    with store.threads() as (posts,):
        assert "Exchange" not in get_physical_plan(posts.groupBy("thread").count())
        assert posts.count() == 200
    assert not spark.catalog.listTables(pattern="answerscape_*")


def test_hot_threads_and_ids_are_excluded_from_buckets_but_included_in_report(
    spark, tmp_path, folder, deliver
):
    hot_thread = [
        question(1),
        *(answer(n, 1, 1) for n in range(10, 100)),
        answer(2, 1, 9),
    ]
    postings = make_postings(
        spark, [*hot_thread, *[question(3)] * 90, question(4), answer(5, 4, 2)]
    )
    job = ClusterReport(spark, folder, postings, LANGUAGES, CENTRES, min_hot_rows=50)
    deliver(
        job,
        change(1, "update", question(4, "Go")),
        change(2, "insert", answer(6, 3, 3)),
    )
    go_cluster = (2, 1, "Go", 100.0, 2)
    assert rows(job.result()) == [
        (0, 1, "Java", 100.0, 3),
        (1, 1, "Java", 100.0, 9),
        go_cluster,
    ]
    deliver(job, change(3, "delete", answer(2, 1, 9)), change(4, "delete", question(3)))
    assert rows(job.result()) == [(0, 1, "Java", 100.0, 1), go_cluster]

    layouts = sorted((tmp_path / "job" / "posts").glob("*/by_*"))
    by_id, by_thread = (
        sorted(pq.read_table(layout)["id"].to_pylist()) for layout in layouts
    )
    assert (by_id, by_thread) == ([1, 2, 4, 5, *range(10, 100)], [4, 5])


@pytest.mark.parametrize(
    "repeated, scans",
    [([], 3), ([answer(7, 1)] * 60, 4), ([(7, 9, None, 1, 0, None)] * 60, 4)],
    ids=["no hot id", "hot id in the hot thread", "hot id in no thread"],
)
def test_hot_thread_is_stored_without_extra_scan(spark, tmp_path, repeated, scans):
    hot_thread = [
        question(1, None),
        *(answer(n, 1) for n in range(10, 100)),
        answer(None, 1),
    ]
    other_posts = [
        question(2),
        question(2),
        answer(10, 2, None),
        answer(3, None),
        question(None),
    ]
    posts = [*hot_thread, *other_posts, *repeated]
    postings, rows_read = track_rows_read(make_postings(spark, posts))
    store = bucketed.BucketedPosts(spark, str(tmp_path))
    store.store_once(postings, min_hot_rows=50)
    assert rows_read.value == scans * len(posts)

    with store.with_ids_of(
        make_postings(spark, map(question, (1, 3, 7, 10, None)))
    ) as matched:
        assert rows(matched) == sort_rows(
            post for post in posts if post[0] in (1, 3, 7, 10)
        )
    with store.in_threads_of(
        make_postings(spark, [answer(500, 1), question(None)])
    ) as matched:
        assert rows(matched) == sort_rows(
            [*hot_thread, *(post for post in repeated if post[1] == 2)]
        )


def test_thread_lookup_reuses_thread_filter_without_rescanning(spark, tmp_path):
    store = bucketed.BucketedPosts(spark, str(tmp_path))
    posts = [
        question(1),
        *(answer(n, 1) for n in range(10, 100)),
        question(2),
        question(3),
    ]
    store.store_once(make_postings(spark, posts), min_hot_rows=50)
    changed_posts, rows_read = track_rows_read(
        make_postings(spark, [answer(500, 1), answer(501, 1), answer(502, 2)])
    )
    with store.in_threads_of(ThreadFilter(changed_posts)) as matched:
        assert rows(matched) == sort_rows(posts[:-1])
    assert rows_read.value == 3


def test_monthly_kmeans_step_prunes_earlier_log_partitions(
    spark, tmp_path, folder, deliver
):
    job = MonthlyKMeans(spark, folder, LANGUAGES, CENTRES)
    posts = make_scored_threads({"Java": [20, 30, 99]})
    january_changes = [change(n, "insert", post) for n, post in enumerate(posts)]
    stale_update = change(7, "update", posts[5], day=1, delay=timedelta(days=40))
    deliver(job, *january_changes, change(8, "delete", posts[5], day=2), stale_update)
    corrupt_files([tmp_path / "job" / "log" / "log_month=2025-01-01"])
    deliver(job, change(9, "update", answer(1, 0, 50), day=45))
    job.close_month()
    assert rows(job.result().filter("slot = 1"), "month_start", "cy", "points") == [
        (date(2025, 1, 1), 25, 2),
        (date(2025, 2, 1), 40, 2),
    ]


@pytest.mark.parametrize("commits", [1, 2, 3], ids=["ledger", "cells", "report"])
def test_cluster_report_recovers_from_crash(spark, folder, deliver, crash, commits):
    initial_posts = [
        question(1),
        answer(2, 1, 9),
        answer(2, 1, 9),
        answer(3, 1, 1),
        question(4, "Go"),
    ]

    def make_job():
        return ClusterReport(
            spark, folder, make_postings(spark, initial_posts), LANGUAGES, CENTRES
        )

    # The first three commits write the buckets, cells and report for the initial posts.
    with crash(3 + commits):
        deliver(make_job(), change(2, "update", answer(2, 4, 8), day=1))
    deliver(
        make_job(),
        change(1, "update", answer(2, 1, 30)),
        change(3, "update", question(4), day=2),
    )
    assert rows(make_job().result()) == [
        (0, 1, "Java", 100.0, 1),
        (1, 1, "Java", 100.0, 8),
    ]


def test_monthly_kmeans_applies_one_step_per_month_even_if_reopened(
    spark, folder, deliver, crash
):
    def make_job():
        return MonthlyKMeans(spark, folder, LANGUAGES, CENTRES)

    def get_upper_centre_history():
        return rows(
            make_job().result().filter("slot = 1"), "month_start", "cy", "points"
        )

    january_changes = [
        change(1, "insert", question(1)),
        change(2, "insert", answer(2, 1, 20)),
    ]
    with crash(1):
        deliver(
            make_job(), *january_changes, change(4, "update", answer(2, 1, 12), day=70)
        )
    deliver(make_job())
    assert get_upper_centre_history() == [(date(2025, 1, 1), 20, 1)]
    deliver(make_job(), change(3, "update", answer(2, 1, 30), day=5))
    make_job().close_month()
    assert get_upper_centre_history() == [
        (date(2025, 1, 1), 30, 1),
        (date(2025, 3, 1), 30, 1),
    ]
