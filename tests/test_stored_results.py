"""Tests for scoring stored threads, exporting dumps and computing daily cluster history."""

from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from answerscape.operators.history import compute_daily_cells
from answerscape.operators.paging import group_threads, score_threads
from answerscape.operators.threads import compute_high_scores
from answerscape.plans.export import export_dump
from answerscape.plans.ingest import ingest_dump
from answerscape.schemas import POST_COLUMNS
from answerscape.session import default_settings
from answerscape.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    make_changes,
    track_rows_read,
    inject_task_failures,
    sort_rows,
    get_physical_plan,
    make_postings,
    rows,
    extract_scan_stages,
)
from tests.made_up import LANGUAGES, answer, awkward_tables, change, question

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_page_scores_match_post_scores_with_duplicate_pages(spark):
    posts = awkward_tables()["postings"]
    pages = group_threads(make_postings(spark, posts), page_size=3)
    scored = score_threads(pages.union(pages))
    assert rows(scored.drop("pages")) == rows(
        compute_high_scores(make_postings(spark, posts))
    )
    assert dict(rows(scored, "qid", "pages")) == {
        qid: -(-len(thread.answers) // 3)
        for qid, thread in brute_force.threads(posts).items()
    }


def test_export_overwrites_previous_output_and_round_trips_in_strict_mode(
    spark, tmp_path
):
    valid = [
        question(1, " Ü "),
        question(1, " Ü "),
        answer(-2, 2**40, -5),
        (3, 7, 1, 1, 0, None),
    ]
    invalid = [
        question(5, "a,b"),
        question(6, "a\rb"),
        answer(7, None),
        (8, 2, None, None, 0, "\n"),
    ]
    output = str(tmp_path / "export")
    export_dump(make_postings(spark, [question(99)]), output)
    exported = export_dump(
        make_postings(spark, [*valid, question(4, ""), *invalid]), output
    )
    assert rows(exported.filter("id > 3")) == sort_rows(
        [(4, "1,4,,,0,", None), (5, None, "bad_tag"), (6, None, "bad_tag")]
        + [(7, None, "no_parent"), (8, None, "no_parent")]
    )
    reingested = ingest_dump(
        spark, f"{output}/dump", str(tmp_path / "back"), strict=True
    )
    assert rows(reingested, *POST_COLUMNS) == sort_rows([*valid, question(4, None)])


def test_export_scans_posts_once(spark, tmp_path):
    postings, rows_read = track_rows_read(
        make_postings(spark, [question(1), answer(2, 1), answer(3, None)])
    )
    assert rows(export_dump(postings, str(tmp_path)), "id") == [(1,), (2,), (3,)]
    assert rows_read.value == 3


def test_quarantine_preserves_all_columns_nulls_and_duplicates(spark, tmp_path):
    # The corrupt tags are synthetic test data.
    no_parent = [
        (None, 2, None, None, None, None),
        *[(2**63 - 1, 2, -1, None, 0, "")] * 2,
    ]
    bad_tag = [question(1, ' "a",\\\r\n\0🐛 '), (2, None, 3, 4, -5, ",")]
    postings = make_postings(
        spark, [*no_parent, *bad_tag, (7, None, None, None, None, None)]
    )
    exported = export_dump(postings.withColumn("file_name", lit("a")), str(tmp_path))
    assert rows(exported.filter("reason IS NULL")) == [(7, ",7,,,,", None)]
    assert rows(spark.read.parquet(str(tmp_path / "quarantine"))) == sort_rows(
        [(*post, "a", "no_parent") for post in no_parent]
        + [(*post, "a", "bad_tag") for post in bad_tag]
    )

    export_dump(postings.withColumn("tag", lit(b"\xff,").cast("string")), str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(quarantine, F.hex("tag")) == [("FF2C",)] * 6


@pytest.mark.parametrize("sound, broken", [(0, 0), (0, 2), (2, 0)])
def test_export_overwrites_both_outputs_even_when_empty(spark, tmp_path, sound, broken):
    export_dump(make_postings(spark, [question(8), answer(9, None)]), str(tmp_path))
    posts = [question(1)] * sound + [answer(2, None)] * broken
    assert rows(export_dump(make_postings(spark, posts), str(tmp_path))) == sort_rows(
        [(1, "1,1,,,0,Java", None)] * sound + [(2, None, "no_parent")] * broken
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "dump",
        "quarantine",
        "_replaced",
    }
    assert (tmp_path / "dump" / "_SUCCESS").exists()
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == broken
    reingested = ingest_dump(
        spark, str(tmp_path / "dump"), str(tmp_path / "back"), strict=True
    )
    assert reingested.count() == sound


def test_failed_export_keeps_previous_output_and_leaves_no_temp_files(spark, tmp_path):
    previous_export = export_dump(
        make_postings(spark, [question(1), answer(2, None)]), str(tmp_path)
    )
    with pytest.raises(Exception, match="made to fail"):
        export_dump(
            inject_task_failures(make_postings(spark, [question(3)]), attempts=99),
            str(tmp_path),
        )
    assert {path.name for path in tmp_path.iterdir()} == {"dump", "quarantine"}
    assert rows(previous_export, "id") == [(1,), (2,)]


def test_daily_cells_match_point_in_time_snapshots(spark):
    tables = awkward_tables()
    late_change = change(5000, "delete", answer(2001, 2000), 60, timedelta(days=300))
    posts = tables["postings"]
    changes = [*tables["posting_changes"], late_change]
    expected = Counter()
    for day in {row[2].date() for row in changes}:
        merged = brute_force.merged(
            posts, [row for row in changes if row[2].date() <= day]
        )
        points = brute_force.points(merged, LANGUAGES, spread=1)
        expected.update((day, *point) for point in points.values())
    actual = compute_daily_cells(
        make_postings(spark, posts), make_changes(spark, changes), LANGUAGES
    )
    assert rows(actual) == sorted((*cell, weight) for cell, weight in expected.items())


def test_daily_cells_shuffle_questions_once_and_prune_answer_tag_column(
    spark, sample_tables
):
    tables = Tables(spark, sample_tables)
    with default_settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_physical_plan(
            compute_daily_cells(
                tables.postings, tables.posting_changes, tables.languages
            )
        )
    question_subplan = plan.partition("collect_list")[2].partition("FileScan")[0]
    assert question_subplan.count("Exchange") == 1
    _, (answer_scan, *_) = extract_scan_stages(plan)
    assert "tag" not in answer_scan.partition("]")[0]


def collect_daily_cells(spark, posts, changes):
    with default_settings(spark, NO_BROADCAST_SETTINGS):
        cells = compute_daily_cells(
            make_postings(spark, posts), make_changes(spark, changes), LANGUAGES
        )
        return [(day.day - 1, *cell) for day, *cell in rows(cells)]


def test_daily_cells_handle_duplicate_ids_nulls_and_post_type_changes(spark):
    posts = [
        *(
            question(1, "C#", 1),
            question(1, "Java", 2),
            answer(2, 1, 9),
            answer(None, 1, -4),
        ),
        *(question(3, None), question(3, "Java"), answer(2, 3, 7), answer(4, 3, 5)),
        *(question(5), answer(6, 5, None), question(None), answer(7, None, 8)),
    ]
    changes = [
        change(1, "update", question(3), day=0),
        change(2, "update", question(2), day=1),
        change(3, "update", answer(1, 2, 6), day=2),
        change(4, "update", answer(4, None, 5), day=3),
        change(5, None, answer(1, 2, 6), day=4),
        change(6, "insert", answer(None, 5, 1), day=4),
    ]
    assert collect_daily_cells(spark, posts, changes * 2) == [
        *((0, 0, 7, 1), (0, 1, 9, 1)),
        *((1, 0, 5, 1), (1, 1, 0, 1)),
        *((2, 0, 5, 1), (2, 0, 6, 1)),
        (3, 0, 6, 1),
        (4, 0, 1, 1),
    ]
    assert collect_daily_cells(spark, posts, changes[-1:]) == [
        (4, 0, 1, 1),
        (4, 1, 9, 1),
    ]
    assert collect_daily_cells(spark, [], changes[:3]) == [(2, 0, 6, 1)]
    assert collect_daily_cells(spark, posts, []) == []


@pytest.mark.parametrize("brief", ["question", "answer"])
def test_post_is_counted_only_between_insert_and_delete(spark, brief):
    num_days, posts, changes, expected = 9, [], [], []
    for score, (insert_day, delete_day) in enumerate(
        combinations(range(num_days + 1), 2)
    ):
        qid = 2 * score
        thread = {"question": question(qid), "answer": answer(qid + 1, qid, score)}
        post = thread.pop(brief)
        posts += thread.values()
        changes.append(change(qid, "insert", post, insert_day))
        if delete_day < num_days:
            changes.append(change(qid + 1, "delete", post, delete_day))
        expected += [(day, 0, score, 1) for day in range(insert_day, delete_day)]
    assert collect_daily_cells(spark, posts, changes) == sorted(expected)
