"""Test that the CLI dispatches each command and its arguments to the correct job."""

import pytest

from answerscape.cli import main
from answerscape.schemas import POST_COLUMNS
from tests.helpers import make_changes, sort_rows, make_postings, rows, write_dump
from tests.made_up import (
    answer,
    as_line,
    change,
    question,
    make_scored_threads,
    write_tables,
)

POSTS = make_scored_threads({"Java": [0, 2, 100], "Go": [7]})
LANGUAGES = ("--languages", "Java", "Go")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command on a small dump."""
    dump = write_dump(tmp_path / "dump", {"posts.csv": map(as_line, POSTS)})
    output_dir = str(tmp_path / "out")
    return lambda command, *options: main(
        [command, dump, output_dir, *map(str, options)]
    )


@pytest.mark.parametrize(
    ("command", "tables"),
    [
        (
            "analyse",
            {"quarantine", "report", "report_text", "errors", "chosen_k", "trace"},
        ),
        ("best-k", {"quarantine", "report", "report_text", "errors", "chosen_k"}),
        ("sweep", {"quarantine", "report", "report_text", "errors"}),
        ("cluster", {"quarantine", "report", "report_text"}),
        ("points", {"quarantine", "points"}),
    ],
)
def test_each_command_writes_its_tables(run, tmp_path, command, tables):
    assert run(command, *LANGUAGES, "-k", 2, "--ks", 1, 2) == 0
    assert {table.name for table in (tmp_path / "out").iterdir()} == tables


def test_ingest_stores_every_post(spark, run, tmp_path):
    assert run("ingest", "--strict") == 0
    ingested_df = spark.read.parquet(str(tmp_path / "out" / "ingested" / "status=post"))
    assert rows(ingested_df, *POST_COLUMNS) == sort_rows(POSTS)


def test_export_writes_posts_as_csv_lines(spark, tmp_path):
    tables_dir = write_tables(tmp_path, {"postings": POSTS})
    assert (
        main(["export", f"{tables_dir}/postings.parquet", str(tmp_path / "out")]) == 0
    )
    exported_df = spark.read.text(str(tmp_path / "out" / "dump"))
    assert rows(exported_df) == sorted((as_line(post),) for post in POSTS)


def test_minibatch_uses_share_option(spark, awkward_tables, tmp_path):
    assert main(["minibatch", awkward_tables, str(tmp_path), "--share", "0.5"]) == 0
    assert set(rows(spark.read.parquet(str(tmp_path / "centres")), "batch_share")) == {
        (0.5,)
    }


def test_replay_uses_named_initial_centres(spark, run, tmp_path):
    centres = [
        ("mine", 4, 0, 0),
        ("mine", 9, 0, 90),
        ("mine", 7, 50_000, 0),
        ("other", 0, 0, 0),
    ]
    tables_dir = write_tables(tmp_path, {"start_centres": centres})
    assert run("replay", *LANGUAGES, "--tables", tables_dir, "--start", "mine") == 0
    report_df = spark.read.parquet(str(tmp_path / "out" / "report"))
    assert rows(report_df, "report_rank", "slot", "cy") == [
        (1, 9, 100),
        (2, 7, 7),
        (3, 4, 1),
    ]


def test_label_uses_languages_and_spread_from_saved_model(spark, run, tmp_path):
    assert (
        run(
            "train",
            *LANGUAGES,
            "-k",
            1,
            "--spread",
            1000,
            "--model",
            tmp_path / "model",
        )
        == 0
    )
    assert run("label", "--model", tmp_path / "model") == 0
    labels_df = spark.read.parquet(str(tmp_path / "out" / "labels"))
    assert rows(labels_df, "x", "y", "cluster_language", "cluster_median") == [
        *((0, y, "Java", 2) for y in (0, 2, 100)),
        (1000, 7, "Go", 7),
    ]


def test_failed_check_prints_single_line_error(run, capsys):
    assert run("cluster", *LANGUAGES, "--expected-points", 5) == 1
    assert capsys.readouterr().err == "answerscape: expected 5 points, found 4\n"


def test_validation_fails_only_in_strict_mode(run, tmp_path, capsys):
    write_dump(tmp_path / "dump", {"blank.csv": [""]})
    assert run("validate") == 0
    assert "blank.csv" in capsys.readouterr().out
    assert run("validate", "--strict") == 1
    assert "1 of 2 files have bad lines" in capsys.readouterr().err


def test_invalid_settings_exit_with_usage_error(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("cluster", "--spread", 0)
    assert "spread must be positive" in capsys.readouterr().err


def test_query_result_is_written_under_query_name(spark, awkward_tables, tmp_path):
    assert (
        main(["query", "point_count_check", awkward_tables, "--output", str(tmp_path)])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "point_count_check")).count() == 4


def test_streaming_commands_process_available_data_and_stop(spark, run, tmp_path):
    posts_dir, feed_dir, model_dir = (
        str(tmp_path / name) for name in ("posts", "feed", "model")
    )
    make_postings(spark, POSTS).write.parquet(posts_dir)
    changes = [change(1, "insert", question(90)), change(2, "insert", answer(91, 90))]
    make_changes(spark, changes).write.parquet(feed_dir)
    run("train", *LANGUAGES, "--model", model_dir)
    for command, source, *options in (
        ("stream-ingest", str(tmp_path / "dump")),
        ("stream-scores", posts_dir),
        ("stream-merge", feed_dir),
        ("stream-matches", feed_dir),
        ("stream-activity", feed_dir, *LANGUAGES),
        ("stream-report", feed_dir, "--model", model_dir, "--postings", posts_dir),
        ("stream-kmeans", feed_dir, "--model", model_dir),
    ):
        assert main([command, source, str(tmp_path / command), *options]) == 0
        assert (tmp_path / command / "progress" / "commits" / "0").exists()
