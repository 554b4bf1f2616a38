"""Tests for parsing, validating and ingesting raw dumps, including quarantine of bad lines."""

import gzip
import random

import pytest

from answerscape.bounded import create_local_df
from answerscape.errors import DataQualityError
from answerscape.operators.parsing import (
    find_bad_lines,
    parse_lines,
    select_quarantined_lines,
)
from answerscape.plans.ingest import (
    ingest_dump,
    prepare_points,
    split_postings,
    validate_dump,
)
from answerscape.schemas import POST_COLUMNS
from answerscape.session import default_settings
from answerscape.settings import AnalysisSettings
from answerscape.sources.dump import read_lines
from tests import brute_force
from tests.helpers import sort_rows, make_postings, rows, write_dump
from tests.made_up import MALFORMED_LINES, EDGE_CASE_LINES, answer, question

# The corrupt lines in this file are synthetic test data.
THREAD = ["1,1,,,0,Java", "2,2,,1,7,"]
MALFORMED, PARENTLESS = "1,oops", "2,3,,,5,"


def make_lines_df(spark, lines):
    return create_local_df(
        spark, [("a", line) for line in lines], "file_name string, line_text string"
    )


def parse_and_collect(spark, lines):
    return {
        row.line_text: (
            tuple(row[name] for name in POST_COLUMNS) if row.well_formed else None
        )
        for row in parse_lines(make_lines_df(spark, lines)).collect()
    }


def make_fuzzed_lines(count):
    """Generate random lines with mostly valid fields and some edge-case values."""
    rng = random.Random(7)
    int_boundaries = [
        str(sign * 2**bits + offset)
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-1, 0)
    ]
    edge_cases = [
        "",
        "",
        "+1",
        "02",
        "-0",
        "-",
        " 1",
        "1 ",
        "1.0",
        "x",
        "٣",
        "1 ",
        "9" * 18,
        *int_boundaries,
    ]

    def random_field():
        return rng.choice(edge_cases) if rng.random() < 0.25 else rng.choice("12")

    return {
        ",".join(random_field() for _ in range(rng.randint(4, 8))) for _ in range(count)
    }


def test_parser_rejects_malformed_lines_and_accepts_edge_cases(spark):
    expected = dict.fromkeys(MALFORMED_LINES) | EDGE_CASE_LINES
    assert parse_and_collect(spark, expected) == expected


def test_parser_matches_reference_on_fuzzed_lines(spark):
    lines = make_fuzzed_lines(20_000)
    assert parse_and_collect(spark, lines) == {
        line: brute_force.parse_line(line) for line in lines
    }


def test_find_bad_lines_matches_reference_on_fuzzed_lines(spark):
    posts_by_line = {
        line: brute_force.parse_line(line) for line in make_fuzzed_lines(20_000)
    }
    expected = [
        (line, "parentless_answer" if post else "malformed")
        for line, post in posts_by_line.items()
        if post is None or (post.posting_type, post.parent_id) == (2, None)
    ]
    assert rows(
        find_bad_lines(make_lines_df(spark, posts_by_line)), "line_text", "fault"
    ) == sort_rows(expected)


def test_read_lines_handles_special_file_names_line_endings_and_compression(
    spark, tmp_path
):
    (tmp_path / "a b+c%ü.csv").write_bytes("one\r\n\r\nzwölf".encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"three\n"))
    (tmp_path / "empty.csv").touch()
    assert rows(read_lines(spark, str(tmp_path))) == [
        ("a b+c%ü.csv", ""),
        ("a b+c%ü.csv", "one"),
        ("a b+c%ü.csv", "zwölf"),
        ("packed.csv.gz", "three"),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    bad_line_numbers = (1, 2, 115, 116, 117, 999, 1000)
    files = {
        f"{bad_line}.csv": [
            MALFORMED if line_number == bad_line else THREAD[0]
            for line_number in range(1, 1001)
        ]
        for bad_line in bad_line_numbers
    }
    dump = write_dump(tmp_path / "dump", files)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert read_lines(spark, dump).rdd.getNumPartitions() > 5 * len(files)
        validation_df = validate_dump(spark, dump, str(tmp_path / "output"))
    expected = [(bad_line, f"{bad_line}.csv", 1000) for bad_line in bad_line_numbers]
    assert rows(validation_df, "first_bad_line", "file_name", "line_count") == expected


def test_validation_reports_first_bad_line_and_reasons_per_file(spark, tmp_path):
    files = {
        "a": THREAD,
        "b": [*THREAD, PARENTLESS, MALFORMED, "1,5,,,high,Java", MALFORMED],
    }
    validation_df = validate_dump(
        spark, write_dump(tmp_path / "dump", files), str(tmp_path / "output")
    )
    assert sorted(
        validation_df.select("file_name", "first_bad_line", "accepted").collect()
    ) == [
        ("a", None, True),
        ("b", 3, False),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "output" / "bad_line_reasons"))) == [
        ("b", "bad_score", 1, 5),
        ("b", "parentless_answer", 1, 3),
        ("b", "too_few_fields", 2, 4),
    ]


def test_ingest_quarantines_malformed_lines_and_overwrites_previous_output(
    spark, tmp_path
):
    output_dir = str(tmp_path / "output")

    def read_quarantined_rows():
        return rows(
            select_quarantined_lines(spark.read.parquet(f"{output_dir}/ingested"))
        )

    dirty_dump = write_dump(
        tmp_path / "dirty", {"a": THREAD, "b": [MALFORMED, PARENTLESS, MALFORMED]}
    )
    posts_df = ingest_dump(spark, dirty_dump, output_dir)
    assert rows(posts_df, "file_name", "id") == [("a", 1), ("a", 2), ("b", 3)]
    assert read_quarantined_rows() == [("b", MALFORMED)] * 2

    clean_dump = write_dump(tmp_path / "clean", {"c": [PARENTLESS]})
    assert rows(
        ingest_dump(spark, clean_dump, output_dir, strict=True), "file_name", "id"
    ) == [("c", 3)]
    assert read_quarantined_rows() == []


def test_strict_ingest_fails_before_writing(spark, tmp_path):
    dump = write_dump(tmp_path / "dump", {"a": THREAD, "b": [MALFORMED]})
    with pytest.raises(DataQualityError, match="malformed line in b: '1,oops'"):
        ingest_dump(spark, dump, str(tmp_path / "output"), strict=True)
    assert not (tmp_path / "output").exists()


def test_ingest_rejects_dump_inside_output_directory(spark, tmp_path):
    dump = write_dump(tmp_path / "ingested", {"a": THREAD})
    with pytest.raises(ValueError, match="must not lie in the output folder"):
        ingest_dump(spark, dump, str(tmp_path))
    assert (tmp_path / "ingested" / "a").exists()


def test_ingest_does_not_overwrite_unrelated_files(spark, tmp_path):
    dump = write_dump(tmp_path / "dump", {"a": THREAD})
    write_dump(tmp_path / "output" / "ingested", {"notes.txt": ["keep me"]})
    with pytest.raises(FileExistsError, match="something other than an earlier output"):
        ingest_dump(spark, dump, str(tmp_path / "output"))
    assert (tmp_path / "output" / "ingested" / "notes.txt").exists()


def test_prepare_points_handles_threads_spanning_files(spark, tmp_path):
    files = {"a": [THREAD[0], MALFORMED], "b": [THREAD[1], PARENTLESS]}
    points_df = prepare_points(
        spark, write_dump(tmp_path / "dump", files), str(tmp_path / "output")
    )
    assert rows(points_df) == [(1, "Java", 50_000, 7)]
    assert rows(spark.read.parquet(str(tmp_path / "output" / "quarantine"))) == [
        ("a", MALFORMED, "malformed"),
        ("b", PARENTLESS, "parentless_answer"),
    ]


@pytest.mark.parametrize(
    ("extra_line", "settings", "complaint"),
    [
        (MALFORMED, AnalysisSettings(strict=True), "malformed line"),
        (PARENTLESS, AnalysisSettings(strict=True), "parentless_answer line"),
        (
            "2,4,,1,9,",
            AnalysisSettings(expected_points=2),
            "expected 2 points, found 1",
        ),
    ],
)
def test_failed_quality_check_preserves_existing_points(
    spark, tmp_path, extra_line, settings, complaint
):
    output_dir = str(tmp_path / "output")
    passing_settings = AnalysisSettings(strict=True, expected_points=1)
    prepare_points(
        spark,
        write_dump(tmp_path / "first", {"a": THREAD}),
        output_dir,
        passing_settings,
    )
    second_dump = write_dump(tmp_path / "second", {"a": [*THREAD, extra_line]})
    with pytest.raises(DataQualityError, match=complaint):
        prepare_points(spark, second_dump, output_dir, settings)
    assert rows(spark.read.parquet(f"{output_dir}/points")) == [(1, "Java", 50_000, 7)]


def test_split_postings_partitions_output_by_kind(spark, tmp_path):
    postings_df = make_postings(spark, [question(1), answer(2, 1), answer(3, None)])
    split_postings(postings_df, str(tmp_path))
    rows_by_kind = {
        kind: rows(spark.read.parquet(f"{tmp_path}/posts/kind={kind}"), "qid", "id")
        for kind in ("question", "answer", "parentless_answer")
    }
    assert rows_by_kind == {
        "question": [(1, 1)],
        "answer": [(1, 2)],
        "parentless_answer": [(None, 3)],
    }
    with pytest.raises(DataQualityError, match="answer 3 has no parent_id"):
        split_postings(postings_df, str(tmp_path), strict=True)
