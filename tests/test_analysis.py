"""End-to-end tests of the analysis jobs, from raw post files to reports.

The sampled initial centres may vary, but they fully determine the remaining results.
"""

from dataclasses import replace
from itertools import pairwise

import pytest

from answerscape.errors import DataQualityError
from answerscape.operators.profiles import PROFILE_COLUMNS
from answerscape.plans.analysis import AnalysisPipeline
from answerscape.queries import analysis
from answerscape.settings import SWEEP_KS, AnalysisSettings, FitSettings
from tests import brute_force
from tests.helpers import group_by_key, make_model, rows, write_dump
from tests.made_up import as_line, make_scored_threads

SCORES = {"Java": [0, 1, 2, 100, 101], "Go": [7, 7, 12_345_678]}
SMALL_SETTINGS = AnalysisSettings(
    tuple(SCORES), per_language=2, ks=(1, 3, 4), fit=FitSettings(spread=10**8)
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a pipeline factory for a small dump that accepts extra lines and setting overrides."""

    def make_pipeline(*extra_lines, **overrides):
        lines = [*map(as_line, make_scored_threads(SCORES)), *extra_lines]
        dump = write_dump(
            tmp_path / "dump", {"even.csv": lines[::2], "odd.csv": lines[1::2]}
        )
        return AnalysisPipeline(
            spark, dump, str(tmp_path / "output"), replace(SMALL_SETTINGS, **overrides)
        )

    return make_pipeline


def assert_matches_reference_fit(truth, slots, k):
    """Compare with a brute-force fit from the same initial centres and return that fit's SSE."""
    slots, values = sorted(slots, key=lambda row: row.slot), truth.dump_values
    initial_centres = [(row.start_x, row.start_y) for row in slots]
    assert [row.slot for row in slots] == list(range(len(slots)))
    assert brute_force.is_standard_start(
        initial_centres, values, len(truth.languages), k
    )
    centres = brute_force.fit(values, initial_centres).centres
    assert [(row.cx, row.cy) for row in slots] == centres
    profiles = [tuple(row[name] for name in PROFILE_COLUMNS) for row in slots]
    assert profiles == brute_force.profiles(values, centres, truth.languages)
    return brute_force.sse(values, centres)


def select_k_by_signed_rule(errors):
    deltas = [current - previous for previous, current in pairwise(errors)]
    candidate_ks = [
        k for k, delta in zip(SWEEP_KS[1:], deltas) if delta < 0.1 * max(deltas)
    ]
    return candidate_ks[0] if candidate_ks else SWEEP_KS[errors.index(max(errors))]


def test_language_clusters_match_reference(spark, truth):
    slots = analysis.language_clusters(spark, truth.folder).collect()
    assert_matches_reference_fit(truth, slots, 45)


def test_sweep_and_best_k_report_match_reference(spark, truth):
    sweep = group_by_key(analysis.sweep_reports(spark, truth.folder).collect(), "k")
    sse_by_k = {k: assert_matches_reference_fit(truth, sweep[k], k) for k in SWEEP_KS}
    assert {(row.k, row.sse) for slots in sweep.values() for row in slots} == set(
        sse_by_k.items()
    )

    sse_curve = list(sse_by_k.values())
    expected = sorted(
        (*row[:-1], sse_curve) for row in sweep[select_k_by_signed_rule(sse_curve)]
    )
    assert sorted(analysis.best_k_report(spark, truth.folder).collect()) == expected


def test_full_run_matches_reference(spark, truth):
    reports = analysis.full_analysis_run(spark, truth.folder).collect()
    values = truth.dump_values
    for k, (row, *other_rows) in group_by_key(reports, "k").items():
        assert all(other[1:] == row[1:] for other in other_rows)
        initial_centres = [
            (slot // k * brute_force.SPREAD, y) for slot, y in enumerate(row.start_ys)
        ]
        assert brute_force.is_standard_start(
            initial_centres, values, len(truth.languages), k
        )
        centres, shifts, _ = brute_force.fit(values, initial_centres)
        assert (row.points, row.iterations) == (len(values), len(shifts))
        assert row.clusters == len(brute_force.clusters(values, centres))
        assert row.sse == brute_force.sse(values, centres)
    best_k = select_k_by_signed_rule(
        [row.sse for row in sorted(group_by_key(reports, "section")["sweep"])]
    )
    sections = [("best", best_k), ("default", 45), *(("sweep", k) for k in SWEEP_KS)]
    assert sorted(row[:2] for row in reports) == sections


def test_report_is_sorted_by_median_descending(spark, run, tmp_path):
    run().replay(
        make_model([(0, 0), (0, 2), (10**8, 0), (10**8, 9999), (0, -50)], spread=10**8)
    )
    (report_file,) = (tmp_path / "output" / "report_text").glob("part-*")
    assert report_file.read_text().splitlines() == [
        "CLUSTER INFORMATION:",
        "  Score  Language Questions",
        "=" * 48,
        "12345678  Go                      1",
        "    100  Java                    2",
        "      7  Go                      2",
        "      1  Java                    3",
    ]
    report_df = spark.read.parquet(str(tmp_path / "output" / "report"))
    rows_in_file_order = report_df.select(
        "report_rank", "slot", "language_pct"
    ).collect()
    assert rows_in_file_order == [
        (1, 3, 100.0),
        (2, 1, 100.0),
        (3, 2, 100.0),
        (4, 0, 100.0),
    ]


def test_full_run_overwrites_all_output_tables(spark, run, tmp_path):
    def read_output(name, *columns):
        return rows(
            spark.read.parquet(str(tmp_path / "output" / name))
            .select(*columns)
            .distinct()
        )

    run(ks=(5, 6)).full()
    summary_df = run().full()
    sections = [("best", 3), ("default", 2), ("sweep", 1), ("sweep", 3), ("sweep", 4)]
    assert (
        rows(summary_df, "section", "k")
        == read_output("report", "section", "k")
        == sections
    )
    assert read_output("errors", "k", "sse") == rows(
        summary_df.filter("section = 'sweep'"), "k", "sse"
    )
    assert read_output("chosen_k", "rule", "k") == [("signed", 3)]
    assert read_output("trace", "model_name", "iteration") == [
        (f"k{k}", i + 1)
        for k, iterations in rows(summary_df.select("k", "iterations").distinct())
        for i in range(iterations)
    ]
    report_files = list(
        (tmp_path / "output" / "report_text").glob("section=*/k=*/part-*")
    )
    assert len(report_files) == len(sections)
    for report_file in report_files:
        medians = [
            int(line.split()[0]) for line in report_file.read_text().splitlines()[3:]
        ]
        assert medians == sorted(medians, reverse=True)


@pytest.mark.parametrize(
    ("more_lines", "settings", "complaint"),
    [
        # The malformed line is synthetic test data.
        (["1,oops"], {"strict": True}, "malformed line in even.csv"),
        (["2,99,,,5,"], {"strict": True}, "parentless_answer line"),
        ([], {"expected_points": 9}, "expected 9 points, found 8"),
        ([], {"languages": ("Java", "Zig", "Go")}, "no points for language: Zig"),
    ],
)
def test_data_quality_failure_aborts_before_report(
    run, tmp_path, more_lines, settings, complaint
):
    with pytest.raises(DataQualityError, match=complaint):
        run(*more_lines, **settings).full()
    assert not (tmp_path / "output" / "report").exists()


def test_language_without_points_can_be_skipped(run):
    slots_df = run(languages=("Java", "Zig", "Go"), skip_empty_languages=True).cluster()
    assert rows(slots_df, "slot") == [(0,), (1,), (4,), (5,)]


@pytest.mark.parametrize(
    "wrong", [{"spread": 0}, {"eta": float("nan")}, {"max_iter": 0}]
)
def test_rejects_invalid_fit_settings(wrong):
    with pytest.raises(ValueError, match=f"{next(iter(wrong))} must be"):
        FitSettings(**wrong)


@pytest.mark.parametrize(
    "wrong",
    [
        {"languages": ("C", "C")},
        {"ks": ()},
        {"per_language": 0},
        {"elbow_rule": "knee"},
    ],
)
def test_rejects_invalid_analysis_settings(wrong):
    with pytest.raises(ValueError, match="must be"):
        AnalysisSettings(**wrong)
