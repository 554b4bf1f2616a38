"""Tests that incremental updates to posts, points and models match a full recomputation."""

from collections import Counter

import pytest

from answerscape.bounded import create_local_df
from answerscape.functions.posts import thread_id
from answerscape.operators.changes import ChangeSet, ThreadFilter, get_latest_changes
from answerscape.operators.corrections import (
    to_ledger_entries,
    apply_cell_corrections,
    build_correction_entries,
)
from answerscape.operators.points import count_cells, build_question_points, vectorize
from answerscape.plans import maintenance, models
from answerscape.session import checkpoint
from answerscape.settings import AnalysisSettings
from answerscape.sources.model_store import ModelStore
from tests import brute_force, made_up
from tests.helpers import (
    make_changes,
    inject_task_failures,
    make_histogram,
    sort_rows,
    make_model,
    get_physical_plan,
    make_postings,
    rows,
)
from tests.made_up import LANGUAGES, answer, change, question, make_scored_threads

POSTS, FEED = (
    made_up.awkward_tables()[name] for name in ("postings", "posting_changes")
)
MERGED = brute_force.merged(POSTS, FEED)


@pytest.mark.parametrize(
    "max_broadcast_keys", [0, 10_000], ids=["shuffled", "broadcast"]
)
def test_changes_apply_identically_with_shuffle_or_broadcast_join(
    spark, max_broadcast_keys
):
    changes = ChangeSet(
        get_latest_changes(make_changes(spark, FEED)), max_broadcast_keys
    )
    assert rows(changes.apply(make_postings(spark, POSTS))) == sort_rows(MERGED)


def test_thread_filter_is_noop_over_broadcast_limit(spark):
    postings = make_postings(
        spark, [question(1), answer(2, 1), question(3), answer(4, None)]
    )
    changed_posts = make_postings(spark, [answer(9, 1), answer(10, None)])
    assert rows(ThreadFilter(changed_posts).narrow(postings, thread_id()), "id") == [
        (1,),
        (2,),
    ]
    assert rows(ThreadFilter(changed_posts, 0).narrow(postings, thread_id())) == rows(
        postings
    )


def test_merge_changes_is_idempotent(spark, tmp_path):
    table = maintenance.open_postings_table(spark, str(tmp_path))
    table.replace(make_postings(spark, POSTS))
    for _ in range(2):
        maintenance.merge_changes(table, make_changes(spark, FEED))
        assert rows(table.read()) == sort_rows(MERGED)


def test_refresh_points_updates_table_and_is_idempotent(spark, tmp_path):
    postings = make_postings(spark, POSTS)
    changes = make_changes(spark, FEED)
    table = maintenance.open_points_table(spark, str(tmp_path))
    table.replace(vectorize(build_question_points(postings, LANGUAGES), LANGUAGES))
    expected = sorted(
        (qid, *point) for qid, point in brute_force.points(MERGED, LANGUAGES).items()
    )
    for expected_kinds in ({"added", "moved", "removed"}, set()):
        point_changes = maintenance.refresh_points(table, postings, changes, LANGUAGES)
        assert {row.change_kind for row in point_changes.collect()} == expected_kinds
        assert rows(table.read(), "qid", "x", "y") == expected


def test_corrections_update_cells_and_are_generated_only_once(spark):
    postings = make_postings(spark, POSTS)
    changes = ChangeSet(get_latest_changes(make_changes(spark, FEED)))
    entries = to_ledger_entries(postings)
    cells = count_cells(build_question_points(postings, LANGUAGES))
    new_entries = checkpoint(build_correction_entries(entries, changes))
    expected = Counter(brute_force.points(MERGED, LANGUAGES, spread=1).values())
    assert rows(
        apply_cell_corrections(cells, entries, new_entries, LANGUAGES)
    ) == sorted((*cell, weight) for cell, weight in expected.items())
    assert build_correction_entries(entries.unionByName(new_entries), changes).isEmpty()


def test_only_affected_threads_are_recomputed_even_over_broadcast_limit(spark):
    postings = make_postings(spark, POSTS)
    changes = ChangeSet(get_latest_changes(make_changes(spark, FEED)))
    entries = to_ledger_entries(postings)
    cells = count_cells(build_question_points(postings, LANGUAGES))
    new_entries = checkpoint(build_correction_entries(entries, changes))
    corrected = apply_cell_corrections(
        cells, entries, new_entries, LANGUAGES, max_broadcast_keys=0
    )
    assert "LeftSemi" in get_physical_plan(corrected).partition("Generate stack")[2]
    expected = Counter(brute_force.points(MERGED, LANGUAGES, spread=1).values())
    assert rows(corrected) == sorted(
        (*cell, weight) for cell, weight in expected.items()
    )


def test_reparenting_top_answer_updates_both_threads(spark, tmp_path):
    posts = [question(1), answer(2, 1, 9), answer(3, 1, 4), question(5, "C#")]
    postings = make_postings(spark, posts)
    table = maintenance.open_points_table(spark, str(tmp_path))
    table.replace(vectorize(build_question_points(postings, LANGUAGES), LANGUAGES))
    feed = make_changes(spark, [change(1, "update", answer(2, 5, 9))])
    assert sorted(
        maintenance.refresh_points(table, postings, feed, LANGUAGES).collect()
    ) == [
        (1, "moved", 0, 9, 0, 4),
        (5, "added", None, None, 50_000, 9),
    ]


def test_refit_warm_starts_from_saved_model_and_replaces_it(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    initial_model = make_model([(0, 0), (0, 70)])
    models.train(
        make_histogram(spark, [(0, 10), (0, 90)]), initial_model, ["Go"], store
    )
    (refitted,) = models.refit(
        make_histogram(spark, [(0, 40), (0, 44), (0, 60)]), store
    )
    assert refitted.start.tolist() == [[0, 10], [0, 90]]
    saved = store.load()
    assert saved.only_model().centres.tolist() == [[0, 42], [0, 60]]
    assert rows(saved.profiles, "slot", "size", "median_score") == [
        (0, 2, 42),
        (1, 1, 60),
    ]


def test_best_restart_is_saved(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    histogram = make_histogram(spark, [(0, n**3) for n in range(30)])
    runs = models.best_of_restarts(
        histogram, store, AnalysisSettings(("Go",), per_language=6)
    )
    best_centres = rows(runs.filter("is_best"), "slot", "cx", "cy")
    assert [
        list(row[1:]) for row in best_centres
    ] == store.load().only_model().centres.tolist()


def test_resumed_fit_skips_source_scan_and_completed_iterations(spark, tmp_path):
    scores = [n**2 for n in range(150)]
    initial_centres = [(0, y) for y in range(6)]
    postings = make_postings(spark, make_scored_threads({"Go": scores}))
    reference_fit = brute_force.fit([(0, y) for y in scores], initial_centres)
    assert len(reference_fit.movements) > 10

    models.resumable_fit(
        postings, [make_model(initial_centres)], ["Go"], str(tmp_path), 10, save_every=4
    )
    uncommitted_path = tmp_path / "models" / "0000000099-full-0"
    create_local_df(spark, [("model",)], "model_name string").write.parquet(
        str(uncommitted_path)
    )
    failing_postings = inject_task_failures(postings, attempts=99)
    (resumed,) = models.resumable_fit(
        failing_postings, [make_model(initial_centres)], ["Go"], str(tmp_path)
    )
    assert list(map(tuple, resumed.centres.tolist())) == reference_fit.centres
    assert (
        resumed.iterations == len(reference_fit.movements) == 10 + len(resumed.history)
    )

    with pytest.raises(ValueError, match="belongs to other models"):
        models.resumable_fit(
            postings, [make_model(initial_centres, eta=1.0)], ["Go"], str(tmp_path)
        )
