"""Tests for joining questions to their answers, and for scoring and paginating threads."""

import pytest

from answerscape.errors import DataQualityError
from answerscape.operators.paging import group_threads
from answerscape.operators.points import (
    count_question_outcomes,
    build_question_points,
    vectorize,
)
from answerscape.operators.threads import compute_high_scores, join_question_answers
from answerscape.settings import LANGUAGES
from tests import brute_force, made_up
from tests.helpers import inject_task_failures, sort_rows, make_postings, rows
from tests.made_up import answer, question

POSTS = [
    *(question(10, "Java", 4, accepted=12), answer(11, 10, 3), answer(12, 10, 8)),
    *(question(20, "Java"), answer(21, 20, -2)),
    question(30, "Python", 9),
    *(question(40, "Rust"), answer(41, 40, 6)),
    *(question(50, None), answer(51, 50, 7)),
    answer(61, 999, 5),
    *(question(70, "JavaScript", -1), answer(71, 70, 1)),
    (80, 3, None, 30, 0, "Java"),
]
EDGE_CASE_POSTS = made_up.awkward_tables()["postings"]


def test_high_score_is_max_answer_score_floored_at_zero(spark):
    scores = compute_high_scores(make_postings(spark, POSTS))
    assert rows(scores, "qid", "high_score") == [
        (10, 8),
        (20, 0),
        (40, 6),
        (50, 7),
        (70, 1),
    ]


def test_points_include_only_answered_questions_in_listed_languages(spark):
    points = vectorize(
        build_question_points(make_postings(spark, POSTS), LANGUAGES), LANGUAGES
    )
    assert rows(points) == [
        (10, "Java", 50_000, 8),
        (20, "Java", 50_000, 0),
        (70, "JavaScript", 0, 1),
    ]


def test_question_deduplication_keeps_min_row_even_if_tag_is_unlisted(spark):
    duplicates = [
        question(1, "Java", accepted=2),
        question(1, "Java", 5),
        question(1, "Rust", 4),
    ]
    postings = make_postings(spark, [*duplicates, answer(2, 1, 3)])
    assert rows(compute_high_scores(postings)) == [(1, None, 4, "Rust", 3)]
    assert rows(build_question_points(postings, LANGUAGES)) == []


def test_counts_one_outcome_per_question_and_validates_point_count(spark):
    postings = make_postings(spark, POSTS)
    outcomes = dict(
        rows(count_question_outcomes(postings, LANGUAGES, expected_points=3))
    )
    assert outcomes == {"point": 3, "unanswered": 1, "no_tag": 1, "unlisted_tag": 1}
    with pytest.raises(DataQualityError, match="expected 4 points, found 3"):
        count_question_outcomes(postings, LANGUAGES, expected_points=4)


def test_join_returns_all_pairs_with_skew_on_either_or_both_sides(spark):
    posts = [
        *EDGE_CASE_POSTS,
        *[question(5000)] * 400,
        *(answer(5001, 5000), answer(5002, 5000)),
        *[question(6000, "C#")] * 120,
        *[answer(6001, 6000)] * 300,
    ]
    expected = [
        (qid, accepted, score, tag, post.id, post.score)
        for qid, thread in brute_force.threads(posts).items()
        for _, _, accepted, _, score, tag in (
            post for post in posts if post[:2] == (qid, 1)
        )
        for post in thread.answers
    ]
    pairs = join_question_answers(make_postings(spark, posts), min_hot_rows=50)
    assert rows(pairs) == sort_rows(expected)


def paged(posts, page_size):
    for qid, (question_post, answers) in brute_force.threads(posts).items():
        sorted_answers = sorted((post.id, post.score) for post in answers)
        header = (
            question_post.accepted_answer,
            question_post.score,
            question_post.tag,
            len(answers),
        )
        for page, start in enumerate(range(0, len(sorted_answers), page_size)):
            ids, scores = map(list, zip(*sorted_answers[start : start + page_size]))
            yield qid, page, *header, ids, scores


@pytest.mark.parametrize("min_hot_rows", [50, 1_000_000], ids=["split", "in one task"])
def test_pages_list_every_answer_in_order(spark, min_hot_rows):
    thread_with_duplicates = [
        question(5000),
        answer(5001, 5000),
        *[answer(5002, 5000, 9)] * 900,
    ]
    orphan_answers = [answer(7001, 7000)] * 500
    posts = [*EDGE_CASE_POSTS, *thread_with_duplicates, *orphan_answers]
    threads = group_threads(make_postings(spark, posts).repartition(5), 7, min_hot_rows)
    assert rows(threads) == sort_rows(paged(posts, 7))


def test_pages_are_deterministic_across_task_retries(spark):
    postings = inject_task_failures(
        make_postings(spark, EDGE_CASE_POSTS).repartition(3), attempts=1
    )
    assert rows(group_threads(postings, 100, min_hot_rows=50)) == sort_rows(
        paged(EDGE_CASE_POSTS, 100)
    )
