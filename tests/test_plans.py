"""Tests for the physical plan properties that determine performance at scale."""

import pytest

from answerscape.operators.parsing import parse_posts
from answerscape.operators.points import build_question_points
from answerscape.queries import clusters, posts, samples
from answerscape.settings import LANGUAGES
from answerscape.sources.tables import Tables
from tests.helpers import get_physical_plan


@pytest.mark.parametrize(
    "query", [posts.high_score, posts.question_points, clusters.assign_clusters]
)
def test_query_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, sample_tables, query
):
    plan = get_physical_plan(query(spark, sample_tables))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]
    assert "Join" not in plan


def test_parsing_splits_lines_once_without_python_udfs(spark, sample_tables):
    lines_df = Tables(spark, sample_tables).posting_lines
    plan = get_physical_plan(build_question_points(parse_posts(lines_df), LANGUAGES))
    assert plan.count("split(") == plan.count("RLIKE(line_text") == 1
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<line_text:string>" in plan


def test_filters_and_projections_are_pushed_down(spark, sample_tables):
    plan = get_physical_plan(posts.select_answers(spark, sample_tables))
    assert (
        "EqualTo(posting_type,2), IsNotNull(parent_id)"
        in plan.partition("PushedFilters")[2]
    )
    assert "tag" not in plan.partition("ReadSchema")[2]


def test_stratified_sample_applies_partial_limit_before_shuffling_by_language(
    spark, sample_tables
):
    plan = get_physical_plan(samples.stratified_sample(spark, sample_tables))
    assert "45, Partial" in plan.partition("Exchange hashpartitioning(lang_index")[2]
