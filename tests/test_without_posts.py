"""Test queries without reference SQL against an empty posts table."""

import pytest

from answerscape.errors import DataQualityError
from answerscape.queries.catalog import get_all_queries, get_reference_sql

QUERIES_WITHOUT_SQL = {
    name: query
    for name, query in get_all_queries().items()
    if not get_reference_sql(query)
}

QUERIES_REQUIRING_ALL_LANGUAGES = {
    "best_k_report",
    "best_of_restarts",
    "full_analysis_run",
    "language_clusters",
    "seed_centroids",
    "sweep_reports",
}
STORED_SLOTS = 20
EXPECTED_ROW_COUNTS = {
    "approx_distinct_counts": 1,
    "minibatch_kmeans": STORED_SLOTS,
    "sampled_cluster_sizes": STORED_SLOTS,
}


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_ALL_LANGUAGES))
def test_queries_sampling_every_language_raise_on_empty_input(
    spark, empty_tables, name
):
    with pytest.raises(DataQualityError, match="no points for language"):
        QUERIES_WITHOUT_SQL[name](spark, empty_tables)


@pytest.mark.parametrize(
    "name", sorted(QUERIES_WITHOUT_SQL.keys() - QUERIES_REQUIRING_ALL_LANGUAGES)
)
def test_other_queries_return_expected_row_count_on_empty_input(
    spark, empty_tables, name
):
    assert len(
        QUERIES_WITHOUT_SQL[name](spark, empty_tables).collect()
    ) == EXPECTED_ROW_COUNTS.get(name, 0)
