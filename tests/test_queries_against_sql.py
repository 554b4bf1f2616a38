"""Check that each deterministic query matches its DuckDB reference SQL."""

import pytest

from answerscape.queries.catalog import get_all_queries, get_reference_sql
from tests.helpers import assert_same_table, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample_tables", "awkward_tables", "empty_tables"])
def test_query_matches_reference_sql(spark, request, data, name):
    tables_dir = request.getfixturevalue(data)
    query = QUERIES_WITH_SQL[name]
    assert_same_table(
        query(spark, tables_dir).toArrow(),
        run_sql(tables_dir, get_reference_sql(query)),
    )
