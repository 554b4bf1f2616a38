"""Test that the exact corpus queries match their DuckDB reference SQL."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from answerscape.llm import queries, queries_sql
from tests.helpers import assert_same_table
from tests.llm.helpers import edited, make_text

PASSAGE = make_text(1, 150)
TEXTS = [
    None,
    "",
    " \t",
    "One",
    "oNE\n",
    "É",
    "é",
    "é" * 200,
    "x" * 100,
    "x" * 101,
    "y" * 99,
]
TEXTS += [PASSAGE, PASSAGE.upper(), f"😀{PASSAGE}é{PASSAGE}", edited(PASSAGE, 0, 2)]

# The first four vectors form a chain in which only neighbours meet the similarity threshold.
VECTORS = [[math.cos(0.3 * step), math.sin(0.3 * step)] for step in (2, 0, 3, 1)]
VECTORS += [[2, 0], [1, 0, 0], [-1, 0], [0, 0], [0, 0], [], None]
VECTORS += [[1, None], [1, math.nan], [math.inf, 0]]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    documents = {"doc_id": range(len(TEXTS)), "text": TEXTS}
    embeddings = pa.array(VECTORS, pa.list_(pa.float32()))
    vectors = {"vec_id": range(len(VECTORS)), "embedding": embeddings}
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(pa.table(vectors), data_dir / "embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["larger_tables", "odd_corpus"])
@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_bytes, queries_sql.REPEATED_BYTES_SQL),
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES_SQL),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["repeated_bytes", "embedding_duplicates", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, request, data, query, statement):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)
