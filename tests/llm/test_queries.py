"""Run the queries through the CLI and test the columns they derive from operator output."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from answerscape.llm.__main__ import main
from tests.llm.helpers import make_text

PASSAGE = make_text(1, 40)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *texts):
        docs = {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
        pq.write_table(pa.table(docs), tmp_path / "documents.parquet")
        items = {"item_id": [8, 7], "text": [PASSAGE, PASSAGE]}
        pq.write_table(pa.table(items), tmp_path / "benchmark.parquet")
        main([query, str(tmp_path), str(tmp_path / "out")])
        return sorted(
            map(tuple, spark.read.parquet(str(tmp_path / "out" / query)).collect())
        )

    return run_query


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_counts_removed_bytes_and_hashes_remaining_text(run):
    size = len(PASSAGE)
    assert run("repeated_bytes", PASSAGE, f"<{PASSAGE}é{PASSAGE}>", None) == [
        (0, size, 0, 0, sha256(PASSAGE)),
        (1, 2 * size + 4, 2 * size, 2, sha256("<é>")),
        (2, 0, 0, 0, sha256("")),
    ]


def test_benchmark_leaks_breaks_ties_by_lowest_item_id(run):
    assert run("benchmark_leaks", PASSAGE, None) == [
        (0, True, 2, 7, 1.0, 1.0, 1.0),
        (1, False, 0, None, None, None, None),
    ]


def test_pii_spans_are_sorted_by_start_then_type(run):
    # The addresses are synthetic test data.
    expected_spans = "email:2:17,ip:2:9,ip:10:17"
    assert run("personal_data_spans", "😀 1.2.3.4@5.6.7.8", None) == [
        (0, 1, 2, 0, 0, sha256(expected_spans), expected_spans),
        (1, 0, 0, 0, 0, sha256(""), ""),
    ]


def test_flags_documents_longer_than_4096_tokens(run):
    assert run("document_token_counts", "a" + " a" * 4095, "a" + " a" * 4096) == [
        (0, 8191, 4096, False),
        (1, 8193, 4097, True),
    ]
