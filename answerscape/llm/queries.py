"""Queries that apply the operators to the corpus tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    get,
    lit,
    sha2,
    size,
    transform,
)

from answerscape.llm.decontamination import find_leaks
from answerscape.llm.embedding_join import cluster_embeddings
from answerscape.llm.inputs import read_table, resolve_tokenizer_path
from answerscape.llm.jaccard_join import cluster_near_duplicates
from answerscape.llm.language_id import fit_language_model, identify_languages
from answerscape.llm.main_text import extract_main_text
from answerscape.llm.packing import tokenise_and_split, pack_pieces
from answerscape.llm.quality import fit_quality_model, score_quality
from answerscape.llm.repeats import remove_repeats
from answerscape.llm.sanitisation import TERM, sanitise
from answerscape.llm.spans import PERSONAL_DATA
from answerscape.llm.token_counts import count_tokens
from answerscape.llm.training import in_fold

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarise each document."""
    deduplicated = remove_repeats(read_table(spark, folder, "documents"))
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and report the best-matching item."""
    items = read_table(spark, folder, "benchmark")
    docs = find_leaks(read_table(spark, folder, "documents"), items)
    best_index = array_position("leaks.score", array_max("leaks.score")).cast("int") - 1
    return docs.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        get("leaks", best_index).alias("best"),
    ).select("doc_id", "contaminated", "n_items", "best.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page. Returns one row per page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95, and keep one per cluster."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens. Returns one row per document piece."""
    docs = read_table(spark, folder, "documents")
    return pack_pieces(
        tokenise_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID)
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document, and flag documents that exceed the 4096-token context window."""
    docs = count_tokens(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return docs.select("doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the spans of personal data (PII) in each document, and terms that would disclose it."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    pii_spans = F.filter("spans", lambda span: span["kind"] != TERM.name)
    return sanitise(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in PERSONAL_DATA),
        sha2(format_spans(pii_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality. The labels of a third of the ids are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language. A quarter of the ids are held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
