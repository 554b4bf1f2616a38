"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared folder
and read back, so losing an executor recomputes at most the current stage. All stages but the last
preserve their input columns, whatever their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerscape.llm.decontamination import drop_contaminated
from answerscape.llm.inputs import read_table, resolve_tokenizer_path
from answerscape.llm.jaccard_join import drop_near_duplicates
from answerscape.llm.language_id import fit_language_model, filter_by_language_score
from answerscape.llm.packing import tokenise_and_split, pack_pieces
from answerscape.llm.queries import END_ID, PACKING_TOKENIZER
from answerscape.llm.sanitisation import sanitise_in_place
from answerscape.session import new_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or a language confidence below 0.5.

    The model is trained on rows with a ``lang`` label. Unlabelled rows can still pass the filter.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicate documents, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it. All rows are kept, and null text stays null."""
    return sanitise_in_place(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise, split and pack all documents into sequences.

    Null or empty text yields only the end token id.
    """
    return pack_pieces(
        tokenise_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID)
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
