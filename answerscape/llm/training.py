"""Shared classifier training helpers: bounded samples of labelled texts and hashed feature counts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, xxhash64

from answerscape.bounded import broadcast_if_small
from answerscape.llm.expressions import as_valid_text


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row is in ``fold``, by the CRC-32 of ``doc_id`` as a string. False for null."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def text_key() -> Column:
    """Hash ``text``. Taking the smallest keys gives a deterministic, deduplicated sample."""
    return xxhash64(as_valid_text()).alias("text_key")


def fetch_texts(docs: DataFrame, sample: DataFrame, max_rows: int) -> DataFrame:
    """Join ``text`` onto a sample of at most ``max_rows`` rows selected by ``text_key`` alone."""
    texts = docs.select(text_key(), as_valid_text().alias("text"))
    joined = texts.join(broadcast_if_small(sample, max_rows), "text_key")
    return joined.dropDuplicates(sample.columns)


def count_features(
    rows: np.ndarray, features: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a dense count matrix from (row, feature) index pairs."""
    counts = np.bincount(rows * shape[1] + features, minlength=shape[0] * shape[1])
    return counts.reshape(shape).astype(np.float32)
