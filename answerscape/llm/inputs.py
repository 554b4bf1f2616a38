"""Read corpus tables and resolve tokenizer file paths."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_SETTING = "TOKENIZER_DIR"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_SETTING)
    if not tokenizer_dir:
        raise RuntimeError(f"set {TOKENIZER_SETTING} to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
