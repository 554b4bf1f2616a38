"""Text and array column expressions that have no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
    when,
)

_DIGEST_BYTES = 16


def as_valid_text(column: str = "text") -> Column:
    """Cast to valid UTF-8, replacing null with an empty string and malformed bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_bytes() -> Column:
    """Cast ``text`` to binary, keeping the column name and replacing null with empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def text_digest() -> Column:
    """Return the SHA-256 of ``text`` truncated to 128 bits, enough to make collisions negligible."""
    return substring(unhex(sha2(text_bytes(), 256)), 1, _DIGEST_BYTES)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using ``combine``.

    The offset doubles on each pass. Appending to a growing array would take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(size(items) + 0.5).cast("int"))
        return when(size(items) < 2, items).otherwise(
            aggregate(levels, items, scan_step)
        )

    return let(values, scan)
