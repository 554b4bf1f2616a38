"""Overflow-safe integer arithmetic that is independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, rint, try_divide

_FIXED_POINT_SCALE = 1e12


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value


def as_decimal(value: Column | str) -> Column:
    """Cast an integer to a 38-digit decimal, since weighted sums of squares overflow 64 bits."""
    return as_column(value).cast("decimal(38,0)")


def truncated_div(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the integer quotient as a bigint, truncated toward zero."""
    return call_function("div", as_column(dividend), as_column(divisor))


def whole_percent(part: Column | str, total: Column | str) -> Column:
    """Return a percentage truncated to a whole number: 2 of 3 gives 66.0."""
    return truncated_div(as_column(part) * 100, total).cast("double")


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the floating-point quotient, or null if the divisor is zero."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def squared_norm(dx: Column | str, dy: Column | str) -> Column:
    """Return ``dx^2 + dy^2`` as a double. This is the distance reported for a single point."""
    dx = as_column(dx).cast("double")
    dy = as_column(dy).cast("double")
    return dx * dx + dy * dy


def truncated_mean(name: str) -> Column:
    """Aggregate an integer column to its mean, weighted by ``weight`` and truncated toward zero."""
    return expr(f"sum(CAST({name} AS DECIMAL(38, 0)) * weight) DIV sum(weight)")


def weighted_mean(value: Column, weight: Column | str = "weight") -> Column:
    """Aggregate doubles below one million to their weighted mean, to twelve decimal places.

    The sum uses fixed-point arithmetic. The last digits of a floating-point sum depend on row
    order, which would make iterative algorithms that use the result non-deterministic.
    """
    scaled = rint(value * _FIXED_POINT_SCALE).cast("bigint")
    return (
        ratio(F.sum(as_decimal(scaled) * as_column(weight)), F.sum(weight))
        / _FIXED_POINT_SCALE
    )
