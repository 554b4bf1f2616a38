"""Deterministic, hash-based random values.

``rand()`` depends on partitioning and row order, so a retried task could produce different values.
Hashing a key with a seed gives the same value regardless of the data layout.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    floor,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    shiftrightunsigned,
    size,
    sqrt,
    when,
    xxhash64,
)

from answerscape.functions.constants import typed_literal

_MANTISSA_BITS = 53
_MAX_TABULATED_MEAN = 32


def random_bits(seed: int, *key: Column | str) -> Column:
    """Return a uniformly distributed bigint for each value of ``key``."""
    return xxhash64(lit(seed).cast("bigint"), *key)


def random_below(bound: Column, seed: int, *key: Column | str) -> Column:
    """Return a uniformly distributed integer from 0 to ``bound - 1`` for each value of ``key``."""
    return pmod(random_bits(seed, *key), bound)


def random_fraction(seed: int, *key: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1) for each value of ``key``."""
    return (
        shiftrightunsigned(random_bits(seed, *key), 64 - _MANTISSA_BITS)
        / 2.0**_MANTISSA_BITS
    )


def random_poisson(mean: Column, seed: int, *key: Column | str) -> Column:
    """Return a Poisson-distributed bigint for each value of ``key``.

    ``mean`` must be a positive integer. Small means use inverse transform sampling on a precomputed
    CDF. Larger ones use a normal approximation with a skewness correction (Giles, 2016).
    """
    u1, u2 = (random_fraction(seed, *key, lit(i)) for i in range(2))
    small_means = range(_MAX_TABULATED_MEAN)
    cdf_tables = typed_literal(
        list(map(_poisson_cdf, small_means)), "array<array<double>>"
    )
    cdf_sample = size(
        F.filter(get(cdf_tables, mean.cast("int")), lambda cdf: cdf <= u1)
    )
    normal = sqrt(-2 * log1p(-u1)) * cos(math.tau * u2)
    approx_sample = floor(mean + sqrt(mean) * normal + (normal * normal + 2) / 6)
    return when(mean < _MAX_TABULATED_MEAN, cdf_sample).otherwise(
        greatest(approx_sample, lit(0))
    )


def _poisson_cdf(mean: int) -> list[float]:
    counts = range(2 * mean + 20)
    return list(
        accumulate(math.exp(-mean) * mean**n / math.factorial(n) for n in counts)
    )
