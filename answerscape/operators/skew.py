"""Skew-aware joins for data in which a few hot keys may account for a large share of the rows.

A shuffle would send all rows of a hot key to one task. Instead, these rows stay in their input
partitions and the few matching rows from the other side are broadcast. Unlike salting on a hash of
the row, this also works when the rows are exact duplicates.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from answerscape.bounded import broadcast_if_small, collect_bounded, estimate_size
from answerscape.session import checkpoint, get_shuffle_partitions
from answerscape.settings import SEED

# A key with fewer rows than this won't overload a task, regardless of its share of the data.
MIN_HOT_ROWS = 200_000
# Maximum number of ids to broadcast as a filter: about 100 MB as a hash table.
MAX_BROADCAST_KEYS = 2_000_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_HOT_KEYS_PER_PARTITION = 4


def hot_keys(
    rows: DataFrame, key: str, min_hot_rows: int = MIN_HOT_ROWS
) -> dict[object, int]:
    """Return estimated row counts for the values of ``key`` that would overload a shuffle task.

    A key is hot if it exceeds both ``min_hot_rows`` and a quarter of the average shuffle partition,
    so there are at most four hot keys per partition at any data size. Counts are estimated from a
    sample; they affect only how work is distributed, never the result.
    """
    max_hot_keys = get_shuffle_partitions(rows.sparkSession) * _HOT_KEYS_PER_PARTITION
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_hot_rows)
    top_keys = (
        rows.select(key)
        .filter(col(key).isNotNull())
        .sample(fraction=fraction, seed=SEED)
        .rollup(key)
        .count()
        .orderBy(desc("count"))
        .limit(max_hot_keys + 1)
    )
    row_counts = {
        value: round(count / fraction)
        for value, count in collect_bounded(top_keys, "hot keys")
    }
    threshold = max(row_counts.pop(None, 0) / max_hot_keys, min_hot_rows)
    return {
        value: row_count
        for value, row_count in row_counts.items()
        if row_count > threshold
    }


def split_by_hot_keys(
    rows: DataFrame, key: str, hot_values: Collection
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with ``key`` in ``hot_values`` and the rest. Both filters are pushed down."""
    is_hot = col(key).isin(list(hot_values))
    return rows.filter(is_hot), rows.filter(col(key).isNull() | ~is_hot)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Return the same rows as ``left.join(right, on, how)``, handling skew in ``on[0]``.

    An ``inner`` join detects hot keys on both sides. Other join types check only the left side, and
    expect a materialised right side with one row per key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how!r} join cannot be split by key")
    key, on = on[0], list(on)
    left_counts = hot_keys(left, key, min_hot_rows)
    right_counts = hot_keys(right, key, min_hot_rows) if how == "inner" else {}
    hot_values = left_counts.keys() | right_counts.keys()
    if not hot_values:
        return left.join(right, on, how)

    joined = split_by_hot_keys(left, key, hot_values)[1].join(
        split_by_hot_keys(right, key, hot_values)[1], on, how
    )
    left_heavy_values = {
        value
        for value in hot_values
        if left_counts.get(value, 0) >= right_counts.get(value, 0)
    }
    for large_side, small_side, values in (
        (left, right, left_heavy_values),
        (right, left, hot_values - left_heavy_values),
    ):
        if values:
            large_side = split_by_hot_keys(large_side, key, values)[0]
            small_side = split_by_hot_keys(small_side, key, values)[0]
            joined = joined.unionByName(
                _join_hot_keys(large_side, small_side, on, how, len(values))
            )
    return joined


def _join_hot_keys(
    large_side: DataFrame,
    small_side: DataFrame,
    on: list[str],
    how: str,
    key_count: int,
) -> DataFrame:
    """Join the hot-key rows, broadcasting the small side if its estimated size allows.

    If it is too large to broadcast, Spark's adaptive skew join splits both sides.
    """
    checkpointed = checkpoint(small_side)
    row_count, size = estimate_size(checkpointed)
    num_partitions = get_shuffle_partitions(large_side.sparkSession)
    if row_count > key_count * num_partitions:
        # The join fan-out is high enough to justify repartitioning the rows evenly first.
        large_side = large_side.repartition(num_partitions)
    return large_side.join(broadcast_if_small(checkpointed, row_count, size), on, how)


class KeySet:
    """A set of keys for filtering much larger tables with semi and anti joins.

    The keys are counted on construction. A small set is broadcast to avoid shuffling the filtered
    table. A large set uses ``skew_join``.

    Args:
        keys: Materialised, deduplicated rows. The filtered tables must include the same columns.
    """

    def __init__(
        self, keys: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> None:
        self._keys = keys
        self.is_small = keys.count() <= max_broadcast_keys

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._filter(rows, "left_semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._filter(rows, "left_anti")

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return rows.join(broadcast(self._keys), self._keys.columns, how)
        return skew_join(rows, self._keys, self._keys.columns, how)
