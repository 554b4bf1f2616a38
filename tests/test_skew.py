"""Tests for joins and rankings on data with skewed keys."""

import pytest
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from answerscape.bounded import create_local_df
from answerscape.operators.ranking import top_n_per_group
from answerscape.operators.skew import KeySet, hot_keys, skew_join
from answerscape.session import default_settings
from tests.helpers import rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed on key 0 (distinct rows), key 1 (duplicates) and null keys."""
    hot_rows = [*((0, n) for n in range(900)), *[(1, 0)] * 600, *[(None, 0)] * 500]
    return create_local_df(
        spark, [*hot_rows, *((n, n) for n in range(2, 700))], "key bigint, value int"
    )


def test_hot_keys_returns_only_keys_above_threshold(skewed):
    assert hot_keys(skewed, "key", min_hot_rows=10) == {0: 900, 1: 600}
    assert hot_keys(skewed, "key") == {}
    assert hot_keys(skewed.limit(0), "key", min_hot_rows=10) == {}


def test_hot_key_is_detected_from_small_sample(spark):
    skewed_df = spark.range(3_000_000).select(
        greatest("id", lit(1_000_000)).alias("key")
    )
    assert hot_keys(skewed_df, "key") == {1_000_000: pytest.approx(1_000_000, rel=0.2)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, skewed, how):
    right_rows = [(key, f"partner of {key}") for key in (None, *range(1, 900, 2))]
    right_df = create_local_df(spark, right_rows, "key bigint, partner string")
    joined_df = skew_join(skewed, right_df, ["key"], how, min_hot_rows=10)
    assert rows(joined_df) == rows(skewed.join(right_df, "key", how))


def test_skew_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="'full' join"):
        skew_join(skewed, skewed, ["key"], "full")


def test_skew_join_keeps_duplicate_rows_balanced_across_partitions(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("id")
    left_df = spark.range(0, 90_000, numPartitions=8).select(join_key)
    right_df = spark.range(90_000)
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with default_settings(spark, no_broadcast_or_aqe):
        joined_df = skew_join(left_df, right_df, ["id"], min_hot_rows=1000)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 9_000


@pytest.mark.parametrize("max_broadcast_keys", [0, 100], ids=["shuffled", "broadcast"])
def test_key_set_keep_and_drop_are_complementary(spark, skewed, max_broadcast_keys):
    key_set = KeySet(
        create_local_df(spark, [(0,), (5,), (-1,)], "key bigint"), max_broadcast_keys
    )
    assert key_set.is_small == bool(max_broadcast_keys)
    assert rows(key_set.keep(skewed)) == [
        row for row in rows(skewed) if row[0] in (0, 5)
    ]
    assert rows(key_set.drop(skewed)) == [
        row for row in rows(skewed) if row[0] not in (0, 5)
    ]


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_is_exact_for_small_and_large_n(spark, count):
    numbers_df = spark.range(0, 20_000, numPartitions=4).withColumn(
        "rare", col("id") < 2
    )
    top_n_df = top_n_per_group(numbers_df, ["rare"], [desc("id")], count, "place")
    expected_common_rows = [
        (False, rank, 20_000 - rank) for rank in range(1, count + 1)
    ]
    assert rows(top_n_df, "rare", "place", "id") == [
        *expected_common_rows,
        (True, 1, 1),
        (True, 2, 0),
    ]
