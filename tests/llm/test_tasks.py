"""Test that groups are never split and that tiling produces each required pair exactly once."""

from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql.functions import floor, lit, sqrt

from answerscape.llm.tasks import map_groups
from answerscape.llm.tiles import assign_tiles, skip_largest_cluster_pairs
from answerscape.session import default_settings

MEMBERS_SCHEMA = "group long, node long, label long, is_left boolean, is_right boolean"


def count_tile_pairs(tiles_df):
    tiles = {}
    for row in tiles_df.collect():
        left_nodes, right_nodes = tiles.setdefault(row.tile, ([], []))
        left_nodes += [row.node] * row.is_left
        right_nodes += [row.node] * row.is_right
    max_side_size = max(len(side) for sides in tiles.values() for side in sides)
    return (
        Counter(pair for sides in tiles.values() for pair in product(*sides)),
        max_side_size,
    )


def test_slices_contain_whole_groups_and_are_independent_of_batch_size(spark):
    def summarise_slice(rows):
        keys, counts = np.unique(rows["key"].to_numpy(), return_counts=True)
        yield {"key": keys, "size": counts, "slice": np.full_like(keys, keys[0])}

    def collect_slices(batch_size):
        df = spark.range(900).select(floor(sqrt("id")).alias("key"))
        schema = "key long, size long, slice long"
        with default_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            result_df = map_groups(
                df, ["key"], summarise_slice, schema, lambda r: np.full(len(r), 30_000)
            )
            return sorted(result_df.collect())

    actual = collect_slices("7")
    assert [row[:2] for row in actual] == [(key, 2 * key + 1) for key in range(30)]
    assert actual == collect_slices("10000")


def test_tiles_are_bounded_and_cover_each_pair_within_a_group_once(spark):
    rows = [(n // 200, n, None, n % 3 > 0, n % 5 > 0) for n in range(210)]
    tiles_df = assign_tiles(spark.createDataFrame(rows, MEMBERS_SCHEMA), lit(1), 20)
    pair_counts, max_side_size = count_tile_pairs(tiles_df)
    candidate_pairs = [
        (a, b) for a, b in product(range(210), repeat=2) if a % 3 and b % 5
    ]
    assert pair_counts == {
        (a, b): 1 for a, b in candidate_pairs if a // 200 == b // 200
    }
    assert max_side_size < 40


def test_skips_pairs_within_largest_cluster(spark):
    rows = [(0, n, 1 if n > 3 else None, True, True) for n in range(300)]
    members_df = skip_largest_cluster_pairs(
        spark.createDataFrame(rows, MEMBERS_SCHEMA), "label"
    )
    tiles_df = assign_tiles(members_df, lit(1), 20)
    pair_counts, _ = count_tile_pairs(tiles_df)
    assert pair_counts == {
        pair: 1 for pair in product(range(300), repeat=2) if min(pair) < 4
    }
    assert tiles_df.count() < 3 * len(rows)
