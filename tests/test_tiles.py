"""Tests for tiling, which distributes the pairwise comparisons of skewed buckets."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from axlewise.operators.tiles import compare_in_tiles
from tests.helpers import collect_sorted_tuples


@pytest.mark.parametrize("block_rows", [1000, 8])
def test_each_left_right_pair_in_bucket_is_compared_once(spark, block_rows):
    def list_pairs(tile):
        pairs = list(
            product(
                *(
                    tile["node"].filter(tile[side]).to_pylist()
                    for side in ("is_left", "is_right")
                )
            )
        )
        return {
            "one": [left for left, _ in pairs],
            "other": [right for _, right in pairs],
            "size": [len(tile)] * len(pairs),
        }

    rows = [(node // 90, node, node % 3 > 0, node % 2 > 0) for node in range(100)]
    members_df = spark.createDataFrame(
        rows, "bucket long, node long, is_left boolean, is_right boolean"
    )
    compared_pairs = collect_sorted_tuples(
        compare_in_tiles(
            members_df,
            F.lit(1),
            block_rows,
            list_pairs,
            "one long, other long, size long",
        )
    )
    expected = [
        (a[1], b[1])
        for a, b in product(rows, rows)
        if a[0] == b[0] and a[2] and b[3] and a != b
    ]
    assert Counter(
        (left, right) for left, right, _ in compared_pairs if left != right
    ) == Counter(expected)
    assert max(tile_size for *_, tile_size in compared_pairs) <= 4 * block_rows
