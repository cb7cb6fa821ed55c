"""Tests for Hilbert curve indexing and sharding."""

import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from axlewise.llm import jobs
from axlewise.llm.sharding import (
    hilbert_index,
    shard_bounds,
    shard_by_curve,
    write_shards,
)
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    make_documents_df,
    read_sample_table,
)


def assert_shards_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row["shard"] for row in rows)
    assert set(counts) <= set(range(num_shards))
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    sorted_rows = sorted(
        (row["shard"], row["slot"], row["curve_index"]) for row in rows
    )
    assert [row[:2] for row in sorted_rows] == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert all(previous[2] <= current[2] for previous, current in pairwise(sorted_rows))


@pytest.mark.parametrize(("size", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, size, bits):
    coordinates = [F.shiftright("id", axis * bits) % 2**bits for axis in range(size)]
    curve_points = collect_sorted_tuples(
        spark.range(2 ** (size * bits)).select(
            hilbert_index(coordinates, bits).alias("index"), F.array(*coordinates)
        )
    )
    assert [index for index, _ in curve_points] == list(range(2 ** (size * bits)))
    assert all(
        sum(abs(a - b) for a, b in zip(previous, current)) == 1
        for (_, previous), (_, current) in pairwise(curve_points)
    )


def test_filter_on_either_skewed_column_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).select(
        F.col("id").alias("doc_id"),
        F.exp(F.col("id") % 64).alias("size"),
        F.format_string("site%02d", F.shiftright("id", 6)).alias("source"),
    )
    write_shards(
        shard_by_curve(grid_df, ["size", "source"], 16), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_shards_balanced_and_contiguous(collect_dicts(written_df), 16)
    bounds = collect_dicts(shard_bounds(written_df, ["size", "source"]))
    for column, value in (("size", 100.0), ("source", "site40")):
        assert (
            sum(
                shard[column]["low"] <= value <= shard[column]["high"]
                for shard in bounds
            )
            == 4
        )


def test_skewed_and_edge_case_rows_shard_evenly_regardless_of_partitioning(
    spark, tiny_slices
):
    texts = [*EDGE_CASE_TEXTS, "long " * 100_000, *["same"] * 190]
    ids = [*range(190), *[7] * 6, *[None] * 5]
    results = [
        collect_dicts(
            shard_by_curve(
                make_documents_df(spark, texts, ids, num_partitions),
                ["n_chars", "rank"],
                7,
            )
        )
        for num_partitions in (1, 5)
    ]
    assert results[0] == results[1] and len(results[0]) == len(texts)
    assert_shards_balanced_and_contiguous(results[0], 7)
    assert_extra_columns_unchanged(results[0])


def test_allows_empty_shards_and_rejects_zero_dimensions(spark):
    assert shard_by_curve(make_documents_df(spark, []), ["n_chars"], 4).count() == 0
    assert_shards_balanced_and_contiguous(
        collect_dicts(
            shard_by_curve(
                make_documents_df(spark, [None, None]), ["n_chars", "text"], 4
            )
        ),
        4,
    )
    with pytest.raises(ValueError, match="dimensions"):
        shard_by_curve(make_documents_df(spark, []), [], 4)


def test_sample_is_sharded_without_python_udfs(spark, data_dir):
    sharded_df = jobs.shard_documents(spark, data_dir)
    rows = collect_dicts(sharded_df)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_table(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(tuple(row.values())[:4] for row in rows) == expected
    assert_shards_balanced_and_contiguous(rows, 16)
    assert not any(
        keyword in sharded_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
