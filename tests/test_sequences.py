"""Tests that sliced windows and row numbering match their unsliced equivalents and distribute work across tasks."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from axlewise.operators.numbering import sort_and_number
from axlewise.operators.quantiles import integer_quantile
from axlewise.operators.sequences import (
    Sequences,
    next_value,
    last_non_null,
    previous_non_null,
    running_max,
    running_sum,
)
from axlewise.operators.slices import SLICE_COLUMN, slice_skewed_keys
from axlewise.operators.time_windows import with_trailing_aggregates
from tests.helpers import collect_sorted_tuples


def test_sliced_scans_match_native_window_functions(spark, tiny_slices):
    df = spark.range(600).select(
        F.when(F.col("id") % 5 > 0, F.col("id") % 2)
        .otherwise(F.col("id") % 50 + 2)
        .alias("key"),
        F.xxhash64("id").alias("place"),
        (F.col("id") % 7 - 3).alias("dense"),
        F.when(F.col("id") % 97 == 1, F.col("id")).alias("sparse"),
    )
    dense, sparse = F.col("dense"), F.col("sparse")
    sequences = Sequences.of(df, ["key"], ["place"])
    assert sequences.cuts > 10

    window = Window.partitionBy("key").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    pairs = {
        "previous": (
            previous_non_null(sparse),
            F.last(sparse, ignorenulls=True).over(preceding_window),
        ),
        "latest": (
            last_non_null(sparse),
            F.last(sparse, ignorenulls=True).over(window),
        ),
        "following": (next_value(dense), F.lead(dense).over(window)),
        "sum": (running_sum(dense), F.sum(dense).over(window)),
        "max": (running_max(sparse), F.max(sparse).over(window)),
    }
    scanned = sequences.scan(**{name: scan for name, (scan, _) in pairs.items()})
    assert collect_sorted_tuples(scanned.rows) == collect_sorted_tuples(
        df.withColumns({name: window_expr for name, (_, window_expr) in pairs.items()})
    )


@pytest.mark.parametrize("seconds", [7, 20_000])
def test_trailing_aggregates_match_native_range_window(spark, seconds):
    millis = F.col("id") * F.col("id") * 500 - 11_000_000
    value = F.when(F.col("id") % 5 > 0, F.xxhash64("id") % 100)
    df = (
        spark.range(400)
        .select(F.col("id") % 2, F.timestamp_millis(millis), value)
        .toDF("vehicle_id", "timestamp", "v")
    )
    window = (
        Window.partitionBy("vehicle_id")
        .orderBy(F.unix_millis("timestamp"))
        .rangeBetween(-seconds * 1000, -1)
    )
    expected = df.withColumns(
        {"sum": F.sum("v").over(window), "max": F.max("v").over(window)}
    )
    assert collect_sorted_tuples(
        with_trailing_aggregates(df, seconds, {"sum": F.col("v")}, {"max": F.col("v")})
    ) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("seconds", [7, 20_000])
def test_trailing_aggregates_use_same_window_for_tied_timestamps(spark, seconds):
    value = F.when(F.col("id") % 5 > 0, F.xxhash64("id") % 100)
    df = spark.range(400).select(
        F.col("id") % 2, F.timestamp_seconds(F.col("id") % 41 - 20), value
    )
    df = df.toDF("vehicle_id", "timestamp", "v")
    window = (
        Window.partitionBy("vehicle_id")
        .orderBy(F.unix_seconds("timestamp"))
        .rangeBetween(-seconds, -1)
    )
    expected = df.withColumns(
        {"sum": F.sum("v").over(window), "max": F.max("v").over(window)}
    )
    assert collect_sorted_tuples(
        with_trailing_aggregates(df, seconds, {"sum": F.col("v")}, {"max": F.col("v")})
    ) == collect_sorted_tuples(expected)


def test_skewed_key_is_sliced_even_when_timestamps_are_tied(spark):
    df = spark.range(300_000).select(
        "id",
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("key"),
        F.lit(0).alias("instant"),
    )
    sliced, num_boundaries, _ = slice_skewed_keys(df, ["key"], ["instant", "id"])
    max_slice_rows = (
        sliced.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
    )
    assert num_boundaries <= 4 * 8
    assert max_slice_rows < 300_000 / 16


def test_sort_and_number_returns_sorted_rows_across_multiple_partitions(spark):
    df = spark.range(20_000).select(F.xxhash64("id").alias("id"))
    numbered = (
        sort_and_number(df, ["id"], "row_no", after=5)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.id for row in numbered] == sorted(row.id for row in df.collect())
    assert [row.row_no for row in numbered] == list(range(6, 20_006))
    assert len({row.task for row in numbered}) > 4


@pytest.mark.parametrize("share", [Fraction(1, 100), Fraction(4, 5), Fraction(1)])
def test_integer_quantile_is_exact(spark, share):
    values = [(i * i * 7919) % 10**9 - 500 for i in range(301)] + [42] * 150
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value long")
    assert (
        integer_quantile(df, F.col("value"), share)
        == sorted(values)[math.ceil(share * len(values)) - 1]
    )
