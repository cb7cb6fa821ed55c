"""Tests for Parquet predicate pushdown and table scan counts."""

import re

import pytest
from pyspark.sql import functions as F

from axlewise.operators import maintenance, topic_health, trips
from axlewise.operators.time_windows import is_within, time_ranges
from axlewise.schemas import MESSAGE_SCHEMA
from axlewise.session import using_settings
from axlewise.sources.datasets import load_readings
from tests.helpers import make_df, make_message, payload, make_reading, make_readings_df


@pytest.fixture
def readings(spark, data_dir):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield load_readings(spark, data_dir)


def get_pushed_filters(df):
    """Return the pushed filters for each ``car_telemetry`` scan in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"FileScan .*car_telemetry.* PushedFilters: \[(.*?)\]", plan)


def test_backfill_pushes_down_message_time_range(spark, readings):
    received = make_readings_df(
        spark, [make_reading(0), make_reading(None)]
    ).withColumns({"partition_no": F.lit(0), "offset_no": F.col("id")})
    (pushed_filters,) = get_pushed_filters(
        maintenance.find_missing_readings(readings, received)
    )
    assert all(
        f"{predicate}(timestamp" in pushed_filters
        for predicate in ("GreaterThanOrEqual", "LessThan", "IsNull")
    )


def test_reconciliation_pushes_down_stream_time_range(spark, readings):
    messages = make_df(spark, [make_message(0, payload())], MESSAGE_SCHEMA)
    (pushed_filters,) = get_pushed_filters(
        topic_health.stream_table_reconciliation(messages, readings)
    )
    assert all(
        f"{predicate}(timestamp" in pushed_filters
        for predicate in ("GreaterThanOrEqual", "LessThan")
    )


def test_time_ranges_are_capped_cover_all_timestamps_and_skip_largest_gap(spark):
    epoch_seconds = F.col("id") * 7200 + F.when(F.col("id") >= 6000, 10**9).otherwise(
        -(10**9)
    )
    timestamps = spark.range(12_000).select(
        F.timestamp_seconds(epoch_seconds).alias("timestamp")
    )
    ranges = time_ranges(timestamps)
    assert len(ranges) <= 32 and not any(start <= 0 < stop for start, stop in ranges)
    assert timestamps.where(is_within(ranges)).count() == 12_000


def test_sliced_trip_summaries_scan_table_once_in_final_plan(readings, tiny_slices):
    skewed_readings = readings.withColumn("vehicle_id", F.substring("vehicle_id", 1, 0))
    summaries = trips.trip_summaries(skewed_readings)
    assert len(get_pushed_filters(summaries)) == 1 and len(summaries.inputFiles()) > 1
