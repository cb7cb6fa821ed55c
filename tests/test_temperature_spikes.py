"""Tests that spike detection normally uses one shuffle and gives the same results for skewed vehicles."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from axlewise.operators import time_windows
from axlewise.operators.sensors import temperature_spikes
from axlewise.operators.time_windows import TIME_BUCKET_SECONDS
from axlewise.session import using_settings
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_reading,
    make_readings_df,
    collect_sorted_tuples,
)

BASELINE = (10, 80.0, math.sqrt(10 / 9))


def baseline_readings(start_second, **fields):
    """Return ten readings, two per second, whose statistics match `BASELINE`."""
    return [
        make_reading(
            start_second + i // 2, engine_temperature=79.0 + 2 * (i % 2), **fields
        )
        for i in range(10)
    ]


def readings_with_same_timestamp(spark, num_rows, second, **fields):
    """Return a DataFrame of ``num_rows`` readings with the same timestamp."""
    template_df = make_readings_df(spark, [make_reading(second, **fields)]).drop("id")
    return spark.range(1000, 1000 + num_rows, numPartitions=8).crossJoin(
        F.broadcast(template_df)
    )


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_unskewed_readings_use_one_shuffle_and_no_join(spark):
    plan = get_final_plan(
        temperature_spikes(
            make_readings_df(
                spark, [*baseline_readings(0), make_reading(9, engine_temperature=99.0)]
            )
        )
    )
    assert (
        plan.count("Exchange") == 1 and plan.count("Sort [") == 2 and "Join" not in plan
    )


@pytest.mark.parametrize("stuck_rows", [0, TIME_BUCKET_SECONDS + 1])
def test_edge_case_readings_give_same_spikes_with_and_without_skew(spark, stuck_rows):
    # These corrupted readings are synthetic test data.
    spike_fields = {"engine_temperature": 99.0}
    rows = [
        *baseline_readings(-5),
        make_reading(-1, engine_temperature=None),
        *[
            make_reading(0, id=reading_id, **spike_fields)
            for reading_id in (100, 100, None)
        ],
        make_reading(0, id=100),
        make_reading(0, id=101, engine_temperature=math.nan),
        make_reading(1, engine_temperature=500.0),
        make_reading(None, **spike_fields),
        *baseline_readings(-5, vehicle_id=None),
        make_reading(0, vehicle_id=None, **spike_fields),
        *baseline_readings(-600, vehicle_id=""),
        make_reading(0, id=102, vehicle_id="", engine_temperature=math.inf),
    ]
    spikes_df = temperature_spikes(
        make_readings_df(spark, rows).unionByName(
            readings_with_same_timestamp(spark, stuck_rows, 5 * TIME_BUCKET_SECONDS)
        )
    )
    expected = [(100, "0001", "99.0")] * 2 + [
        (None, "0001", "99.0"),
        (101, "0001", "NaN"),
        (102, "", "Infinity"),
    ]
    assert_same_rows(
        collect_sorted_tuples(
            spikes_df.withColumn(
                "engine_temperature", F.col("engine_temperature").cast("string")
            )
        ),
        [
            (reading_id, vehicle_id, timestamp_at(0), temperature, *BASELINE)
            for reading_id, vehicle_id, temperature in expected
        ],
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            make_reading(None),
            make_reading(vehicle_id=None),
            make_reading(engine_temperature=None),
        ],
    ],
)
def test_returns_no_spikes_without_valid_readings(spark, rows):
    assert (
        collect_sorted_tuples(temperature_spikes(make_readings_df(spark, rows))) == []
    )


def test_readings_with_same_timestamp_are_distributed_across_tasks(spark):
    rows = [
        *baseline_readings(0),
        *baseline_readings(0, vehicle_id="0002"),
        make_reading(9, vehicle_id="0002", engine_temperature=99.0),
    ]
    readings_df = make_readings_df(spark, rows).unionByName(
        readings_with_same_timestamp(spark, 20_000, 9, engine_temperature=99.0)
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with using_settings(spark, skew_join_settings):
        spikes = (
            temperature_spikes(readings_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert Counter(spike.vehicle_id for spike in spikes) == {"0001": 20_000, "0002": 1}
    assert max(Counter(spike.task for spike in spikes).values()) <= 5000


@pytest.mark.parametrize(("most", "expected"), [(2, "ab"), (1, "abc")])
def test_all_vehicles_are_treated_as_skewed_above_skewed_key_limit(
    spark, monkeypatch, most, expected
):
    monkeypatch.setattr(time_windows, "_MAX_CROWDED", most)
    a_df, b_df, c_df = (
        readings_with_same_timestamp(
            spark, TIME_BUCKET_SECONDS + extra_rows, 0, vehicle_id=vehicle_id
        )
        for vehicle_id, extra_rows in zip("abc", (1, 1, 0))
    )
    readings_df = a_df.union(b_df).union(c_df)
    skewed_vehicles_df = (
        readings_df.where(time_windows.is_skewed_vehicle(readings_df))
        .select("vehicle_id")
        .distinct()
    )
    assert collect_sorted_tuples(skewed_vehicles_df) == [
        (vehicle_id,) for vehicle_id in expected
    ]
