"""Tests that trailing-window operators scale their task count with input size without changing results."""

import uuid

import pytest
from pyspark.sql import functions as F

from axlewise.operators import faults, sensors
from axlewise.operators.time_windows import with_trailing_aggregates
from axlewise.session import shuffle_partitions, using_settings
from tests.helpers import assert_same_rows, collect_sorted_tuples

SMALL_TASK_SETTINGS = {
    "spark.axlewise.taskRows": 500,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_fleet_readings(spark, num_rows):
    """Create readings in a single partition, 40 per vehicle. Every 20th is a fault with a high engine temperature."""
    reading_id = F.col("id")
    is_fault = reading_id % 20 == 19
    return spark.range(num_rows, numPartitions=1).withColumns(
        {
            "vehicle_id": F.floor(reading_id / 40).cast("string"),
            "timestamp": F.timestamp_seconds(reading_id % 40 * 30),
            "engine_status": F.when(is_fault, "NOT OK").otherwise("OK"),
            "engine_temperature": F.when(is_fault, 120)
            .otherwise(80 + reading_id % 3)
            .cast("float"),
            "speed": (reading_id % 130).cast("float"),
            "fuel_level": F.lit(30.0),
            "battery_voltage": F.lit(13.0),
        }
    )


def assert_tasks_scale_with_input(spark, operator, num_rows):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    readings = create_fleet_readings(spark, num_rows)
    expected = collect_sorted_tuples(operator(readings))
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with using_settings(spark, SMALL_TASK_SETTINGS):
            actual = collect_sorted_tuples(operator(readings))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= num_rows // 500
    )
    assert len(actual) == num_rows // 20
    assert_same_rows(actual, expected)
    assert shuffle_partitions(spark) == 8


@pytest.mark.parametrize("rows", [10_000, 40_000])
def test_trailing_aggregates_keep_rows_per_task_bounded_as_input_grows(spark, rows):
    with using_settings(spark, SMALL_TASK_SETTINGS):
        aggregated = with_trailing_aggregates(
            create_fleet_readings(spark, rows), 300, {"sum": F.col("speed")}
        )
        task_stats = (
            aggregated.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("sum"))
            .collect()
        )
    assert sum(task.rows for task in task_stats) == rows
    assert max(task.rows for task in task_stats) <= 1200


@pytest.mark.parametrize("rows", [12_000, 24_000])
def test_pre_fault_conditions_task_count_scales_with_input(spark, rows):
    assert_tasks_scale_with_input(spark, faults.pre_fault_conditions, rows)


@pytest.mark.parametrize("rows", [12_000, 24_000])
def test_temperature_spikes_task_count_scales_with_input(spark, rows):
    assert_tasks_scale_with_input(spark, sensors.temperature_spikes, rows)
