"""Detect faults in a telemetry unit's sensors, GPS receiver or clock, as opposed to faults in the vehicle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axlewise.functions.geo import coordinates, great_circle_km, has_valid_position
from axlewise.functions.numbers import floor_div
from axlewise.functions.times import DAY, HOUR, seconds_between
from axlewise.operators.sequences import previous_non_null, vehicle_timelines
from axlewise.operators.trips import with_trip_start
from axlewise.schemas import SENSORS


def find_sensor_outages(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find sensors that were null for an entire trip of at least ``min_readings`` readings."""
    null_sensors = F.array_compact(
        F.array(*[F.when(F.count(sensor) == 0, sensor) for sensor in SENSORS])
    )
    return (
        with_trip_start(vehicle_timelines(readings))
        .groupBy("vehicle_id", "started_at")
        .agg(
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("readings"),
            null_sensors.alias("sensor"),
        )
        .where(F.col("readings") >= min_readings)
        .withColumn("sensor", F.explode("sensor"))
    )


def find_position_jumps(
    readings: DataFrame, max_speed_kmh: float = 300, tolerance_km: float = 1
) -> DataFrame:
    """Find readings farther from the vehicle's previous valid position than it could have driven."""
    timelines = vehicle_timelines(readings.where(has_valid_position()))
    segments = (
        timelines.with_columns(fix=F.struct("id", "timestamp", *coordinates()))
        .scan(last=previous_non_null("fix"))
        .rows
    )
    return segments.select(
        "id",
        "vehicle_id",
        "timestamp",
        F.col("last.id").alias("previous_id"),
        seconds_between("last.timestamp", "timestamp").alias("seconds"),
        great_circle_km(F.col("last"), F.col("fix")).alias("distance_km"),
    ).where(
        F.col("distance_km") > tolerance_km + max_speed_kmh * F.col("seconds") / HOUR
    )


def find_clock_errors(
    readings: DataFrame, bucket_size: int = 1000, tolerance_days: float = 30
) -> DataFrame:
    """Return readings more than ``tolerance_days`` from their id bucket's median timestamp, along with that median.

    Ids are assigned on insert, so a range of ``bucket_size`` ids is a rough but independent time reference. Because
    ids are unique, ``bucket_size`` also bounds the size of each window partition.
    """
    bucket_window = Window.partitionBy(floor_div(F.col("id"), bucket_size))
    median = F.floor(F.median(F.unix_seconds("timestamp")).over(bucket_window))
    return (
        readings.where(F.col("timestamp").isNotNull())
        .select(
            "id",
            "vehicle_id",
            "timestamp",
            F.timestamp_seconds(median).alias("stored_around"),
        )
        .withColumn("days_off", seconds_between("stored_around", "timestamp") / DAY)
        .where(F.abs("days_off") > tolerance_days)
    )
