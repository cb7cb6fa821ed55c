"""Hourly fleet utilization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axlewise.functions.measures import has_vehicle_and_timestamp
from axlewise.functions.numbers import floor_div
from axlewise.functions.times import HOUR, floor_time
from axlewise.operators.trips import TRIP_GAP_SECONDS


def fleet_utilization(
    readings: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Compute ``vehicle_seconds``, peak concurrent vehicles and the time of the peak for each UTC hour with activity.

    A vehicle is active for every second from a trip's first reading to its last. A sweep line runs over each hour
    independently, with at most one delta per second, so group sizes stay bounded even for skewed vehicles or hours.
    """
    trips = _split_trips_by_hour(readings, gap_seconds)
    events = [
        F.struct(F.col(bound).alias("second"), F.lit(delta).alias("by"))
        for bound, delta in (("start", 1), ("stop", -1))
    ]
    deltas = (
        trips.select("hour", F.inline(F.array(*events)))
        .groupBy("hour", "second")
        .agg(F.sum("by").alias("by"))
    )
    active_vehicles = F.sum("by").over(Window.partitionBy("hour").orderBy("second"))
    return (
        deltas.withColumn("vehicles", active_vehicles)
        .groupBy("hour")
        .agg(
            F.sum(F.col("by") * (F.col("hour") * HOUR - F.col("second"))).alias(
                "vehicle_seconds"
            ),
            F.max("vehicles").alias("peak_vehicles"),
            F.timestamp_seconds(
                F.max_by("second", F.struct("vehicles", -F.col("second")))
            ).alias("peak_at"),
        )
        .withColumn("hour", F.timestamp_seconds(F.col("hour") * HOUR))
        .withColumnRenamed("hour", "hour_start")
    )


def _split_trips_by_hour(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Split each trip into one half-open range of epoch seconds, ``start`` to ``stop``, per ``hour``."""
    second = F.col("second")
    sorted_seconds = F.col("seconds")
    hours_within_gap = F.sequence(
        floor_div(second - gap_seconds, HOUR), floor_div(second + gap_seconds, HOUR)
    )

    def find_trip_boundaries(offset: int) -> Column:
        def is_boundary(current: Column, index: Column) -> Column:
            return F.coalesce(
                F.abs(F.get(sorted_seconds, index + offset) - current) > gap_seconds,
                F.lit(True),
            )

        return F.filter(sorted_seconds, is_boundary)

    return (
        readings.where(has_vehicle_and_timestamp())
        .select(
            "vehicle_id", F.unix_seconds(floor_time("timestamp", 1)).alias("second")
        )
        .withColumn("hour", F.explode(hours_within_gap))
        .groupBy("vehicle_id", "hour")
        .agg(F.sort_array(F.collect_set(second)).alias("seconds"))
        .select(
            "hour",
            F.inline(
                F.arrays_zip(find_trip_boundaries(-1), find_trip_boundaries(1))
            ).alias("first", "last"),
        )
        .select(
            "hour",
            F.greatest("first", F.col("hour") * HOUR).alias("start"),
            F.least(F.col("last") + 1, (F.col("hour") + 1) * HOUR).alias("stop"),
        )
        .where(F.col("start") < F.col("stop"))
    )
