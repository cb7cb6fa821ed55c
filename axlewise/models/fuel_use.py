"""Model fuel consumption by speed, with a linear term for rolling resistance and a cubic term for air drag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewise.functions.measures import is_in_sensor_range
from axlewise.functions.times import HOUR, seconds_between
from axlewise.operators.sequences import previous_non_null, vehicle_timelines
from axlewise.operators.trips import exact_fuel_level

# Relative tolerance for rounding error in the determinant. The terms are collinear if all intervals have one speed.
_EPSILON = 1e-12


def fuel_intervals(
    readings: DataFrame, max_gap_seconds: int = 60, max_fuel_change: float = 1
) -> DataFrame:
    """Return ``hours``, ``speed`` and fuel used (``fall``) between consecutive readings, excluding gaps and refuels."""
    timelines = vehicle_timelines(
        readings.where(is_in_sensor_range("speed") & is_in_sensor_range("fuel_level"))
    )
    intervals = (
        timelines.with_columns(fuel=exact_fuel_level())
        .scan(
            last_at=previous_non_null("timestamp"), last_fuel=previous_non_null("fuel")
        )
        .rows
    )
    seconds = seconds_between("last_at", "timestamp")
    fuel_used = F.col("last_fuel") - F.col("fuel")
    return intervals.where(
        (seconds <= max_gap_seconds) & (F.abs(fuel_used) <= max_fuel_change)
    ).select(
        (seconds / HOUR).alias("hours"),
        F.col("speed").cast("double"),
        fuel_used.cast("double").alias("fall"),
    )


def fuel_use_model(
    readings: DataFrame, speeds: Sequence[int] = range(10, 141, 10)
) -> DataFrame:
    """Estimate fuel use per 100 distance units at each of ``speeds``, or null if the fit is underdetermined.

    Fits ``fall = hours * (a * speed + b * speed**3)`` by least squares. The normal equations need only five
    sums, so the fit takes a single aggregation.
    """
    rolling = F.col("hours") * F.col("speed")
    drag = F.col("hours") * F.col("speed") ** 3
    fuel_used = F.col("fall")
    rolling_sum_sq = F.sum(rolling * rolling)
    drag_sum_sq = F.sum(drag * drag)
    cross_sum = F.sum(rolling * drag)
    determinant = rolling_sum_sq * drag_sum_sq - cross_sum * cross_sum
    determinant = F.when(
        determinant > _EPSILON * rolling_sum_sq * drag_sum_sq, determinant
    )
    coefficients = fuel_intervals(readings).agg(
        (
            (
                F.sum(rolling * fuel_used) * drag_sum_sq
                - F.sum(drag * fuel_used) * cross_sum
            )
            / determinant
        ).alias("a"),
        (
            (
                F.sum(drag * fuel_used) * rolling_sum_sq
                - F.sum(rolling * fuel_used) * cross_sum
            )
            / determinant
        ).alias("b"),
        F.count("*").alias("steps_used"),
    )
    fuel_per_100 = 100 * (F.col("a") + F.col("b") * F.col("speed") ** 2)
    curve = coefficients.withColumn("speed", F.explode(F.lit(list(speeds))))
    return curve.select("speed", fuel_per_100.alias("fuel_per_100"), "steps_used")
