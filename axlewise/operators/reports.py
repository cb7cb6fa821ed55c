"""Fleet statistics at each grain: whole table, id chunk, vehicle, time window and calendar period.

Each report is a single scan and aggregation. Rows are partially aggregated before the shuffle, so a skewed
vehicle or window costs no more than any other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axlewise.functions.measures import (
    DEFAULT_THRESHOLDS,
    ENGINE_SENSORS,
    FAULT_SENSORS,
    Thresholds,
    averages,
    fleet_measures,
    fleet_totals,
    is_fault,
    measures_from_totals,
    speeding_total,
)
from axlewise.functions.numbers import floor_div
from axlewise.functions.times import DAY, HOUR, floor_time, utc_date
from axlewise.operators.filters import filter_engine_fault, filter_speeding
from axlewise.operators.time_windows import tumbling_window
from axlewise.schemas import TIRES

CHUNK_SIZE = 300


def speeding_count(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row with the number of speeding readings."""
    return filter_speeding(readings, thresholds).agg(speeding_total(thresholds))


def fault_averages(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row with the mean speed, fuel level and tire pressures during engine faults."""
    return filter_engine_fault(readings, thresholds).agg(*averages(FAULT_SENSORS))


def tire_averages(readings: DataFrame) -> DataFrame:
    """Return one row with the mean pressure of each tire."""
    return readings.agg(*averages(TIRES, suffix="_all"))


def engine_averages(readings: DataFrame) -> DataFrame:
    """Return one row with the mean engine temperature and battery voltage."""
    return readings.agg(*averages(ENGINE_SENSORS))


def fleet_report(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row with all fleet statistics: the speeding count and the fault, tire and engine averages."""
    return readings.agg(*fleet_measures(thresholds))


def chunk_count(readings: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Return one row with the number of readings and the number of chunks needed to hold them."""
    row_count = F.count("*")
    return readings.agg(
        row_count.alias("row_count"),
        _chunk_index(row_count + size - 1, size).alias("total_batches"),
    )


def chunked_report(
    readings: DataFrame,
    size: int = CHUNK_SIZE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute fleet statistics for each non-empty range of ``size`` ids."""
    chunk_index = _chunk_index(F.col("id"), size).alias("batch_index")
    return readings.groupBy(chunk_index).agg(*fleet_measures(thresholds))


def windowed_report(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Compute fleet statistics for each non-empty tumbling window."""
    return tumbling_window(
        readings, size, [F.count("*").alias("readings"), *fleet_measures()]
    )


def vehicle_report(readings: DataFrame) -> DataFrame:
    """Compute fleet statistics per vehicle, with reading counts and first and last seen timestamps."""
    return readings.groupBy("vehicle_id").agg(
        F.count("*").alias("readings"),
        F.count_if(is_fault()).alias("fault_readings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        *fleet_measures(),
    )


def with_rollup_periods(hourly: DataFrame) -> DataFrame:
    """Explode each row into hour, day and total grains, replacing ``hour`` with ``grain`` and ``period_start``.

    Rows with a null ``hour`` contribute only to the total.
    """
    period_starts = {
        "hour": F.col("hour"),
        "day": floor_time("hour", DAY),
        "total": F.lit(None),
    }
    periods = F.create_map(
        *[
            expr
            for grain, start in period_starts.items()
            for expr in (F.lit(grain), start)
        ]
    )
    exploded = hourly.select("*", F.explode(periods).alias("grain", "period_start"))
    return exploded.where(
        F.col("period_start").isNotNull() | (F.col("grain") == "total")
    ).drop("hour")


def report_rollup(readings: DataFrame) -> DataFrame:
    """Compute fleet statistics and exact vehicle counts by hour, by day and overall.

    Readings are pre-aggregated by vehicle and hour before being exploded into the three grains.
    """
    hourly = readings.groupBy(
        floor_time("timestamp", HOUR).alias("hour"), "vehicle_id"
    ).agg(*fleet_totals())
    # Add a row of zeros so that empty input still produces a total row.
    zero_totals = readings.limit(0).agg(*fleet_totals())
    per_vehicle = (
        with_rollup_periods(hourly.unionByName(zero_totals, allowMissingColumns=True))
        .groupBy("grain", "period_start", "vehicle_id")
        .agg(*[F.sum(name).alias(name) for name in zero_totals.columns])
    )
    return per_vehicle.groupBy("grain", "period_start").agg(
        F.sum("readings").alias("readings"),
        F.count("vehicle_id").alias("vehicles"),
        F.count(F.when(F.col("speed_fuel_count") > 0, F.col("vehicle_id"))).alias(
            "speeding_vehicles"
        ),
        *measures_from_totals(),
    )


def top_speeding_drivers(readings: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` licenses by speeding readings for each day. Ties go to the lower license number.

    Spark keeps only each task's ``top_k`` rows per day before shuffling by day.
    """
    per_license = (
        filter_speeding(readings)
        .where(
            F.col("timestamp").isNotNull() & F.col("driving_license_number").isNotNull()
        )
        .groupBy(utc_date("timestamp").alias("event_date"), "driving_license_number")
        .agg(
            F.count("*").alias("speeding_readings"),
            F.max("speed").alias("max_speed"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
    )
    window = Window.partitionBy("event_date").orderBy(
        F.desc("speeding_readings"), "driving_license_number"
    )
    rank = F.row_number().over(window).alias("place")
    return per_license.select("event_date", rank, *per_license.columns[1:]).where(
        F.col("place") <= top_k
    )


def _chunk_index(value: Column, size: int) -> Column:
    if size < 1:
        raise ValueError(f"The chunk size must be positive, not {size}.")
    return floor_div(value, size)
