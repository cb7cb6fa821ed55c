"""Vehicle usage: trip sessionization, fuel economy, odometer checks, driver history and resampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.functions.geo import coordinates, great_circle_km, has_valid_position
from axlewise.functions.measures import (
    activity_counts,
    has_vehicle_and_timestamp,
    is_in_sensor_range,
    is_speeding,
)
from axlewise.functions.times import (
    MICROS,
    MINUTE,
    floor_time,
    seconds_between,
    utc_date,
)
from axlewise.operators.sequences import (
    Scan,
    Sequences,
    next_value,
    last_non_null,
    previous_non_null,
    running_sum,
    vehicle_timelines,
)
from axlewise.operators.time_windows import in_own_time_bucket, with_time_buckets

TRIP_GAP_SECONDS = 300
_RESAMPLED_COLUMNS = ("speed", "fuel_level", "engine_temperature", "battery_voltage")


def in_one_trip(
    earlier_col: str, later_col: str, gap_seconds: int = TRIP_GAP_SECONDS
) -> Column:
    """Return whether two consecutive timestamps are both non-null and at most ``gap_seconds`` apart."""
    return F.coalesce(
        seconds_between(earlier_col, later_col) <= gap_seconds, F.lit(False)
    )


def with_trip_start(
    timelines: Sequences, gap_seconds: int = TRIP_GAP_SECONDS, **scans: Scan
) -> DataFrame:
    """Add the ``scans`` columns and ``started_at``, the first timestamp of each row's trip."""
    trip_start = F.when(
        ~in_one_trip("previous_at", "timestamp", gap_seconds), F.col("timestamp")
    )
    return (
        timelines.scan(previous_at=previous_non_null("timestamp"), **scans)
        .scan(started_at=last_non_null(trip_start))
        .rows
    )


def exact_fuel_level() -> Column:
    """Cast an in-range fuel level to a decimal of scale 1 to avoid floating-point error in differences."""
    return F.col("fuel_level").try_cast("decimal(4,1)")


def trip_summaries(
    readings: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Return one summary row per trip. Distance is measured between valid positions, skipping invalid ones."""
    gps_fix = F.when(has_valid_position(), F.struct("timestamp", *coordinates()))
    timelines = vehicle_timelines(readings).with_columns(fix=gps_fix)
    in_same_trip = F.col("last_fix.timestamp") >= F.col("started_at")
    segment_km = F.when(in_same_trip, great_circle_km(F.col("last_fix"), F.col("fix")))
    return (
        with_trip_start(timelines, gap_seconds, last_fix=previous_non_null("fix"))
        .groupBy("vehicle_id", "started_at")
        .agg(
            F.max("timestamp").alias("ended_at"),
            *activity_counts(),
            F.avg("speed").alias("avg_speed"),
            F.coalesce(F.sum(segment_km), F.lit(0.0)).alias("distance_km"),
        )
    )


def speeding_episodes(
    readings: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Return one row per speeding episode. An episode ends at a non-speeding reading or at the end of the trip.

    Readings whose speeding status is unknown because of a null speed or fuel level are skipped.
    """
    continues_episode = F.col("was_speeding") & in_one_trip(
        "previous_at", "timestamp", gap_seconds
    )
    episodes = (
        vehicle_timelines(readings.where(is_speeding().isNotNull()))
        .scan(
            was_speeding=previous_non_null(is_speeding()),
            previous_at=previous_non_null("timestamp"),
        )
        .where(is_speeding())
        .scan(first_id=last_non_null(F.when(~continues_episode, F.col("id"))))
    )
    return episodes.rows.groupBy("first_id", "vehicle_id").agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count("*").alias("readings"),
        F.max("speed").alias("max_speed"),
    )


def driver_hours(readings: DataFrame) -> DataFrame:
    """Count driving minutes per license and day, and the minutes in which the license appears in multiple vehicles."""
    driver_minutes = (
        readings.where(
            has_vehicle_and_timestamp() & (F.col("driving_license_number") != "")
        )
        .groupBy(
            "driving_license_number", floor_time("timestamp", MINUTE).alias("minute")
        )
        .agg(F.count_distinct("vehicle_id").alias("vehicles"))
    )
    return driver_minutes.groupBy(
        "driving_license_number", utc_date("minute").alias("event_date")
    ).agg(
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.count("*").alias("driving_minutes"),
        F.count_if(F.col("vehicles") > 1).alias("double_minutes"),
    )


def fuel_economy(
    readings: DataFrame, min_refuel: float = 5, max_odometer_delta: int = 20
) -> DataFrame:
    """Compute each vehicle's refuels, distance and fuel use from the deltas between consecutive readings.

    A fuel increase above ``min_refuel`` is a refuel. Other intervals count as driving if the odometer advances by 0 to
    ``max_odometer_delta``; larger jumps indicate missing readings or sensor errors.
    """
    valid_readings = readings.where(
        F.col("odometer").isNotNull() & is_in_sensor_range("fuel_level")
    )
    timelines = vehicle_timelines(valid_readings).with_columns(fuel=exact_fuel_level())
    with_previous = timelines.scan(
        last_fuel=previous_non_null("fuel"), last_odometer=previous_non_null("odometer")
    ).rows
    fuel_delta = F.col("fuel") - F.col("last_fuel")
    odometer_delta = F.col("odometer").cast("long") - F.col("last_odometer")
    is_refuel = fuel_delta > min_refuel
    is_driving = ~is_refuel & odometer_delta.between(0, max_odometer_delta)

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))

    return (
        with_previous.groupBy("vehicle_id")
        .agg(
            F.count_if(is_refuel).alias("refuels"),
            sum_if(is_refuel, fuel_delta).cast("decimal(18,1)").alias("fuel_added"),
            sum_if(is_driving, odometer_delta).alias("distance"),
            sum_if(is_driving, -fuel_delta).cast("decimal(18,1)").alias("fuel_used"),
        )
        .withColumn(
            "fuel_per_100",
            F.try_divide(100 * F.col("fuel_used").cast("double"), "distance"),
        )
    )


def odometer_rollbacks(readings: DataFrame) -> DataFrame:
    """Find readings where the odometer decreased, flagged ``recovered`` if the next is at least the previous value."""
    with_adjacent = vehicle_timelines(
        readings.where(F.col("odometer").isNotNull())
    ).scan(
        previous_id=previous_non_null("id"),
        previous_odometer=previous_non_null("odometer"),
        next_odometer=next_value("odometer"),
    )
    return with_adjacent.rows.where(
        F.col("odometer") < F.col("previous_odometer")
    ).select(
        "id",
        "vehicle_id",
        "timestamp",
        "odometer",
        "previous_id",
        "previous_odometer",
        (F.col("previous_odometer").cast("long") - F.col("odometer")).alias("fall"),
        (F.col("next_odometer") >= F.col("previous_odometer")).alias("recovered"),
    )


def owner_history(readings: DataFrame) -> DataFrame:
    """Build each vehicle's SCD Type 2 driver history, with one row per contiguous period under one license number."""
    license_no = F.col("driving_license_number")
    periods = (
        vehicle_timelines(readings.where(license_no.isNotNull()))
        .scan(
            last_license=previous_non_null(license_no),
            next_license=next_value(license_no),
            next_at=next_value("timestamp"),
        )
        .scan(
            period_no=running_sum(
                (~license_no.eqNullSafe(F.col("last_license"))).cast("int")
            )
        )
    )
    name_sort_key = F.when(F.col("owner_name") != "", F.struct("timestamp", "id"))
    return periods.rows.groupBy("vehicle_id", "period_no", license_no).agg(
        F.max_by("owner_name", name_sort_key).alias("owner_name"),
        F.min("timestamp").alias("valid_from"),
        F.max(F.when(F.col("next_license") != license_no, F.col("next_at"))).alias(
            "valid_to"
        ),
        F.count("*").alias("readings"),
    )


def resample_minutes(readings: DataFrame, fill_minutes: int = 5) -> DataFrame:
    """Resample each vehicle's readings to whole minutes, forward-filling values less than ``fill_minutes`` old.

    Readings are pre-aggregated to one row per vehicle and minute, and only those rows are forward-filled.
    """

    def build_latest_value_aggs(sort_key: Column) -> list[Column]:
        values = [
            F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
            for name in _RESAMPLED_COLUMNS
        ]
        return [F.max("timestamp").alias("timestamp"), *values]

    minute_micros = MINUTE * MICROS
    epoch_micros = F.unix_micros("timestamp")
    first_minute = F.timestamp_micros(
        epoch_micros + F.pmod(-epoch_micros, F.lit(minute_micros))
    )
    per_minute = (
        readings.where(has_vehicle_and_timestamp())
        .groupBy("vehicle_id", first_minute.alias("first_minute"))
        .agg(*build_latest_value_aggs(F.struct("timestamp", "id")))
    )
    fill_timestamps = [
        F.timestamp_micros(F.unix_micros("first_minute") + step * minute_micros)
        for step in range(fill_minutes)
    ]
    resampled = (
        with_time_buckets(per_minute, "first_minute", (fill_minutes - 1) * MINUTE)
        .repartition("vehicle_id", "stretch")
        .withColumn("minute_at", F.explode(F.array(*fill_timestamps)))
        .where(in_own_time_bucket("minute_at"))
        .groupBy("vehicle_id", "stretch", "minute_at")
        .agg(*build_latest_value_aggs(F.col("first_minute")))
    )
    age = F.floor(seconds_between("timestamp", "minute_at")).cast("int")
    return resampled.select(
        "vehicle_id", "minute_at", age.alias("age_seconds"), *_RESAMPLED_COLUMNS
    )
