"""Table maintenance: validation, deduplication of replayed rows and backfilling from a topic."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.functions.geo import has_valid_latitude, has_valid_longitude
from axlewise.functions.measures import has_known_status, is_in_sensor_range
from axlewise.operators.time_windows import is_within, time_ranges
from axlewise.schemas import MESSAGE_KEY, PLAUSIBLE_RANGES, READING_FIELDS


def field_checks() -> dict[str, Column]:
    """Return the validation predicate for each reading field."""
    return {
        "vehicle_id": F.col("vehicle_id").rlike(r"\A[0-9]{4,}\z"),
        "timestamp": F.col("timestamp").isNotNull(),
        "latitude": has_valid_latitude(),
        "longitude": has_valid_longitude(),
        "engine_status": has_known_status(),
        "owner_name": F.col("owner_name") != "",
        "driving_license_number": F.col("driving_license_number").rlike(
            r"\A[0-9]{8}\z"
        ),
        **{sensor: is_in_sensor_range(sensor) for sensor in PLAUSIBLE_RANGES},
    }


def is_valid_reading() -> Column:
    """Return a predicate that is true when every field passes validation."""
    return F.coalesce(reduce(and_, field_checks().values()), F.lit(False))


def validate_readings(readings: DataFrame) -> DataFrame:
    """Add ``failed_fields`` (the sorted names of invalid or null fields) and ``failures`` (their count)."""
    checks = field_checks()
    failure_conditions = {
        name: ~F.coalesce(checks[name], F.lit(False)) for name in sorted(checks)
    }
    failed_fields = F.concat_ws(
        ",",
        *[F.when(condition, name) for name, condition in failure_conditions.items()]
    )
    failure_count = F.when(F.col("failed_fields") == "", 0).otherwise(
        F.size(F.split("failed_fields", ","))
    )
    return readings.withColumn("failed_fields", failed_fields).withColumn(
        "failures", failure_count
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the lowest id and recording the number of occurrences in ``copies``."""
    deduplicated = readings.groupBy(*READING_FIELDS).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return deduplicated.select("id", *READING_FIELDS, "copies")


def find_missing_readings(stored: DataFrame, received: DataFrame) -> DataFrame:
    """Return the distinct ``received`` readings missing from ``stored``, each with its earliest ``MESSAGE_KEY``.

    Only stored rows in the time ranges covered by ``received`` are read, and duplicates on both sides are partially
    aggregated before the shuffle. ``received`` is read twice, so it should be materialized.
    """
    existing = stored.where(is_within(time_ranges(received))).select(
        *READING_FIELDS, F.lit(True).alias("is_stored")
    )
    incoming = received.select(*READING_FIELDS, F.struct(*MESSAGE_KEY).alias("message"))
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(*READING_FIELDS)
        .agg(
            F.min("message").alias("message"),
            F.count("is_stored").alias("stored_copies"),
        )
        .where(F.col("stored_copies") == 0)
        .select("message.*", *READING_FIELDS)
    )


def daily_archive_summary(archived: DataFrame) -> DataFrame:
    """Return the reading count, distinct vehicle count and id range for each archived ``event_date``."""
    return archived.groupBy("event_date").agg(
        F.count("*").alias("readings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
