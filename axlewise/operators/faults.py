"""Engine fault analysis: onsets, episodes, time to fault and pre-fault conditions."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.functions.measures import (
    has_known_status,
    has_vehicle_and_timestamp,
    is_fault,
    is_speeding,
)
from axlewise.functions.times import MINUTE, seconds_between
from axlewise.operators.keyed import lookup_join
from axlewise.operators.numbering import add_running_total
from axlewise.operators.sequences import (
    next_value,
    last_non_null,
    previous_non_null,
    vehicle_timelines,
)
from axlewise.operators.sizing import build_with_sized_shuffles
from axlewise.operators.time_windows import with_trailing_aggregates
from axlewise.schemas import FAULTY, HEALTHY
from axlewise.sources.files import materialize

_LEAD_UP_SENSORS = ("speed", "engine_temperature", "battery_voltage")


def fault_onsets(readings: DataFrame) -> DataFrame:
    """Return the readings where a vehicle transitions from healthy to faulty, ignoring unknown statuses."""
    timelines = vehicle_timelines(readings.where(has_known_status()))
    with_last_status = timelines.scan(
        last_status=previous_non_null("engine_status")
    ).rows
    return with_last_status.where(is_fault() & (F.col("last_status") == HEALTHY)).drop(
        "last_status"
    )


def status_runs(readings: DataFrame, status: str, *measures: Column) -> DataFrame:
    """Return one row per consecutive run of ``status`` for each vehicle, ignoring unknown statuses and time gaps.

    Each row has ``measures``, ``first_id``, ``started_at``, ``last_at`` and ``ended_at``. ``ended_at`` is the
    timestamp of the next status change, or null if the run is still open.
    """
    current = F.col("engine_status")
    runs = (
        vehicle_timelines(readings.where(has_known_status()))
        .scan(
            last_status=previous_non_null(current),
            next_status=next_value(current),
            next_at=next_value("timestamp"),
        )
        .where(current == status)
        .scan(
            first_id=last_non_null(
                F.when(~current.eqNullSafe(F.col("last_status")), F.col("id"))
            )
        )
    )
    return runs.rows.groupBy("first_id", "vehicle_id").agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("last_at"),
        F.max(F.when(F.col("next_status") != status, F.col("next_at"))).alias(
            "ended_at"
        ),
        *measures,
    )


def fault_episodes(readings: DataFrame) -> DataFrame:
    """Return one row per run of faulty readings, with its recovery time, peak temperature and minimum voltage."""
    episodes = status_runs(
        readings,
        FAULTY,
        F.count("*").alias("readings"),
        F.max("engine_temperature").alias("max_engine_temperature"),
        F.min("battery_voltage").alias("min_battery_voltage"),
    )
    return episodes.withColumnsRenamed(
        {"last_at": "last_fault_at", "ended_at": "cleared_at"}
    )


def time_to_fault(readings: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for time to fault, in whole minutes.

    A healthy run that has not ended in a fault is right-censored: it stays at risk until its last observation.
    """
    minutes = F.floor(
        seconds_between("started_at", F.coalesce("ended_at", "last_at")) / MINUTE
    )
    duration_counts = materialize(
        status_runs(readings, HEALTHY)
        .groupBy(minutes.alias("spell_minutes"))
        .agg(F.count("*").alias("spells"), F.count("ended_at").alias("faults"))
    )
    cumulative, total_spells = add_running_total(
        duration_counts, ["spell_minutes"], F.col("spells"), "spells_so_far"
    )
    at_risk = cumulative.withColumn(
        "at_risk", total_spells - F.col("spells_so_far") + F.col("spells")
    )
    # Compute the cumulative product as a sum of logs. Only the longest duration can have a zero factor.
    survival_factor = 1 - F.col("faults") / F.col("at_risk")
    log_factor = F.when(survival_factor > 0, F.log(survival_factor)).otherwise(0.0)
    return add_running_total(
        materialize(at_risk), ["spell_minutes"], log_factor, "log_survival"
    ).rows.select(
        "spell_minutes",
        "at_risk",
        "faults",
        (F.col("spells") - F.col("faults")).alias("censored"),
        F.when(survival_factor > 0, F.exp("log_survival"))
        .otherwise(0.0)
        .alias("survival"),
    )


def pre_fault_conditions(readings: DataFrame, lead_up_seconds: int = 300) -> DataFrame:
    """Aggregate each vehicle's readings over the ``lead_up_seconds`` before each of its fault onsets."""
    return build_with_sized_shuffles(
        readings, partial(_pre_fault_conditions, readings, lead_up_seconds)
    )


def _pre_fault_conditions(
    readings: DataFrame, lead_up_seconds: int, partitions: int
) -> DataFrame:
    aggregates = {
        "readings": F.count("*"),
        "speeding_readings": F.count_if(is_speeding()),
    }
    for sensor in _LEAD_UP_SENSORS:
        aggregates |= {
            f"{sensor}_sum": F.sum(sensor),
            f"{sensor}_count": F.count(sensor),
        }
    per_timestamp = (
        readings.where(has_vehicle_and_timestamp())
        .groupBy("vehicle_id", "timestamp")
        .agg(
            F.bool_or(is_fault()).alias("has_fault"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
    )
    sums = {name: F.col(name) for name in aggregates}
    trailing = with_trailing_aggregates(
        per_timestamp, lead_up_seconds, sums, partitions=partitions
    ).where("has_fault")
    onsets = fault_onsets(readings).select("id", "vehicle_id", "timestamp")
    return lookup_join(onsets, trailing, ["vehicle_id", "timestamp"]).select(
        *onsets.columns,
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("readings", "speeding_readings")
        ],
        *[
            F.try_divide(f"{name}_sum", f"{name}_count").alias(f"avg_{name}")
            for name in _LEAD_UP_SENSORS
        ],
    )
