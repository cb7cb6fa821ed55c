"""Shared definitions of the four fleet statistics for table, chunk, vehicle and streaming window aggregations."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from axlewise.schemas import FAULTY, HEALTHY, PLAUSIBLE_RANGES, TIRES

FAULT_SENSORS = ("speed", "fuel_level", *TIRES)
ENGINE_SENSORS = ("engine_temperature", "battery_voltage")


@dataclass(frozen=True)
class Thresholds:
    """Criteria for detecting speeding and engine faults."""

    speed: float = 100
    fuel: float = 15
    fault_status: str = FAULTY


DEFAULT_THRESHOLDS = Thresholds()


def is_speeding(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Check that speed and fuel level are both strictly above their thresholds."""
    return (F.col("speed") > F.lit(thresholds.speed).cast("float")) & (
        F.col("fuel_level") > F.lit(thresholds.fuel).cast("float")
    )


def is_fault(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Check that the engine status equals the fault status. Other non-healthy statuses don't match."""
    return F.col("engine_status") == thresholds.fault_status


def has_known_status() -> Column:
    """Check that the engine status is either healthy or faulty."""
    return F.col("engine_status").isin(HEALTHY, FAULTY)


def has_vehicle_and_timestamp() -> Column:
    """Check that ``vehicle_id`` and ``timestamp`` are both non-null."""
    return F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()


def is_in_sensor_range(sensor: str) -> Column:
    """Check that the value is within the sensor's plausible range."""
    return F.col(sensor).between(*PLAUSIBLE_RANGES[sensor])


def place_in_range(sensor: str) -> Column:
    """Min-max scale the value to [0, 1] over the sensor's plausible range. Out-of-range values become null."""
    low, high = PLAUSIBLE_RANGES[sensor]
    return F.when(is_in_sensor_range(sensor), (F.col(sensor) - low) / (high - low))


def averages(sensors: Iterable[str], suffix: str = "") -> list[Column]:
    """Return one ``avg_<sensor><suffix>`` aggregate per sensor."""
    return [F.avg(sensor).alias(f"avg_{sensor}{suffix}") for sensor in sensors]


def speeding_total(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Count speeding readings (not vehicles)."""
    return F.count_if(is_speeding(thresholds)).alias("speed_fuel_count")


def activity_counts() -> list[Column]:
    """Count the total, speeding and fault readings in a group."""
    return [
        F.count("*").alias("readings"),
        F.count_if(is_speeding()).alias("speeding_readings"),
        F.count_if(is_fault()).alias("fault_readings"),
    ]


def fleet_average_inputs(
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, Column]:
    """Map each fleet report average to its input expression, which is null for excluded readings."""
    fault_condition = is_fault(thresholds)
    return {
        **{
            f"avg_{sensor}": F.when(fault_condition, F.col(sensor))
            for sensor in FAULT_SENSORS
        },
        **{f"avg_{tire}_all": F.col(tire) for tire in TIRES},
        **{f"avg_{sensor}": F.col(sensor) for sensor in ENGINE_SENSORS},
    }


def fleet_measures(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    """Return the 13 fleet report aggregates. Conditional aggregation computes them all in a single scan."""
    means = [
        F.avg(value).alias(name)
        for name, value in fleet_average_inputs(thresholds).items()
    ]
    return [speeding_total(thresholds), *means]


def fleet_totals(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    """Return the fleet report's sums and counts. Unlike means, these are additive across groups and loads."""
    totals = [F.count("*").alias("readings"), speeding_total(thresholds)]
    for name, value in fleet_average_inputs(thresholds).items():
        totals += [
            F.sum(value.cast("double")).alias(f"{name}_sum"),
            F.count(value).alias(f"{name}_count"),
        ]
    return totals


def measures_from_totals() -> list[Column]:
    """Return the 13 fleet report aggregates, computed from rows of `fleet_totals`."""
    means = [
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
        for name in fleet_average_inputs()
    ]
    return [F.sum("speed_fuel_count").alias("speed_fuel_count"), *means]
