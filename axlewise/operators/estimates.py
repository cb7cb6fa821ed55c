"""Approximate aggregations based on sketches and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.functions.measures import (
    fleet_average_inputs,
    has_known_status,
    has_vehicle_and_timestamp,
    is_speeding,
)
from axlewise.functions.numbers import hash_bucket
from axlewise.functions.times import HOUR, floor_time
from axlewise.operators.reports import with_rollup_periods
from axlewise.schemas import SENSORS

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14
_SAMPLING_BUCKETS = 2**40


def hourly_vehicle_sketches(readings: DataFrame) -> DataFrame:
    """Return hourly reading counts and HyperLogLog sketches of active and speeding vehicles."""
    # Hash the id first: sketches ignore empty strings, which count as vehicle ids here.
    vehicle_hash = F.xxhash64("vehicle_id")
    return (
        readings.where(has_vehicle_and_timestamp())
        .groupBy(floor_time("timestamp", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(vehicle_hash, _SKETCH_PRECISION).alias("vehicles"),
            F.hll_sketch_agg(
                F.when(is_speeding(), vehicle_hash), _SKETCH_PRECISION
            ).alias("speeding_vehicles"),
        )
    )


def active_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles by hour, by day and overall by merging the output of `hourly_vehicle_sketches`."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("vehicles", "speeding_vehicles")
    ]
    by_period = with_rollup_periods(sketches).groupBy("grain", "period_start")
    return by_period.agg(F.sum("readings").alias("readings"), *estimates)


def sensor_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate percentiles per sensor and engine status, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]

    def summarize_sensor(sensor: str) -> Column:
        estimates = F.percentile_approx(
            F.col(sensor).cast("double"), quantiles, accuracy
        )
        return F.struct(
            F.count(sensor).alias("readings"), estimates.alias("estimates")
        ).alias(sensor)

    estimates_by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)), "summary.estimates"
    )
    return (
        readings.where(has_known_status())
        .groupBy("engine_status")
        .agg(*map(summarize_sensor, SENSORS))
        .unpivot("engine_status", list(SENSORS), "sensor", "summary")
        .select("*", F.explode(estimates_by_percentile).alias("pct", "estimate"))
        .select("sensor", "engine_status", "pct", "summary.readings", "estimate")
    )


def sampled_fleet_report(
    readings: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each fleet report measure from a random ``fraction`` of the readings.

    Sampling uses a hash of the reading id, so the same seed selects the same rows regardless of partitioning.
    """

    def build_measure(name: str, estimate: Column, sample_size: Column) -> Column:
        return F.struct(
            F.lit(name).alias("measure"),
            estimate.alias("estimate"),
            sample_size.alias("sampled"),
        )

    speeding_count = F.count_if(is_speeding())
    measures = [
        build_measure("speed_fuel_count", speeding_count / fraction, speeding_count)
    ]
    measures += [
        build_measure(name, F.avg(value), F.count(value))
        for name, value in fleet_average_inputs().items()
    ]
    sample = readings.where(
        hash_bucket(_SAMPLING_BUCKETS, F.lit(seed), "id") < fraction * _SAMPLING_BUCKETS
    )
    return sample.agg(F.array(*measures).alias("measures")).select(F.inline("measures"))
