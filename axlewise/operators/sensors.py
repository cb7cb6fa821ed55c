"""Sensor statistics: correlations, drift, tire pressure trends and temperature spikes."""

from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.functions.measures import (
    has_known_status,
    has_vehicle_and_timestamp,
    is_fault,
    is_in_sensor_range,
)
from axlewise.functions.times import DAY, MICROS, utc_date, week_start
from axlewise.operators.keyed import lookup_join
from axlewise.operators.quantiles import cumulative_counts
from axlewise.operators.sizing import build_with_sized_shuffles
from axlewise.operators.time_windows import is_skewed_vehicle, with_trailing_aggregates
from axlewise.schemas import SENSORS, TIRES
from axlewise.sources.files import materialize


def sensor_values(readings: DataFrame, *id_columns: Column | str) -> DataFrame:
    """Unpivot to one row of ``id_columns``, ``sensor`` and ``value`` per non-null sensor value."""
    values = [F.col(sensor).cast("double").alias(sensor) for sensor in SENSORS]
    return readings.unpivot(list(id_columns), values, "sensor", "value").where(
        F.col("value").isNotNull()
    )


def sensor_correlations(readings: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the sensors and ``fault``, over rows where both values are non-null."""
    variables = {sensor: F.col(sensor) for sensor in SENSORS} | {
        "fault": F.when(has_known_status(), is_fault())
    }
    names = sorted(variables)
    pairs = F.lit([list(pair) for pair in combinations(range(len(names)), 2)])
    index_a, index_b = (F.get(F.get(pairs, "pair"), side) for side in (0, 1))
    values = F.array(*[variables[name].cast("double") for name in names])

    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    pair_indices = F.sequence(F.lit(0), F.size(pairs) - 1)
    pair_stats = (
        readings.select(values.alias("values"))
        .select("values", F.explode(pair_indices).alias("pair"))
        .select(
            "pair",
            F.get("values", index_a).alias("a"),
            F.get("values", index_b).alias("b"),
        )
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("readings"),
            F.when(has_variance, correlation).alias("correlation"),
        )
    )
    all_pairs = readings.sparkSession.tvf.explode(pair_indices).toDF("pair")
    return all_pairs.join(pair_stats, "pair", "left").select(
        F.get(F.lit(names), index_a).alias("variable_a"),
        F.get(F.lit(names), index_b).alias("variable_b"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "correlation",
    )


def sensor_drift(readings: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each day's values and all other days', per sensor.

    Between a day's consecutive values only the other days' empirical CDF changes, so the distance peaks at or just
    below one of the day's own values. Only those points need to be compared.
    """
    dated = readings.where(F.col("timestamp").isNotNull()).withColumn(
        "event_date", utc_date("timestamp")
    )
    daily_counts = materialize(
        sensor_values(dated, "event_date")
        .groupBy("sensor", "event_date", "value")
        .count()
    )
    overall_counts = daily_counts.groupBy("sensor", "value").agg(
        F.sum("count").alias("count")
    )

    def build_distribution(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
        cumulative = F.struct("below", "upto", "total").alias(name)
        return cumulative_counts(counts, keys, "value").select(
            *keys, "value", cumulative
        )

    daily, overall = F.col("day"), F.col("whole")
    other_count = overall.total - daily.total
    cdf_diffs = [
        F.abs(
            daily[bound] / daily.total
            - F.try_divide(overall[bound] - daily[bound], other_count)
        )
        for bound in ("below", "upto")
    ]
    joined = lookup_join(
        build_distribution(daily_counts, ["sensor", "event_date"], "day"),
        build_distribution(overall_counts, ["sensor"], "whole"),
        ["sensor", "value"],
    )
    return joined.groupBy("sensor", "event_date").agg(
        F.max(daily.total).alias("readings"),
        F.max(other_count).alias("other_readings"),
        F.max(F.greatest(*cdf_diffs)).alias("distance"),
    )


def tire_pressure_trends(readings: DataFrame) -> DataFrame:
    """Fit a least-squares slope per day to in-range pressures, by vehicle, week and tire. Leaks slope downward."""

    def aggregate_trend(tire: str) -> Column:
        pressure, day = (
            F.when(is_in_sensor_range(tire), F.col(name))
            for name in (tire, "day_in_week")
        )
        return F.struct(
            F.count(pressure).alias("readings"),
            F.avg(pressure).alias("avg_pressure"),
            F.when(F.min(day) < F.max(day), F.regr_slope(pressure, day)).alias(
                "slope_per_day"
            ),
        ).alias(tire)

    week_offset_micros = F.unix_micros("timestamp") - F.unix_date("week_start").cast(
        "long"
    ) * (DAY * MICROS)
    return (
        readings.where(has_vehicle_and_timestamp())
        .withColumn("week_start", week_start("timestamp"))
        .withColumn("day_in_week", week_offset_micros / (DAY * MICROS))
        .groupBy("vehicle_id", "week_start")
        .agg(*map(aggregate_trend, TIRES))
        .unpivot(["vehicle_id", "week_start"], list(TIRES), "tire", "trend")
        .select("vehicle_id", "week_start", "tire", "trend.*")
        .where(F.col("readings") > 0)
    )


def temperature_spikes(
    readings: DataFrame,
    baseline_seconds: int = 600,
    min_readings: int = 10,
    deviations: float = 3,
) -> DataFrame:
    """Find engine temperatures more than ``deviations`` standard deviations above the vehicle's trailing mean.

    Readings are shuffled once, for the trailing window. Only readings from skewed vehicles are pre-aggregated
    to one row per timestamp and joined to their baselines afterwards.
    """
    return build_with_sized_shuffles(
        readings,
        partial(
            _temperature_spikes, readings, baseline_seconds, min_readings, deviations
        ),
    )


def _temperature_spikes(
    readings: DataFrame,
    baseline_seconds: int,
    min_readings: int,
    deviations: float,
    partitions: int,
) -> DataFrame:
    temperature = F.col("engine_temperature").cast("double")
    valid_readings = readings.select(
        "id", "vehicle_id", "timestamp", "engine_temperature"
    ).where(has_vehicle_and_timestamp() & F.col("engine_temperature").isNotNull())
    count = F.col("count")
    mean = F.col("sum") / F.col("count")
    variance = F.try_divide(
        F.greatest(F.col("squares") - F.col("sum") * mean, F.lit(0.0)), count - 1
    )
    baseline = {
        "baseline_readings": count,
        "baseline_mean": mean,
        "baseline_deviation": F.sqrt(variance),
    }
    threshold = F.col("baseline_mean") + deviations * F.col("baseline_deviation")

    def filter_spikes(df: DataFrame, value: Column) -> DataFrame:
        return df.withColumns(baseline).where(
            (count >= min_readings) & (value > threshold)
        )

    is_skewed = is_skewed_vehicle(valid_readings)
    non_skewed = valid_readings.where(~is_skewed)
    skewed = valid_readings.where(is_skewed)
    terms = {
        "count": F.lit(1),
        "sum": temperature,
        "squares": temperature * temperature,
    }
    # Readings with the same timestamp are not pre-aggregated here, so double the partitions to fit them in the sorts.
    spikes = filter_spikes(
        with_trailing_aggregates(
            non_skewed, baseline_seconds, terms, partitions=2 * partitions
        ),
        temperature,
    )

    per_timestamp = skewed.groupBy("vehicle_id", "timestamp").agg(
        *[F.sum(term).alias(name) for name, term in terms.items()],
        F.max(temperature).alias("hottest")
    )
    sums = {name: F.col(name) for name in terms}
    candidates = filter_spikes(
        with_trailing_aggregates(
            per_timestamp, baseline_seconds, sums, partitions=partitions
        ),
        F.col("hottest"),
    )
    skewed_spikes = lookup_join(skewed, candidates, ["vehicle_id", "timestamp"]).where(
        temperature > threshold
    )

    columns = [*valid_readings.columns, *baseline]
    return spikes.select(columns).unionByName(skewed_spikes.select(columns))
