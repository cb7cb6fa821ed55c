"""Forecast when a vehicle's degrading battery will need replacing.

Wear lowers a battery's baseline voltage gradually and permanently. Engine faults cause much larger drops, but only
for minutes or hours. The forecast filters out these transient drops and extrapolates a linear trend.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axlewise.functions.measures import has_vehicle_and_timestamp, is_in_sensor_range
from axlewise.functions.times import DAY, utc_date
from axlewise.schemas import HEALTHY

# Differences between daily baseline voltages within this tolerance are treated as noise.
_NOISE_VOLTS = 0.25


def daily_baseline_voltages(readings: DataFrame) -> DataFrame:
    """Return the baseline ``voltage`` per vehicle and date, with the mean reading time as a fractional epoch ``day``.

    The baseline is the 90th percentile of the day's healthy-engine readings. Days well below a later baseline are
    excluded, as they reflect a transient drop or a battery that has since been replaced.
    """
    p90_voltage = F.percentile_approx(
        F.col("battery_voltage").cast("double"), 0.9, 1000
    )
    daily_voltages = (
        readings.where(
            has_vehicle_and_timestamp()
            & is_in_sensor_range("battery_voltage")
            & (F.col("engine_status") == HEALTHY)
        )
        .groupBy("vehicle_id", utc_date("timestamp").alias("event_date"))
        .agg(
            p90_voltage.alias("voltage"),
            F.avg(F.unix_seconds("timestamp") / DAY).alias("day"),
        )
    )
    lookahead_window = Window.partitionBy("vehicle_id").orderBy(F.desc("event_date"))
    is_sustained = (
        F.col("voltage") > F.max("voltage").over(lookahead_window) - _NOISE_VOLTS
    )
    return (
        daily_voltages.withColumn("is_lasting", is_sustained)
        .where("is_lasting")
        .drop("is_lasting")
    )


def voltage_trends(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line to each vehicle's `daily_baseline_voltages`; ``voltage`` is the fit on the last day."""
    num_days = F.count("*")
    slope = F.regr_slope("voltage", "day")
    fitted_voltage = F.avg("voltage") + F.coalesce(slope, F.lit(0)) * (
        F.max("day") - F.avg("day")
    )
    scaled_residual_var = F.greatest(
        F.try_divide(F.var_pop("voltage"), F.var_pop("day")) - slope**2, F.lit(0)
    )
    by_vehicle = daily_baseline_voltages(readings).groupBy("vehicle_id")
    return by_vehicle.agg(
        num_days.alias("days_observed"),
        F.max("event_date").alias("last_date"),
        F.max("voltage").alias("best_voltage"),
        fitted_voltage.alias("voltage"),
        slope.alias("volts_per_day"),
        F.when(num_days > 2, F.sqrt(scaled_residual_var / (num_days - 2))).alias(
            "slope_error"
        ),
    )


def battery_life_forecast(
    readings: DataFrame, cutoff_voltage: float = 11.5
) -> DataFrame:
    """Return each vehicle's `voltage_trends` with an ``outlook`` and a forecast battery replacement date.

    ============= ==============================================================================
    ``worn_out``  Voltage is at or below ``cutoff_voltage``, and not just on one outlier day.
    ``fading``    Voltage has dropped, with a slope more than three standard errors below zero.
    ``doubtful``  Voltage has dropped, but so suddenly or briefly that it may be transient.
    ``steady``    Voltage has not dropped. The date is null.
    ``unknown``   There are fewer than two valid days. The date is null.
    ============= ==============================================================================

    ``days_left`` is unbounded, but ``replace_by`` is capped at ``date.max``.
    """
    voltage = F.col("voltage")
    max_voltage = F.col("best_voltage")
    slope = F.col("volts_per_day")
    has_dropped = (slope < 0) & (voltage < max_voltage - _NOISE_VOLTS)
    is_fading = has_dropped & (slope < -3 * F.col("slope_error"))
    outlook = (
        F.when(F.col("days_observed") < 2, "unknown")
        .when(
            (max_voltage <= cutoff_voltage) | (is_fading & (voltage <= cutoff_voltage)),
            "worn_out",
        )
        .when(is_fading, "fading")
        .when(has_dropped, "doubtful")
        .otherwise("steady")
    )
    days_to_cutoff = F.greatest(
        F.ceil(F.try_divide(cutoff_voltage - voltage, slope)), F.lit(0)
    )
    days_left = F.when(F.col("outlook") == "worn_out", 0).when(
        has_dropped, days_to_cutoff
    )
    days_to_max_date = F.when(
        F.col("days_left").isNotNull(), F.date_diff(F.lit(date.max), "last_date")
    )
    vehicles = readings.select("vehicle_id").dropna().distinct()
    return (
        vehicles.join(voltage_trends(readings), "vehicle_id", "left")
        .fillna(0, "days_observed")
        .withColumn("outlook", outlook)
        .withColumn("days_left", days_left)
        .withColumn(
            "replace_by",
            F.date_add("last_date", F.least("days_left", days_to_max_date).cast("int")),
        )
    )
