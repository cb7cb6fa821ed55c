"""Plan battery replacements from years of sparse workshop checks and replacement records.

Voltage decline accelerates with age, so linear extrapolation overestimates remaining life. Instead, retired batteries
are used to map each voltage to the fraction of service life elapsed. This *wear* grows linearly, and a battery is due
for replacement when its wear reaches 1.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from axlewise.functions.measures import has_vehicle_and_timestamp, is_in_sensor_range
from axlewise.functions.times import utc_date
from axlewise.operators.devices import find_clock_errors
from axlewise.operators.keyed import lookup_join
from axlewise.operators.slices import constant_array
from axlewise.schemas import HEALTHY, PLAUSIBLE_RANGES
from axlewise.sources.files import materialize

# The fleet wear rate is a prior with the same weight as a check this many days from its battery's mean check date.
_PRIOR_DAYS = 100
# Lower bound on a battery's wear rate, as a fraction of the fleet wear rate.
_MIN_WEAR_RATE_RATIO = 0.1


def battery_replacement_plan(checks: DataFrame, replacements: DataFrame) -> DataFrame:
    """Return the ``fitted_on`` date, ``wear`` and ``replace_by`` date of each vehicle's current battery.

    Batteries without a healthy check are omitted. If there are no retired batteries, wear and due date are null.
    """
    history = materialize(_daily_battery_history(checks, replacements))
    wear, fleet_rate = _wear_curve(history.where(F.col("removed") > F.col("fitted")))
    count, prior_weight = F.count("*"), _PRIOR_DAYS**2
    wear_rate = (count * F.covar_pop("wear", "day") + prior_weight * fleet_rate) / (
        count * F.var_pop("day") + prior_weight
    )
    wear_rate = F.greatest(wear_rate, fleet_rate * _MIN_WEAR_RATE_RATIO)
    latest_wear = F.avg("wear") + wear_rate * (F.max("day") - F.avg("day"))
    due_day = F.max("day") + F.when(latest_wear >= 1, 0).otherwise(
        F.ceil((1 - latest_wear) / wear_rate)
    )
    return (
        history.where(F.col("removed").isNull())
        .withColumn("wear", wear)
        .groupBy("vehicle_id", F.date_from_unix_date("fitted").alias("fitted_on"))
        .agg(
            count.alias("days_checked"),
            F.date_from_unix_date(F.max("day")).alias("last_checked_on"),
            latest_wear.alias("wear"),
            F.date_from_unix_date(due_day.cast("int")).alias("replace_by"),
        )
    )


def _daily_battery_history(checks: DataFrame, replacements: DataFrame) -> DataFrame:
    """Return mean healthy ``decivolts`` per vehicle and ``day``, with the battery's installation and removal days."""
    readings = checks.withColumnsRenamed({"check_id": "id", "checked_at": "timestamp"})
    daily_voltages = (
        readings.where(
            has_vehicle_and_timestamp()
            & is_in_sensor_range("battery_voltage")
            & (F.col("engine_status") == HEALTHY)
        )
        .join(find_clock_errors(readings, tolerance_days=365), "id", "left_anti")
        .groupBy("vehicle_id", F.unix_date(utc_date("timestamp")).alias("day"))
        .agg(F.round(10 * F.avg("battery_voltage")).cast("int").alias("decivolts"))
    )
    replacement_days = replacements.groupBy("vehicle_id").agg(
        F.collect_set(F.unix_date("replaced_on")).alias("changes")
    )
    return lookup_join(daily_voltages, replacement_days, ["vehicle_id"], "left").select(
        *daily_voltages.columns,
        F.array_max(
            F.filter("changes", lambda replaced_on: replaced_on <= F.col("day"))
        ).alias("fitted"),
        F.array_min(
            F.filter("changes", lambda replaced_on: replaced_on > F.col("day"))
        ).alias("removed"),
    )


def _wear_curve(retired_history: DataFrame) -> tuple[Column, Column]:
    """Return expressions for the typical wear at a row's ``decivolts`` and the fleet's mean wear per day."""
    lifespan = F.col("removed") - F.col("fitted")
    voltage_stats = retired_history.groupBy("decivolts").agg(
        F.percentile_approx((F.col("day") - F.col("fitted")) / lifespan, 0.5),
        F.avg(1 / lifespan),
        F.count("*"),
    )
    if not (rows := sorted(voltage_stats.collect())):
        return F.lit(None).cast("double"), F.lit(None).cast("double")
    decivolts, wear, wear_rates, day_counts = zip(*rows)
    curve = np.interp(
        range(round(10 * PLAUSIBLE_RANGES["battery_voltage"][1]) + 1), decivolts, wear
    )
    return F.get(constant_array(curve.tolist(), DoubleType()), "decivolts"), F.lit(
        float(np.average(wear_rates, weights=day_counts))
    )
