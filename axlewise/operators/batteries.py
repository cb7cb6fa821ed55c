"""Detect battery voltages that are unusually low relative to each vehicle's history."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewise.functions.measures import has_vehicle_and_timestamp
from axlewise.operators.keyed import lookup_join
from axlewise.operators.messages import decode_events
from axlewise.operators.quantiles import quantile_per_key
from axlewise.schemas import MESSAGE_KEY


def low_voltage_thresholds(
    readings: DataFrame, quantile: Fraction = Fraction(1, 20), min_readings: int = 20
) -> DataFrame:
    """Return the given battery voltage ``quantile`` for each vehicle with at least ``min_readings`` readings."""
    thresholds = quantile_per_key(readings, ["vehicle_id"], "battery_voltage", quantile)
    return thresholds.where(F.col("total") >= min_readings).toDF(
        "vehicle_id", "low_limit", "history_readings"
    )


def filter_low_voltage(messages: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return batch or streaming messages whose voltage is below their vehicle's `low_voltage_thresholds` entry."""
    events = decode_events(messages, ["vehicle_id", "battery_voltage"]).where(
        has_vehicle_and_timestamp()
    )
    voltages = events.select(*MESSAGE_KEY, "vehicle_id", "timestamp", "battery_voltage")
    return lookup_join(voltages, thresholds, ["vehicle_id"]).where(
        F.col("battery_voltage") < F.col("low_limit")
    )
