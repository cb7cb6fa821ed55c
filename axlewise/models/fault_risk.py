"""Predict from a vehicle's daily history whether it will have a high fault rate the next day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axlewise.functions.measures import (
    has_known_status,
    has_vehicle_and_timestamp,
    is_fault,
    place_in_range,
)
from axlewise.functions.times import utc_date
from axlewise.models.classifier import LogisticModel
from axlewise.schemas import TIRES
from axlewise.sources.files import materialize

_SIGNALS = (
    "fault_share",
    "heavy",
    "temperature",
    "voltage",
    "top_voltage",
    "speed",
    "lowest_tire",
)


def build_daily_features(
    readings: DataFrame, fault_rate_threshold: float = 0.25
) -> DataFrame:
    """Build the ``fault_day`` label and lagged features for each vehicle-day that has data for the previous day.

    The window runs over daily aggregates rather than readings, so partition size is bounded by the number of days.
    """
    is_fault_day = F.count_if(is_fault()) >= F.count("*") * fault_rate_threshold
    daily_stats = (
        readings.where(has_vehicle_and_timestamp() & has_known_status())
        .groupBy("vehicle_id", utc_date("timestamp").alias("event_date"))
        .agg(
            is_fault_day.cast("double").alias("heavy"),
            F.avg(is_fault().cast("int")).alias("fault_share"),
            F.avg(place_in_range("engine_temperature")).alias("temperature"),
            F.avg(place_in_range("battery_voltage")).alias("voltage"),
            F.max(place_in_range("battery_voltage")).alias("top_voltage"),
            F.avg(place_in_range("speed")).alias("speed"),
            F.avg(F.least(*map(place_in_range, TIRES))).alias("lowest_tire"),
        )
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("event_date")
    history_window = vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    samples = daily_stats.select(
        "vehicle_id",
        "event_date",
        (F.col("heavy") == 1).alias("fault_day"),
        F.date_diff("event_date", F.lag("event_date").over(vehicle_window)).alias(
            "days_apart"
        ),
        *[
            F.lag(signal).over(vehicle_window).alias(f"last_{signal}")
            for signal in _SIGNALS
        ],
        *[
            F.avg(signal).over(history_window).alias(f"usual_{signal}")
            for signal in _SIGNALS
        ],
    )
    return samples.where(F.col("days_apart") == 1).drop("days_apart")


def next_day_fault_risk(readings: DataFrame, holdout_days: int = 2) -> DataFrame:
    """Predict ``risk`` for each sample on the latest ``holdout_days`` dates, training on all earlier samples."""
    samples = materialize(build_daily_features(readings))
    holdout_dates = (
        samples.select("event_date")
        .distinct()
        .orderBy(F.desc("event_date"))
        .take(holdout_days)
    )
    is_holdout = F.col("event_date").isin([row.event_date for row in holdout_dates])
    features = {}
    for signal in _SIGNALS:
        # Impute the midpoint of the range for sensors with no valid history.
        historical_mean = F.coalesce(f"usual_{signal}", F.lit(0.5))
        features |= {
            f"usual_{signal}": historical_mean - 0.5,
            f"last_{signal}": F.coalesce(f"last_{signal}", historical_mean) - 0.5,
        }
    model = LogisticModel.fit(
        samples.where(~is_holdout), features, F.col("fault_day"), penalty=0.05
    )
    risk = model.probability(features).alias("risk")
    return samples.where(is_holdout).select(
        "vehicle_id", "event_date", "fault_day", risk
    )
