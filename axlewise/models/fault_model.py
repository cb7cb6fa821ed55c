"""Detect engine faults from sensor values alone, using logistic regression with quadratic features per sensor.

A null or out-of-range value indicates a sensor failure rather than an engine fault, so it is treated as missing.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewise.functions.measures import has_known_status, is_fault, place_in_range
from axlewise.models.classifier import Features, LogisticModel
from axlewise.operators.quantiles import integer_quantile
from axlewise.operators.sampling import hash_sample
from axlewise.schemas import SENSORS
from axlewise.sources.files import materialize

MAX_TRAINING_ROWS = 50_000


def train_fault_model(
    readings: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> LogisticModel:
    """Train on at most ``max_rows`` readings with a known status, sampled by a hash of their id.

    The limit bounds the cost of the optimizer's repeated passes. The default provides 2,000 rows per weight.
    """
    labelled = readings.where(has_known_status()).select(
        "id", "engine_status", *SENSORS
    )
    return LogisticModel.fit(
        materialize(hash_sample(labelled, "id", max_rows)),
        _features(),
        is_fault(),
        penalty=1e-4,
    )


def score_faults(readings: DataFrame, model: LogisticModel) -> DataFrame:
    """Add a non-null fault ``probability`` column to batch or streaming readings."""
    return readings.withColumn("probability", model.probability(_features()))


def split_by_time(
    readings: DataFrame, train_fraction: Fraction = Fraction(4, 5)
) -> tuple[DataFrame, DataFrame]:
    """Split labelled readings into those at or before the ``train_fraction`` timestamp quantile and those after it."""
    labelled = readings.where(has_known_status())
    cutoff_micros = integer_quantile(
        labelled, F.unix_micros("timestamp"), train_fraction
    )
    is_train = F.col("timestamp") <= F.timestamp_micros(
        F.lit(cutoff_micros).cast("long")
    )
    return labelled.where(is_train), labelled.where(~is_train)


def _features() -> Features:
    """Build three features per sensor: the value scaled to [-1, 1], its square, and a missing-value indicator."""
    features = {}
    for sensor in SENSORS:
        normalized = place_in_range(sensor)
        centered = F.coalesce(2 * normalized - 1, F.lit(0.0))
        features[sensor] = centered
        features[f"{sensor}_squared"] = centered * centered
        features[f"{sensor}_unknown"] = normalized.isNull().cast("double")
    return features
