"""Reading filters. All use simple predicates that can be pushed down to the Parquet or SQL scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewise.functions.measures import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    is_fault,
    is_speeding,
)


def filter_speeding(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the readings that count as speeding."""
    return readings.where(is_speeding(thresholds))


def filter_engine_fault(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the readings that report an engine fault."""
    return readings.where(is_fault(thresholds))


def filter_id_range(readings: DataFrame, start_id: int, end_id: int) -> DataFrame:
    """Return the readings with ``start_id <= id < end_id``. The range is half-open so adjacent ranges don't overlap."""
    return readings.where((F.col("id") >= start_id) & (F.col("id") < end_id))
