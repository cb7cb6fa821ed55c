"""Skew-tolerant deduplication and join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Uses an aggregate instead of a ranking window, so hot keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to ``lookup``, which must have one row per key.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small at runtime, and otherwise splits the skewed
    partitions of ``df``. Skew handling only applies when the join itself shuffles both sides, which is not the case
    when joining to an aggregate on the same keys. Using a struct as the join key forces both shuffles and also
    makes the join null-safe.
    """
    keyed_lookup = lookup.withColumn("_key", F.struct(*keys)).drop(*keys)
    return df.join(keyed_lookup, F.struct(*keys) == F.col("_key"), how).drop("_key")
