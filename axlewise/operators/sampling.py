"""Bounded-size sampling for model fitting."""

from math import ceil, sqrt

from pyspark.sql import DataFrame

from axlewise.functions.numbers import hash_bucket

_HASH_RANGE = 2**62
_OVERSAMPLE_STDDEVS = 8


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hashes of ``key``, which must be unique.

    Counts the input first, so that each task can filter out most rows before the sort.
    """
    key_hash = hash_bucket(_HASH_RANGE, key)
    fraction = (sqrt(max_rows) + _OVERSAMPLE_STDDEVS / 2) ** 2 / max(df.count(), 1)
    return (
        df.where(key_hash < ceil(min(fraction, 1) * _HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(max_rows)
    )
