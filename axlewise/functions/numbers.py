"""Exact integer arithmetic and deterministic hash bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. The result is exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` uniformly into ``[0, num_buckets)``. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def parse_id(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a long, returning null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))
