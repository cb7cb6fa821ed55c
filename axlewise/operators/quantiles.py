"""Exact quantiles computed from value counts, so no task or buffer has to hold all values for a key."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.functions.numbers import floor_div
from axlewise.operators.keyed import lookup_join
from axlewise.operators.numbering import add_running_total
from axlewise.operators.sequences import Sequences, running_sum
from axlewise.sources.files import materialize


def cumulative_counts(counts: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add each key's ``total`` and the exclusive (``below``) and inclusive (``upto``) running sums of ``count``."""
    cumulative = (
        Sequences.of(counts, keys, [column]).scan(upto=running_sum("count")).rows
    )
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("total"))
    return lookup_join(cumulative, totals, keys).withColumn(
        "below", F.col("upto") - F.col("count")
    )


def quantile_per_key(
    df: DataFrame, keys: Sequence[str], column: str, quantile: Fraction
) -> DataFrame:
    """Return each key's non-null count, ``total``, and the value at ascending rank ``ceil(quantile * total)``."""
    counts = materialize(
        df.dropna(subset=[*keys, column]).groupBy(*keys, column).count()
    )
    rank = -floor_div(-F.col("total") * quantile.numerator, quantile.denominator)
    at_rank = cumulative_counts(counts, keys, column).where(
        (F.col("below") < rank) & (rank <= F.col("upto"))
    )
    return at_rank.select(*keys, column, "total")


def integer_quantile(df: DataFrame, value: Column, quantile: Fraction) -> int | None:
    """Return the ``value`` at ascending rank ``ceil(quantile * count)`` across all rows, ignoring nulls."""
    counts = materialize(
        df.where(value.isNotNull()).groupBy(value.alias("value")).count()
    )
    cumulative, total = add_running_total(counts, ["value"], F.col("count"), "upto")
    return (
        cumulative.where(F.col("upto") >= math.ceil(quantile * total))
        .agg(F.min("value"))
        .first()[0]
    )
