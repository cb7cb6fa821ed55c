"""Global row numbers and running totals without a single-partition window.

The table is split into a bounded number of partitions. One aggregation computes each partition's total, then a
window computes the running total within each partition, offset by the totals of all preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axlewise.operators.slices import SLICE_COLUMN, constant_array, slice_skewed_keys


class RunningTotalResult(NamedTuple):
    """The ``rows`` with a running total column, and the final ``total``."""

    rows: DataFrame
    total: int | float


def add_running_total(
    df: DataFrame, order_by: Sequence[str], value: Column, name: str, start: int = 0
) -> RunningTotalResult:
    """Sort by the unique key ``order_by`` and add column ``name``: ``start`` plus the running total of ``value``."""
    sliced, num_splits, _ = slice_skewed_keys(df, [], order_by)
    cumsum, total = running_total_across_partitions(
        sliced, SLICE_COLUMN, num_splits + 1, order_by, value, start
    )
    ordered = (
        sliced.repartitionById(num_splits + 1, SLICE_COLUMN)
        .withColumn(name, cumsum)
        .sortWithinPartitions(SLICE_COLUMN, *order_by)
    )
    return RunningTotalResult(ordered.drop(SLICE_COLUMN), total)


def sort_and_number(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Sort by the unique key ``order_by`` and prepend a row number column ``name`` starting at ``after + 1``."""
    return add_running_total(df, order_by, F.lit(1), name, after).rows.select(
        name, *df.columns
    )


def running_total_across_partitions(
    df: DataFrame,
    partition_by: str,
    num_partitions: int,
    order_by: Sequence[str],
    value: Column,
    start: int = 0,
) -> tuple[Column, int | float]:
    """Return a running total expression ordered by ``partition_by`` then ``order_by``, and the final total.

    The ``partition_by`` column must hold integers in ``[0, num_partitions)``.
    """
    sums = df.groupBy(partition_by).agg(F.sum(value).alias("sum"))
    sum_by_partition = dict(sums.collect())
    offsets = list(
        accumulate(
            (sum_by_partition.get(i, 0) for i in range(num_partitions)), initial=start
        )
    )
    window = (
        Window.partitionBy(partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        F.get(constant_array(offsets, sums.schema["sum"].dataType), partition_by)
        + F.sum(value).over(window),
        offsets[-1],
    )
