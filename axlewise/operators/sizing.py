"""Choose the shuffle partition count from the input size.

Adaptive query execution coalesces small partitions, but never splits those of a sort or an aggregation. With a fixed
partition count, memory per task grows with the table.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from axlewise.session import PARTITION_SETTINGS, shuffle_partitions, using_settings
from axlewise.sources.files import materialize

TASK_ROWS_SETTING = "spark.axlewise.taskRows"
_TASK_ROWS = 200_000


def estimate_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or more if ``df`` needs it. Triggers a count unless streaming."""
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))
    row_count = 0 if df.isStreaming else df.count()
    return max(shuffle_partitions(spark), math.ceil(row_count / rows_per_task))


def build_with_sized_shuffles(
    df: DataFrame, build: Callable[[int], DataFrame]
) -> DataFrame:
    """Call ``build`` with the partition count estimated for ``df``, and use that count for every shuffle.

    Joins and aggregations read their partition count from the session at execution time. If it is too low, it is
    raised temporarily while the result is materialized to the shared directory.
    """
    spark = df.sparkSession
    partitions = estimate_partitions(df)
    if partitions == shuffle_partitions(spark):
        return build(partitions)
    with using_settings(spark, dict.fromkeys(PARTITION_SETTINGS, partitions)):
        return materialize(build(partitions))
