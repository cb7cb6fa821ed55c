"""Range-partition ordered rows into consecutive slices of similar size.

Slice boundaries are sampled and embedded in the plan as literals. A row's slice is therefore deterministic:
it is the same in every branch of a plan, and when a task is retried after executor loss.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from axlewise.functions.numbers import hash_bucket
from axlewise.session import shuffle_partitions

SLICE_COLUMN = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.axlewise.minSliceRows"
_MIN_SLICE_ROWS = 2048
_SAMPLES_PER_SLICE = 32
# Per-key slices are hash-partitioned, so they must be smaller than a partition to distribute evenly.
_SLICES_PER_PARTITION = 4


class SlicedRows(NamedTuple):
    """``rows`` with a `SLICE_COLUMN` from 0 to ``cuts``, which increases within each key that matches ``is_cut``."""

    rows: DataFrame
    cuts: int
    is_cut: Column


def slice_skewed_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicedRows:
    """Split every key larger than an average partition into slices. Without keys, create one slice per partition.

    Scans the key and order columns once. Regardless of input size, there are at most
    `_SLICES_PER_PARTITION` boundaries per shuffle partition.
    """
    key_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("long")
    with_sort_key = df.withColumn(
        "_place", F.struct(key_hash.alias("_key_hash"), *order, *keys[:1])
    )
    boundaries = _choose_slice_boundaries(with_sort_key, per_key=bool(keys))
    is_skewed = F.lit(True)
    if keys:
        # The hash identifies skewed keys. The extra IN filter lets Parquet scans skip row groups.
        pushdown_filter = F.col(keys[0]).isin(
            sorted({boundary[keys[0]] for boundary in boundaries})
        )
        is_skewed = pushdown_filter & key_hash.isin(
            sorted({boundary["_key_hash"] for boundary in boundaries})
        )

    # Binary search for the number of boundaries at or before the row, unrolled so that it runs in generated code.
    sort_key_type = with_sort_key.schema["_place"].dataType
    with_sort_key = with_sort_key.withColumns(
        {"_is_cut": is_skewed, SLICE_COLUMN: F.lit(0)}
    )
    for depth in reversed(range(len(boundaries).bit_length())):
        pivots = constant_array(
            boundaries[2**depth - 1 :: 2 ** (depth + 1)], sort_key_type
        )
        is_at_or_after_pivot = F.col("_is_cut") & (
            F.get(pivots, SLICE_COLUMN) <= F.col("_place")
        )
        with_sort_key = with_sort_key.withColumn(
            SLICE_COLUMN,
            F.when(is_at_or_after_pivot, 1).otherwise(0) + 2 * F.col(SLICE_COLUMN),
        )
    return SlicedRows(
        with_sort_key.drop("_is_cut", "_place"), len(boundaries), is_skewed
    )


def constant_array(values: list, element_type: DataType) -> Column:
    """Build an array literal that is sent to the JVM in one call. ``lit`` would make several per element."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))


def _choose_slice_boundaries(df: DataFrame, per_key: bool) -> list[dict]:
    """Return the lower bound of every slice except each key's first, in ascending order."""
    spark = df.sparkSession
    partitions = shuffle_partitions(spark)
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    samples_per_slice = min(_SAMPLES_PER_SLICE, min_slice_rows)
    samples_per_partition = samples_per_slice * _SLICES_PER_PARTITION
    # Bound the sample size with a fixed number of buckets, keeping the row with the lowest hash in each.
    sample_bucket = hash_bucket(
        samples_per_partition * partitions, F.lit("seat"), "_place"
    )
    samples = (
        df.where(hash_bucket(min_slice_rows // samples_per_slice, "_place") == 0)
        .groupBy(sample_bucket)
        .agg(F.min_by("_place", F.xxhash64("_place")).alias("place"))
        .groupBy("place._key_hash")
        .agg(F.sort_array(F.collect_list("place")).alias("sample"))
    )
    sample_size = F.size("sample")
    num_global_slices = F.least(
        F.ceil(sample_size / samples_per_slice) + 1, F.lit(partitions)
    )
    stride = (
        F.lit(samples_per_slice) if per_key else F.ceil(sample_size / num_global_slices)
    )
    boundaries = F.filter(
        "sample", lambda _sort_key, index: (index > 0) & (index % stride == 0)
    )
    boundaries_by_key = samples.where(
        sample_size > (samples_per_partition if per_key else 1)
    ).select("_key_hash", F.to_json(boundaries))
    return [
        boundary
        for _, boundaries_json in sorted(boundaries_by_key.collect())
        for boundary in json.loads(boundaries_json)
    ]
