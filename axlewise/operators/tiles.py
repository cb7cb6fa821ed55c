"""Split pairwise comparisons within hash buckets into tiles of bounded size.

Within a bucket, ``is_left`` rows are compared with ``is_right`` rows, and a row may be both. Each side is hashed into
blocks, and a tile pairs one block from each side. Every pair of rows falls in exactly one tile, where a task compares
the two blocks without materializing their cross product. Most buckets are a single tile.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.functions.arrays import group_offsets, rebatch_by_key
from axlewise.functions.numbers import hash_bucket
from axlewise.operators.numbering import running_total_across_partitions
from axlewise.session import shuffle_partitions
from axlewise.sources.files import materialize


def compare_in_tiles(
    members: DataFrame,
    weight: Column,
    block_weight: int,
    compare: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile of ``members``, using blocks with a total weight of about ``block_weight``.

    ``members`` must have ``bucket``, ``node`` (unique within its bucket), ``is_left`` and ``is_right`` columns. Within
    a tile, the flags indicate which blocks a row belongs to. Tiles with an empty side are skipped.
    """
    num_left_blocks = F.coalesce("lefts", F.lit(1))
    num_right_blocks = F.coalesce("rights", F.lit(1))
    left_block = F.pmod(F.xxhash64("node"), num_left_blocks)
    right_block = F.pmod(F.xxhash64("node"), num_right_blocks)
    left_tiles = F.when(
        F.col("is_left"),
        F.sequence(
            left_block * num_right_blocks, (left_block + 1) * num_right_blocks - 1
        ),
    ).otherwise(F.array())
    right_tiles = F.when(
        F.col("is_right"),
        F.sequence(
            right_block, num_left_blocks * num_right_blocks - 1, num_right_blocks
        ),
    ).otherwise(F.array())
    side_flags = {
        "is_left": F.col("is_left")
        & (F.floor(F.col("tile") / num_right_blocks) == left_block),
        "is_right": F.col("is_right")
        & (F.col("tile") % num_right_blocks == right_block),
    }

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", "tile"):
            tiles = (
                batch[start:stop]
                for start, stop in pairwise(
                    group_offsets(batch, "bucket", "tile").tolist()
                )
            )
            results = [
                pa.record_batch(compare(tile))
                for tile in tiles
                if len(tile) > 1
                and tile["is_left"].true_count
                and tile["is_right"].true_count
            ]
            if results:
                yield pa.concat_batches(results)

    # Tiles of oversized buckets are the most expensive, so assign them round-robin. Hash-partition the rest.
    partitions = shuffle_partitions(members.sparkSession)
    partition_key = F.coalesce(
        F.col("first_tile") + F.col("tile"), F.xxhash64("bucket")
    )
    return (
        members.join(
            _oversized_buckets(members, weight, block_weight), "bucket", "left"
        )
        .withColumn("tile", F.explode(F.array_union(left_tiles, right_tiles)))
        .withColumns(side_flags)
        .repartitionById(
            partitions, F.pmod(partition_key, F.lit(partitions)).cast("int")
        )
        .drop("lefts", "rights", "first_tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(compare_partition, schema)
    )


def _oversized_buckets(
    members: DataFrame, weight: Column, block_weight: int
) -> DataFrame:
    """Return multi-tile buckets with their block count per side and their global tile offset, ``first_tile``."""

    def count_blocks(side: str) -> Column:
        return F.greatest(
            F.ceil(F.sum(F.when(F.col(side), weight)) / block_weight), F.lit(1)
        )

    num_tiles = F.col("lefts") * F.col("rights")
    partitions = shuffle_partitions(members.sparkSession)
    block_counts = members.groupBy("bucket").agg(
        count_blocks("is_left").alias("lefts"), count_blocks("is_right").alias("rights")
    )
    oversized = materialize(
        block_counts.where(num_tiles > 1).withColumn(
            "part", hash_bucket(partitions, "bucket").cast("int")
        )
    )
    cumulative_tiles, _ = running_total_across_partitions(
        oversized, "part", partitions, ["bucket"], num_tiles
    )
    return oversized.withColumn("first_tile", cumulative_tiles - num_tiles).drop("part")
