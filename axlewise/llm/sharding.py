"""Shard data along a Hilbert curve, so that a filter on any of the clustering columns can skip most files.

Implemented entirely with Spark SQL expressions; no Python runs on the executors.
"""

import json
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from axlewise.llm.frames import nest_input_columns, restore_input_columns, store
from axlewise.operators.numbering import add_running_total
from axlewise.operators.slices import constant_array

MAX_DIMENSIONS = 6
# Enough bits to encode every (corner, axis) pair of a hypercube with MAX_DIMENSIONS dimensions.
_STATE_BITS = 9


def shard_by_curve(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 10,
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard`` and ``slot`` (its consecutive, zero-based position in the shard).

    Each column in ``dimensions``, of any orderable type, is quantised into ``2**bits`` buckets by exact rank. Rows
    are sorted by the Hilbert index of their buckets and then by the tiebreaker columns ``ties``, and split into
    shards whose row counts differ by at most one. ``ties`` should uniquely identify rows so that a skewed grid cell
    can be split across tasks.

    Nulls sort first. Duplicate rows get consecutive positions. If there are fewer rows than shards, some shards are
    empty. The result is sorted by shard and slot.
    """
    if (
        not 0 < len(dimensions) <= MAX_DIMENSIONS
        or len(dimensions) * bits + _STATE_BITS > 63
    ):
        raise ValueError(
            f"Use 1 to {MAX_DIMENSIONS} dimensions with at most {63 - _STATE_BITS} bits in all."
        )
    axes = {f"axis_{i}": F.col(name) for i, name in enumerate(dimensions)}
    boundaries = _quantile_boundaries(
        nest_input_columns(df, **axes).drop("row"), 2**bits
    )
    buckets = [
        _bisect_right(boundaries[axis], value, bits) for axis, value in axes.items()
    ]
    sort_keys = {"curve_index": hilbert_index(buckets, bits)} | {
        f"tie_{i}": F.col(name) for i, name in enumerate(ties)
    }

    ranked, max_rank = add_running_total(
        nest_input_columns(df, **sort_keys), list(sort_keys), F.lit(1), "rank", start=-1
    )
    num_rows = max(max_rank + 1, 1)
    sharded = ranked.withColumn("shard", F.expr(f"rank * {num_shards} div {num_rows}"))
    first_rank = F.expr(f"(shard * {num_rows} + {num_shards - 1}) div {num_shards}")
    return restore_input_columns(
        sharded,
        "curve_index",
        shard=F.col("shard").cast("int"),
        slot=F.col("rank") - first_rank,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shard_by_curve` to a new directory as Parquet, partitioned by shard.

    Each file covers a contiguous range of the curve, so its min/max statistics are tight in every dimension.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``low`` and ``high`` value per dimension, which readers can use for data skipping."""
    bounds = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(*bounds)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of the point at ``coordinates``, each of which must be less than ``2**bits``.

    A state machine consumes one bit of every coordinate per step. The partial index and the state are packed into
    a single long.
    """
    num_dims = len(coordinates)
    transitions = constant_array(_hilbert_transitions(num_dims), LongType())

    def encode_point(point: Column) -> Column:
        def apply_transition(acc: Column, level: Column) -> Column:
            corner_bits = [
                F.getbit(point[axis], level).cast("int") * 2**axis
                for axis in range(num_dims)
            ]
            transition_index = sum(corner_bits, acc % 2**_STATE_BITS * 2**num_dims)
            index = F.shiftleft(F.shiftright(acc, _STATE_BITS), _STATE_BITS + num_dims)
            return index + F.get(transitions, transition_index.cast("int"))

        levels = F.sequence(F.lit(bits - 1), F.lit(0))
        return F.shiftright(
            F.aggregate(levels, F.lit(0).cast("long"), apply_transition), _STATE_BITS
        )

    # Bind the point to a lambda argument so it is evaluated once rather than at every step.
    return F.transform(F.array(F.array(*coordinates)), encode_point)[0]


def _hilbert_transitions(num_dims: int) -> list[int]:
    """Build the table mapping each state and hypercube corner to the corner's curve position and the next state.

    A state is the corner at which the curve enters and the axis along which it exits (Hamilton, "Compact Hilbert
    Indices", 2006).
    """
    num_corners = 2**num_dims

    def gray_encode(value: int) -> int:
        return value ^ (value >> 1)

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (num_dims - shift)) % num_corners

    transitions = [0] * (num_corners * num_dims * num_corners)
    for entry, axis, position in product(
        range(num_corners), range(num_dims), range(num_corners)
    ):
        corner = entry ^ rotate_left(gray_encode(position), axis + 1)
        next_entry = entry ^ rotate_left(
            gray_encode(max(position - 1, 0) & ~1), axis + 1
        )
        odd_position = (position - 1) | 1
        direction = (
            (odd_position ^ (odd_position + 1)).bit_length() - 1 if position else 0
        )
        next_state = next_entry * num_dims + (axis + direction + 1) % num_dims
        transitions[(entry * num_dims + axis) * num_corners + corner] = (
            position << _STATE_BITS | next_state
        )
    return transitions


def _quantile_boundaries(df: DataFrame, num_buckets: int) -> dict[str, Column]:
    """Return, for each column, an array of the inclusive lower bounds of buckets 1, 2 and so on.

    Values are bucketed by their midrank, so that a low-cardinality column still spans its axis.
    """
    axes = df.columns
    axis = sum(
        (1 - F.grouping(name)) * axis_index for axis_index, name in enumerate(axes)
    )
    grouped = df.groupingSets([[name] for name in axes], *axes)
    counts = store(grouped.agg(axis.alias("axis"), F.count("*").alias("n")))
    ranked, total = add_running_total(counts, ["axis", *axes], F.col("n"), "up_to")
    num_rows = max(total // len(axes), 1)
    bucket = F.expr(
        f"(2 * (up_to - axis * {num_rows}L) - n) * {num_buckets} div {2 * num_rows}"
    )
    bucket_mins = ranked.groupBy("axis", bucket).agg(F.to_json(F.min(F.struct(*axes))))

    boundaries: dict[str, list] = {name: [] for name in axes}
    for axis_index, bucket_index, min_json in sorted(bucket_mins.collect()):
        name = axes[axis_index]
        boundaries[name] += [json.loads(min_json).get(name)] * (
            bucket_index - len(boundaries[name])
        )
    return {
        name: constant_array(boundaries[name], df.schema[name].dataType)
        for name in axes
    }


def _bisect_right(boundaries: Column, value: Column, bits: int) -> Column:
    """Count the ``boundaries`` that are less than or equal to ``value``, using binary search.

    ``boundaries`` must be in ascending order and have fewer than ``2**bits`` elements.
    """

    def advance(count: Column, step: Column) -> Column:
        boundary = F.get(boundaries, count + step - 1)
        can_advance = (count + step <= F.size(boundaries)) & (
            boundary.isNull() | (boundary <= value)
        )
        return F.when(can_advance, count + step).otherwise(count)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(bits))]), F.lit(0), advance
    )
