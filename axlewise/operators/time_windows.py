"""Event-time aggregations: fixed windows and per-reading trailing windows."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axlewise.functions.numbers import floor_div
from axlewise.functions.times import HOUR, MICROS, MINUTE, floor_time
from axlewise.operators.sizing import estimate_partitions

# Length of the time buckets in which a task processes a single vehicle's history.
TIME_BUCKET_SECONDS = 3 * HOUR
_MAX_CROWDED = 10_000
_MAX_PERIODS = 10_000
_MAX_RANGES = 32

TimeRange = tuple[int, int]


def sliding_window(
    readings: DataFrame, size: str, slide: str, aggregations: Sequence[Column]
) -> DataFrame:
    """Compute ``aggregations`` over half-open, epoch-aligned windows of ``size`` that start every ``slide``.

    Supports batch and streaming DataFrames. Readings with a null timestamp are dropped.
    """
    grouped = readings.groupBy(F.window("timestamp", size, slide)).agg(*aggregations)
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return grouped.select(*bounds, *grouped.columns[1:])


def tumbling_window(
    readings: DataFrame, size: str, aggregations: Sequence[Column]
) -> DataFrame:
    """Compute ``aggregations`` over contiguous, non-overlapping windows of ``size``."""
    return sliding_window(readings, size, size, aggregations)


def with_time_buckets(
    rows: DataFrame, timestamp_col: str, overlap_seconds: int
) -> DataFrame:
    """Add the time bucket column ``stretch``, replicating rows into later buckets starting within ``overlap_seconds``."""
    overlap_end = F.timestamp_seconds(F.unix_seconds(timestamp_col) + overlap_seconds)
    first, last = (
        F.unix_seconds(floor_time(bound, TIME_BUCKET_SECONDS))
        for bound in (timestamp_col, overlap_end)
    )
    exploded = rows.withColumn(
        "stretch", F.explode(F.sequence(first, last, F.lit(TIME_BUCKET_SECONDS)))
    )
    return exploded.withColumn("stretch", F.timestamp_seconds("stretch"))


def in_own_time_bucket(timestamp_col: str) -> Column:
    """Return a predicate that excludes the replicated rows added by `with_time_buckets`."""
    return floor_time(timestamp_col, TIME_BUCKET_SECONDS) == F.col("stretch")


def is_skewed_vehicle(readings: DataFrame) -> Column:
    """Return a predicate matching vehicles that average more than one reading per second in any time bucket.

    Eagerly counts ``readings``. To keep the IN list bounded, every vehicle matches if too many are skewed.
    """
    bucket_counts = readings.groupBy(
        "vehicle_id", floor_time("timestamp", TIME_BUCKET_SECONDS)
    ).count()
    skewed = (
        bucket_counts.where(F.col("count") > TIME_BUCKET_SECONDS)
        .select("vehicle_id")
        .distinct()
        .take(_MAX_CROWDED + 1)
    )
    if len(skewed) > _MAX_CROWDED:
        return F.lit(True)
    return F.col("vehicle_id").isin([row.vehicle_id for row in skewed])


def with_trailing_aggregates(
    rows: DataFrame,
    seconds: int,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add per-vehicle ``sums`` and ``maxima`` over the ``seconds`` preceding each row, or null if there are no values.

    The frame excludes rows with the current row's timestamp. Data is partitioned by vehicle and time bucket.
    Pre-aggregate ``rows`` matching `is_skewed_vehicle` to one per timestamp, so that bucket size stays bounded
    regardless of the reporting rate. Each task sorts all of its buckets at once, so ``partitions`` must scale with
    the input size. If omitted, it is estimated by counting the rows.

    Spark recomputes a sliding frame for every row. To avoid that, time is split into periods of ``seconds``, so each
    frame is a suffix of one period plus a prefix of the next, and two running aggregates yield it in constant time.
    No subtraction is involved, so a very large value causes no rounding error once it has left the frame.
    """
    epoch_micros = F.unix_micros("timestamp")
    period_micros = seconds * MICROS
    period_key = ["vehicle_id", "stretch", "_period"]
    prefix_window = (
        Window.partitionBy(*period_key)
        .orderBy("_phase")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    suffix_window = (
        Window.partitionBy(*period_key)
        .orderBy(F.desc("_phase"))
        .rangeBetween(Window.unboundedPreceding, 0)
    )

    def build_partials(
        agg_func: Callable[[Column], Column], value: Column
    ) -> tuple[Column, Column]:
        current_value = F.when(~F.col("_is_echo"), value)
        shifted_value = F.when(F.col("_is_echo"), value)
        return agg_func(current_value).over(prefix_window), agg_func(
            shifted_value
        ).over(suffix_window)

    partials = {name: build_partials(F.sum, value) for name, value in sums.items()}
    partials |= {
        name: build_partials(F.max, value) for name, value in (maxima or {}).items()
    }
    prefix_aggs = {f"_{name}_0": prefix for name, (prefix, _) in partials.items()}
    suffix_aggs = {f"_{name}_1": suffix for name, (_, suffix) in partials.items()}

    def merge_partials(name: str) -> Column:
        prefix = F.col(f"_{name}_0")
        suffix = F.col(f"_{name}_1")
        return (
            F.coalesce(prefix + suffix, prefix, suffix)
            if name in sums
            else F.greatest(prefix, suffix)
        )

    return (
        with_time_buckets(rows, "timestamp", seconds)
        .repartition(partitions or estimate_partitions(rows), "vehicle_id", "stretch")
        .withColumn("_is_echo", F.explode(F.lit([False, True])))
        .withColumn(
            "_period",
            floor_div(epoch_micros, period_micros) + F.col("_is_echo").cast("int"),
        )
        .withColumn("_phase", F.pmod(epoch_micros, F.lit(period_micros)))
        # Sort explicitly: the window's implicit sort would carry an extra column for each aggregated value.
        .sortWithinPartitions(*period_key, "_phase")
        .withColumns(prefix_aggs)
        .sortWithinPartitions(*period_key, F.desc("_phase"))
        .withColumns(suffix_aggs)
        .where(~F.col("_is_echo") & in_own_time_bucket("timestamp"))
        .withColumns({name: merge_partials(name) for name in partials})
        .drop("stretch", "_is_echo", "_period", "_phase", *prefix_aggs, *suffix_aggs)
    )


def time_ranges(rows: DataFrame, margin_seconds: int = 0) -> list[TimeRange | None]:
    """Return epoch-second ranges covering every ``timestamp`` with a margin, plus a None entry if any is null.

    Ranges separated by the smallest gaps are merged to keep the resulting filter bounded in size.
    """
    epoch_seconds = F.unix_seconds("timestamp")
    period_seconds = HOUR
    while True:
        periods = (
            rows.groupBy(floor_div(epoch_seconds, period_seconds))
            .agg(F.min(epoch_seconds), F.max(epoch_seconds))
            .take(_MAX_PERIODS + 1)
        )
        if len(periods) <= _MAX_PERIODS:
            break
        period_seconds *= _MAX_RANGES
    ranges = sorted(
        (low - margin_seconds, high + margin_seconds + 1)
        for _, low, high in periods
        if low is not None
    )
    gaps = [
        (stop, start)
        for (_, stop), (start, _) in pairwise(ranges)
        if start - stop > MINUTE
    ]
    largest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [ranges[0][0], *chain(*largest_gaps), ranges[-1][1]] if ranges else []
    return [*zip(bounds[::2], bounds[1::2]), *[None] * (len(periods) - len(ranges))]


def is_within(
    ranges: Sequence[TimeRange | None], timestamp_col: str = "timestamp"
) -> Column:
    """Return a predicate matching any of the `time_ranges`. Simple comparisons allow Parquet row group pruning."""

    def in_range(time_range: TimeRange | None) -> Column:
        if time_range is None:
            return F.col(timestamp_col).isNull()
        start, stop = (F.timestamp_seconds(F.lit(bound)) for bound in time_range)
        return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < stop)

    return reduce(or_, map(in_range, ranges), F.lit(False))
