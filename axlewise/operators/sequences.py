"""Skew-aware window functions over ordered sequences that may be too large for one task.

A plain window sends all rows of a key to one task, and one vehicle can account for a third of a table. `Sequences`
samples the rows, splits every key larger than an average partition into consecutive *slices*, and runs the
window within each slice. State carried across slices (the previous value, the running sum) comes from a
summary with one row per slice. Results match those of the plain window, and if no key is skewed the
plan is just that plain window::

    vehicle_timelines(readings).scan(last_speed=previous_non_null("speed"), position=running_sum(F.lit(1))).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from axlewise.functions.measures import has_vehicle_and_timestamp
from axlewise.operators.slices import SLICE_COLUMN, slice_skewed_keys
from axlewise.sources.files import materialize

_last_non_null = partial(F.last, ignorenulls=True)


@dataclass(frozen=True)
class Scan:
    """A window function over ``value``, decomposed so that it can be evaluated per slice."""

    value: Column | str
    over_rows: Callable[[Column | str, WindowSpec], Column]
    """Applies the window function within one slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice to a single value, given the sort key."""
    over_slices: Callable[[Column | str, WindowSpec], Column]
    """Computes the value carried into a slice from the other slices' summaries."""
    combine: Callable[[Column, Column], Column]
    """Merges the slice-local result with the carried value."""


def previous_non_null(value: Column | str) -> Scan:
    """Build a scan for the last non-null value before each row."""
    return replace(
        last_non_null(value), over_rows=_cumulative_aggregate(_last_non_null, -1)
    )


def last_non_null(value: Column | str) -> Scan:
    """Build a scan for the last non-null value up to and including each row."""

    def last_in_slice(sort_key: Column) -> Column:
        return F.max_by(value, F.when(F.isnotnull(value), sort_key))

    return Scan(
        value,
        _cumulative_aggregate(_last_non_null, 0),
        last_in_slice,
        _cumulative_aggregate(_last_non_null, -1),
        F.coalesce,
    )


def next_value(value: Column | str) -> Scan:
    """Build a scan for the next row's value, or null on the last row. Input values must not be null."""

    def lead(column: Column | str, window: WindowSpec) -> Column:
        return F.lead(column).over(window)

    return Scan(value, lead, partial(F.min_by, value), lead, F.coalesce)


def running_sum(value: Column | str) -> Scan:
    """Build a scan for the sum up to and including each row. Input values must not be null."""

    def add(local_sum: Column, carried_sum: Column) -> Column:
        return local_sum + F.coalesce(carried_sum, F.lit(0))

    return Scan(
        value,
        _cumulative_aggregate(F.sum, 0),
        lambda _sort_key: F.sum(value),
        _cumulative_aggregate(F.sum, -1),
        add,
    )


def running_max(value: Column | str) -> Scan:
    """Build a scan for the maximum up to and including each row."""
    return Scan(
        value,
        _cumulative_aggregate(F.max, 0),
        lambda _sort_key: F.max(value),
        _cumulative_aggregate(F.max, -1),
        F.greatest,
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted by ``order``. These columns must form a non-null unique key."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: int
    is_cut: Column

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Sample ``df`` to plan the slices. It is read again later, so materialize it if it is expensive."""
        sliced, num_boundaries, is_skewed = slice_skewed_keys(df, keys, order)
        return cls(
            sliced if num_boundaries else df,
            tuple(keys),
            tuple(order),
            num_boundaries,
            is_skewed,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop(SLICE_COLUMN)

    def with_columns(self, **columns: Column) -> "Sequences":
        """Add columns that depend only on the current row."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def where(self, condition: Column) -> "Sequences":
        """Keep only the rows that satisfy ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **scans: Scan) -> "Sequences":
        """Add one column per scan. Scans in the same call share one pass over the skewed keys."""
        partition_keys = [*self.keys, SLICE_COLUMN] if self.cuts else self.keys
        slice_window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        local_results = {
            name: scan.over_rows(scan.value, slice_window)
            for name, scan in scans.items()
        }
        df = self.sliced.withColumns(local_results)
        if not self.cuts:
            return replace(self, sliced=df)

        sort_key = F.struct(*self.order)
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carried = {
            f"_carried_{name}": scan.over_slices(name, key_window)
            for name, scan in scans.items()
        }
        # The filter depends only on the keys, so it is pushed down past earlier windows into the source scan.
        # Materialize the summaries so that a later scan's summaries do not recompute them.
        summaries = materialize(
            self.sliced.where(self.is_cut)
            .groupBy(*partition_keys)
            .agg(*[scan.summary(sort_key).alias(name) for name, scan in scans.items()])
            .withColumns(carried)
            .drop(*scans)
        )
        # Safe to broadcast: at most two summaries per slice boundary, and the partition count limits the boundaries.
        df = df.join(F.broadcast(summaries), partition_keys, "left")
        combined = {
            name: scan.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, scan in scans.items()
        }
        return replace(self, sliced=df.withColumns(combined).drop(*carried))


def vehicle_timelines(readings: DataFrame) -> Sequences:
    """Order each vehicle's stored readings by timestamp, then id, dropping those without a vehicle or timestamp."""
    return Sequences.of(
        readings.where(has_vehicle_and_timestamp()), ["vehicle_id"], ["timestamp", "id"]
    )


def _cumulative_aggregate(
    aggregate: Callable[[Column | str], Column], frame_end: int
) -> Callable[..., Column]:
    def apply_window(value: Column | str, window: WindowSpec) -> Column:
        return aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return apply_window
