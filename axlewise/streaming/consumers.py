"""Streaming consumers that compute fleet statistics over tumbling event-time windows.

A window's result is emitted once the maximum event time is ``delay`` past its end. Only readings that pass a
consumer's filters advance its watermark.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewise.functions.measures import (
    DEFAULT_THRESHOLDS,
    ENGINE_SENSORS,
    FAULT_SENSORS,
    Thresholds,
    averages,
)
from axlewise.functions.times import DAY, MICROS, duration_micros, add_micros
from axlewise.operators.filters import filter_engine_fault, filter_speeding
from axlewise.operators.messages import decode_events
from axlewise.operators.time_windows import tumbling_window
from axlewise.schemas import NARROW_TOPICS, TIRES
from axlewise.session import shuffle_partitions
from axlewise.sources.sinks import Output, start_output_stream
from axlewise.sources.topics import StartPosition, TopicSource
from axlewise.streaming.runs import StreamRun
from axlewise.streaming.window_totals import (
    dashboard_events,
    dashboard_rows,
    dashboard_totals,
    start_dashboard,
)

# Spark's watermark starts at the Unix epoch and drops older events. This shift moves even year 1 past the epoch.
EVENT_TIME_SHIFT_MICROS = 720_000 * DAY * MICROS


@dataclass(frozen=True)
class Windows:
    """The window duration and the watermark delay for late readings."""

    size: str = "10 seconds"
    delay: str = "5 seconds"

    def aggregate(self, events: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
        """Aggregate ``events`` with ``agg_exprs``, returning one row per window."""
        aligned_shift = EVENT_TIME_SHIFT_MICROS + F.pmod(
            F.lit(-EVENT_TIME_SHIFT_MICROS), duration_micros(self.size)
        )
        windows = tumbling_window(
            with_event_watermark(events, self.delay, aligned_shift),
            self.size,
            agg_exprs,
        )
        return windows.withColumns(
            {
                name: add_micros(name, -aligned_shift)
                for name in ("window_start", "window_end")
            }
        )


SHORT_WINDOWS = Windows()
LONG_WINDOWS = Windows("10 minutes", "11 minutes")


def with_event_watermark(
    events: DataFrame, delay: str, shift_micros: Column | int = EVENT_TIME_SHIFT_MICROS
) -> DataFrame:
    """Add a watermark so that Spark closes windows and evicts state ``delay`` behind the maximum event time.

    ``timestamp`` is shifted forward by ``shift_micros``, which the caller must subtract from the output timestamps.
    """
    return events.withColumn(
        "timestamp", add_micros("timestamp", shift_micros)
    ).withWatermark("timestamp", delay)


def car_averages(messages: DataFrame, windows: Windows = SHORT_WINDOWS) -> DataFrame:
    """Compute the mean engine temperature, battery voltage and tire pressures per window."""
    sensors = (*ENGINE_SENSORS, *TIRES)
    return windows.aggregate(decode_events(messages, sensors), averages(sensors))


def engine_averages(messages: DataFrame, windows: Windows = SHORT_WINDOWS) -> DataFrame:
    """Compute the mean engine temperature and battery voltage per window."""
    return windows.aggregate(
        decode_events(messages, ENGINE_SENSORS), averages(ENGINE_SENSORS)
    )


def speeding_count(
    messages: DataFrame,
    windows: Windows = SHORT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count the speeding readings per window."""
    speeding_events = filter_speeding(
        decode_events(messages, ["speed", "fuel_level"]), thresholds
    )
    return windows.aggregate(speeding_events, [F.count("*").alias("count")])


def fault_averages(
    messages: DataFrame,
    windows: Windows = SHORT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the mean speed, fuel level and tire pressures of engine-fault readings per window."""
    fault_events = filter_engine_fault(
        decode_events(messages, [*FAULT_SENSORS, "engine_status"]), thresholds
    )
    return windows.aggregate(fault_events, averages(FAULT_SENSORS))


def reading_counts(messages: DataFrame, windows: Windows = SHORT_WINDOWS) -> DataFrame:
    """Count the readings per window."""
    return windows.aggregate(
        decode_events(messages, []), [F.count("*").alias("readings")]
    )


def fleet_dashboard(
    car: DataFrame,
    general: DataFrame,
    diagnostics: DataFrame,
    windows: Windows = SHORT_WINDOWS,
) -> DataFrame:
    """Compute all four statistics from their respective topics, with one row per window, including open windows."""
    return dashboard_rows(
        dashboard_totals(dashboard_events(car, general, diagnostics), windows.size)
    )


@dataclass(frozen=True)
class Consumer:
    """A windowed aggregation with its source topics and output mode.

    In ``complete`` mode windows never close, so no late data is dropped but state grows without bound.
    """

    statistic: Callable[..., DataFrame]
    topics: tuple[str, ...]
    windows: Windows = SHORT_WINDOWS
    mode: str = "append"

    def start(
        self,
        source: TopicSource,
        output: Output,
        run: StreamRun,
        start: StartPosition = "earliest",
    ) -> StreamingQuery:
        """Subscribe to the topics and start writing results to ``output``."""
        streams = [
            source.subscribe(topic, start, run.checkpoint) for topic in self.topics
        ]
        return self._emit(streams, output, run)

    def _emit(
        self, streams: Sequence[DataFrame], output: Output, run: StreamRun
    ) -> StreamingQuery:
        return start_window_output(
            self.statistic(*streams, self.windows), output, run, self.mode
        )


class Dashboard(Consumer):
    """A consumer of the three narrow topics. A window closes once the slowest topic's watermark has passed it."""

    def _emit(
        self, streams: Sequence[DataFrame], output: Output, run: StreamRun
    ) -> StreamingQuery:
        if self.mode == "complete":
            return super()._emit(streams, output, run)
        return start_dashboard(
            dashboard_events(*streams),
            self.windows.size,
            self.windows.delay,
            output,
            run,
        )


CONSUMERS: Mapping[str, Consumer] = {
    "car": Consumer(car_averages, ("aggregation_car",)),
    "engine": Consumer(engine_averages, ("aggregation_engine",)),
    "general": Consumer(speeding_count, ("aggregation_general",), mode="complete"),
    "diagnostics": Consumer(fault_averages, ("diagnostics",)),
    "long": Consumer(car_averages, ("database",), LONG_WINDOWS),
    "dashboard": Dashboard(fleet_dashboard, NARROW_TOPICS),
}


def start_window_output(
    df: DataFrame, output: Output, run: StreamRun, mode: str = "append"
) -> StreamingQuery:
    """Start writing a streaming result that has one row per window."""
    return start_output_stream(df, output, _limit_state_partitions(run), mode)


def _limit_state_partitions(run: StreamRun) -> StreamRun:
    """Cap the number of state partitions. Tasks shuffle only one row per window, and each partition adds file I/O."""
    spark = run.checkpoint.spark
    num_partitions = min(
        shuffle_partitions(spark), max(2, spark.sparkContext.defaultParallelism // 8)
    )
    return run.with_defaults({"spark.sql.shuffle.partitions": num_partitions})
