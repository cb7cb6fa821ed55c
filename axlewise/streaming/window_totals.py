"""Windowed aggregations that store sums and counts in a table because Spark's global watermark is insufficient.

Sliding windows must never close, and the dashboard needs a per-topic watermark that persists across restarts.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewise.functions.measures import (
    ENGINE_SENSORS,
    FAULT_SENSORS,
    fleet_average_inputs,
    is_speeding,
)
from axlewise.functions.times import duration_micros, add_micros
from axlewise.operators.messages import decode_events
from axlewise.operators.time_windows import sliding_window, tumbling_window
from axlewise.schemas import NARROW_TOPICS, TOPIC_FIELDS
from axlewise.sources.files import Location, materialize
from axlewise.sources.sinks import Output, write_output_schema, write_output_part
from axlewise.sources.tables import KeyedTable, Table
from axlewise.streaming.runs import StreamRun, has_committed_batch

_WINDOW_COLUMNS = ("window_start", "window_end")
_MAX_EVENT_TIME_COLUMNS = tuple(f"{topic}_clock" for topic in NARROW_TOPICS)


class SlidingAverages:
    """Maintains engine and battery metrics over sliding windows, accepting arbitrarily late readings."""

    def __init__(
        self, location: Location, size: str = "60 seconds", slide: str = "10 seconds"
    ):
        # A window's reading count only increases, so the highest count marks the latest version.
        self._totals = KeyedTable(location, ["window_start"], ["readings"])
        self._size, self._slide = size, slide

    def follow(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start upserting the windows affected by each micro-batch."""
        aggregations = [
            F.max("engine_temperature").alias("max_engine_temperature"),
            F.min("battery_voltage").alias("min_battery_voltage"),
            F.count("*").alias("readings"),
            *_sums_and_counts(
                {f"avg_{sensor}": F.col(sensor) for sensor in ENGINE_SENSORS}
            ),
        ]

        def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
            if not has_committed_batch(self._totals, batch_id):
                batch_totals = sliding_window(
                    batch_df, self._size, self._slide, aggregations
                )
                self._totals.upsert(
                    (
                        self._revised(batch_totals)
                        if self._totals.progress()
                        else batch_totals
                    ),
                    delivery=batch_id,
                )

        events = decode_events(messages, ENGINE_SENSORS)
        self._totals.declare(
            sliding_window(events, self._size, self._slide, aggregations).schema
        )
        return run.for_each(events, upsert_batch)

    def read(self) -> DataFrame:
        """Return the current metrics for every window."""
        return self._totals.read().select(
            *_WINDOW_COLUMNS,
            "readings",
            _mean("avg_engine_temperature"),
            "max_engine_temperature",
            _mean("avg_battery_voltage"),
            "min_battery_voltage",
        )

    def _revised(self, batch_totals: DataFrame) -> DataFrame:
        batch_totals = materialize(batch_totals)
        merge_functions = {
            "max_engine_temperature": F.max,
            "min_battery_voltage": F.min,
        }
        aggregations = [
            merge_functions.get(name, F.sum)(name).alias(name)
            for name in batch_totals.columns
            if name not in _WINDOW_COLUMNS
        ]
        return (
            batch_totals.unionByName(self._totals.read(among=batch_totals))
            .groupBy(*_WINDOW_COLUMNS)
            .agg(*aggregations)
        )


def dashboard_events(
    car: DataFrame, general: DataFrame, diagnostics: DataFrame
) -> DataFrame:
    """Decode each of the three topics with its own fields and union them, so one aggregation can replace a join."""
    car_events, general_events, diagnostics_events = (
        decode_events(messages, TOPIC_FIELDS[topic]).withColumn("topic", F.lit(topic))
        for topic, messages in zip(NARROW_TOPICS, (car, general, diagnostics))
    )
    return car_events.unionByName(general_events, allowMissingColumns=True).unionByName(
        diagnostics_events, allowMissingColumns=True
    )


def dashboard_totals(events: DataFrame, size: str) -> DataFrame:
    """For each window, return every topic's maximum event time and the totals of the metrics sourced from it."""

    def when_topic(topic: str, value: Column) -> Column:
        return F.when(F.col("topic") == topic, value)

    fault_metrics = {f"avg_{sensor}" for sensor in FAULT_SENSORS}
    metric_inputs = {
        name: when_topic(
            "diagnostics" if name in fault_metrics else "aggregation_car", value
        )
        for name, value in fleet_average_inputs().items()
    }
    max_times = [
        F.max(when_topic(topic, F.unix_seconds("timestamp"))).alias(name)
        for topic, name in zip(NARROW_TOPICS, _MAX_EVENT_TIME_COLUMNS)
    ]
    speeding_count = F.count_if(when_topic("aggregation_general", is_speeding())).alias(
        "speed_fuel_count"
    )
    return tumbling_window(
        events, size, [*max_times, speeding_count, *_sums_and_counts(metric_inputs)]
    )


def dashboard_rows(totals: DataFrame) -> DataFrame:
    """Compute all four metrics for each window of `dashboard_totals`."""
    return totals.select(
        *_WINDOW_COLUMNS, "speed_fuel_count", *map(_mean, fleet_average_inputs())
    )


def start_dashboard(
    events: DataFrame, size: str, watermark_delay: str, output: Output, run: StreamRun
) -> StreamingQuery:
    """Emit each window of `dashboard_events` once, when every topic's event time is ``watermark_delay`` past its end.

    Closed windows are written first; open windows and maximum event times are then committed together by the checkpoint.
    """
    open_windows = Table(run.checkpoint / "open-windows")
    totals = dashboard_totals(events, size)
    open_windows.declare(totals.drop(*_MAX_EVENT_TIME_COLUMNS).schema)
    write_output_schema(dashboard_rows(totals), output)

    def is_closed(max_times: dict[str, int]) -> Column:
        if len(max_times) < len(_MAX_EVENT_TIME_COLUMNS):
            return F.lit(False)
        return add_micros(
            "window_end", duration_micros(watermark_delay)
        ) <= F.timestamp_seconds(F.lit(min(max_times.values())))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if has_committed_batch(open_windows, batch_id):
            return
        batch_totals = materialize(dashboard_totals(batch_df, size))
        prev_max_times = open_windows.progress().get("clocks", {})
        batch_max_times = zip(
            _MAX_EVENT_TIME_COLUMNS,
            batch_totals.agg(*map(F.max, _MAX_EVENT_TIME_COLUMNS)).first(),
        )
        max_times = prev_max_times | {
            name: max(time, prev_max_times.get(name, time))
            for name, time in batch_max_times
            if time is not None
        }
        windows = batch_totals.drop(*_MAX_EVENT_TIME_COLUMNS).where(
            ~is_closed(prev_max_times)
        )
        if prev_max_times:
            sums = [
                F.sum(name).alias(name)
                for name in windows.columns
                if name not in _WINDOW_COLUMNS
            ]
            windows = (
                windows.unionByName(open_windows.read())
                .groupBy(*_WINDOW_COLUMNS)
                .agg(*sums)
            )
        write_output_part(
            dashboard_rows(windows.where(is_closed(max_times))),
            output,
            batch_id.replace("/", "-"),
        )
        open_windows.replace(
            windows.where(~is_closed(max_times)), delivery=batch_id, clocks=max_times
        )

    return run.for_each(events, process_batch)


def _sums_and_counts(metric_inputs: Mapping[str, Column]) -> list[Column]:
    sums = [
        F.sum(value.cast("double")).alias(f"{name}_sum")
        for name, value in metric_inputs.items()
    ]
    return sums + [
        F.count(value).alias(f"{name}_count") for name, value in metric_inputs.items()
    ]


def _mean(name: str) -> Column:
    return F.try_divide(f"{name}_sum", f"{name}_count").alias(name)
