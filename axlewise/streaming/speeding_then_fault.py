"""Detect engine faults that occur shortly after speeding, regardless of message arrival order."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewise.functions.measures import has_vehicle_and_timestamp, is_fault, is_speeding
from axlewise.functions.numbers import floor_div
from axlewise.functions.times import DAY
from axlewise.operators.keyed import lookup_join
from axlewise.operators.messages import decode_events
from axlewise.operators.time_windows import (
    is_within,
    with_trailing_aggregates,
    time_ranges,
)
from axlewise.schemas import MESSAGE_KEY
from axlewise.sources.files import Location, cached
from axlewise.sources.tables import KeyedTable, Table
from axlewise.streaming.runs import StreamRun, has_committed_batch

_VEHICLE_TIME_KEY = ("vehicle_id", "timestamp")


class SpeedingThenFault:
    """Maintains one row per fault whose vehicle was speeding in the preceding ``within_seconds``.

    A stream-stream join would produce every pair of fault and speeding reading, and delay the latest faults.
    Instead, all events are stored in a table partitioned by day. Each micro-batch reads only the time ranges around
    its own events, however late or early they are, and upserts the faults that it can affect.
    """

    def __init__(self, location: Location, within_seconds: int = 60):
        self._events = Table(location / "events", partition_by=["day"])
        # Updates can only add speeding readings, so the highest count marks the latest version.
        self._matches = KeyedTable(
            location / "matches", MESSAGE_KEY, ["speeding_readings"]
        )
        self._within = within_seconds

    def follow(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start consuming messages from the full topic."""
        events = (
            decode_events(
                messages, ["vehicle_id", "speed", "fuel_level", "engine_status"]
            )
            .where(has_vehicle_and_timestamp() & (is_fault() | is_speeding()))
            .withColumns(
                {
                    "is_fault": is_fault(),
                    "excess_speed": F.when(is_speeding(), F.col("speed")),
                }
            )
            .select(*MESSAGE_KEY, *_VEHICLE_TIME_KEY, "is_fault", "excess_speed")
        )
        self._matches.declare(faults_after_speeding(events, self._within).schema)
        return run.for_each(events, self._take)

    def read(self) -> DataFrame:
        """Return the faults matched so far, each with a summary of the preceding speeding readings."""
        return self._matches.read()

    def _take(self, batch_df: DataFrame, batch_id: str) -> None:
        if has_committed_batch(self._matches, batch_id):
            return
        with cached(batch_df):
            if not has_committed_batch(self._events, batch_id):
                events_with_day = batch_df.withColumn(
                    "day", floor_div(F.unix_seconds("timestamp"), DAY)
                )
                self._events.append(events_with_day, delivery=batch_id)
            matches = faults_after_speeding(self._events_around(batch_df), self._within)
            self._matches.upsert(matches, delivery=batch_id)

    def _events_around(self, batch_df: DataFrame) -> DataFrame:
        """Return the faults that ``batch_df`` can affect, with all speeding readings in their lookback windows.

        Earlier faults may be included with an incomplete lookback window, so they never supersede their stored version.
        """
        epoch_seconds = F.unix_seconds("timestamp")
        ranges = time_ranges(batch_df, self._within)
        partition_filter = reduce(
            or_,
            [F.col("day").between(start // DAY, stop // DAY) for start, stop in ranges],
            F.lit(False),
        )
        time_bounds = batch_df.groupBy("vehicle_id").agg(
            F.min(epoch_seconds).alias("first"), F.max(epoch_seconds).alias("last")
        )
        return (
            lookup_join(
                self._events.read().where(partition_filter & is_within(ranges)),
                time_bounds,
                ["vehicle_id"],
            )
            .where(
                epoch_seconds.between(
                    F.col("first") - self._within, F.col("last") + self._within
                )
            )
            .select(*batch_df.columns)
            .distinct()
        )


def faults_after_speeding(events: DataFrame, within_seconds: int) -> DataFrame:
    """For each fault in ``events``, summarize the speeding readings in the preceding ``within_seconds``."""
    per_timestamp = events.groupBy(*_VEHICLE_TIME_KEY).agg(
        F.count("excess_speed").alias("speeding"),
        F.max("excess_speed").alias("top_speed"),
        F.bool_or("is_fault").alias("has_fault"),
    )
    sums = {"speeding_readings": F.col("speeding")}
    maxima = {
        "max_speed": F.col("top_speed"),
        "last_speeding_at": F.when(F.col("speeding") > 0, F.col("timestamp")),
    }
    is_match = F.col("has_fault") & (F.col("speeding_readings") > 0)
    matches = with_trailing_aggregates(
        per_timestamp, within_seconds, sums, maxima
    ).where(is_match)
    return lookup_join(events.where("is_fault"), matches, _VEHICLE_TIME_KEY).select(
        *MESSAGE_KEY, *_VEHICLE_TIME_KEY, *sums, *maxima
    )
