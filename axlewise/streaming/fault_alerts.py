"""Raise alerts for vehicles that report consecutive faults, and clear them on recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewise.functions.measures import (
    has_known_status,
    has_vehicle_and_timestamp,
    is_fault,
)
from axlewise.operators.keyed import lookup_join
from axlewise.operators.messages import decode_events
from axlewise.operators.sequences import Sequences, previous_non_null, running_sum
from axlewise.schemas import MESSAGE_KEY
from axlewise.sources.files import Location, cached
from axlewise.sources.tables import KeyedTable, Table
from axlewise.streaming.runs import StreamRun, has_committed_batch

_ARRIVAL_ORDER = ("arrived_at", *MESSAGE_KEY)
_ALERT_SOURCE_COLUMNS = (*MESSAGE_KEY, "vehicle_id", "timestamp")


class FaultAlerts:
    """Emit ``raised`` when a vehicle reaches ``fault_threshold`` consecutive faults, and ``cleared`` when next healthy.

    Messages are evaluated in arrival order. Spark's per-key state would send all of a vehicle's messages to a
    single task for sorting. Instead, each micro-batch runs as a batch job over `Sequences`, and a state table
    persists each vehicle's fault streak between micro-batches.
    """

    def __init__(self, location: Location, fault_threshold: int = 3):
        self._alerts = Table(location / "alerts")
        self._streaks = KeyedTable(
            location / "streaks", ["vehicle_id"], ["turn", *_ARRIVAL_ORDER]
        )
        self._faults_in_a_row = fault_threshold

    def follow(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a streaming query that generates alerts from the full topic's messages."""
        events = decode_events(messages, ["vehicle_id", "engine_status"]).where(
            has_vehicle_and_timestamp() & has_known_status()
        )
        self._alerts.declare(
            events.select(*_ALERT_SOURCE_COLUMNS, F.lit("").alias("alert")).schema
        )
        return run.for_each(events, self._take)

    def read(self) -> DataFrame:
        """Return all alerts so far, each with the key of the message that triggered it."""
        return self._alerts.read()

    def _take(self, batch_df: DataFrame, delivery: str) -> None:
        """Process a micro-batch. Streaks are committed last so that a retry after a crash sees the same state."""
        if has_committed_batch(self._streaks, delivery):
            return
        streak_before = F.col("streak_before")
        alert = F.when(
            is_fault() & (streak_before == self._faults_in_a_row - 1), "raised"
        ).when(~is_fault() & (streak_before >= self._faults_in_a_row), "cleared")
        streak = F.when(is_fault(), streak_before + 1).otherwise(0)
        version = self._streaks.progress().get("turn", 0) + 1
        with cached(batch_df), cached(self._with_streaks(batch_df)) as events:
            if not has_committed_batch(self._alerts, delivery):
                self._alerts.append(
                    events.select(
                        *_ALERT_SOURCE_COLUMNS, alert.alias("alert")
                    ).dropna(),
                    delivery=delivery,
                )
            streaks = events.select(
                "vehicle_id",
                *_ARRIVAL_ORDER,
                F.lit(version).alias("turn"),
                streak.alias("streak")
            )
            self._streaks.upsert(streaks, delivery=delivery, turn=version)

    def _with_streaks(self, batch_df: DataFrame) -> DataFrame:
        """Add ``streak_before``: the vehicle's consecutive fault count immediately before each message."""
        fault_flag = is_fault().cast("long")
        events = (
            Sequences.of(batch_df, ["vehicle_id"], _ARRIVAL_ORDER)
            .scan(faults=running_sum(fault_flag))
            .scan(
                faults_when_healthy=previous_non_null(
                    F.when(~is_fault(), F.col("faults"))
                )
            )
            .rows
        )
        initial_streak = F.lit(0)
        if self._streaks.exists():
            active_streaks = (
                self._streaks.read(among=batch_df)
                .where(F.col("streak") > 0)
                .select("vehicle_id", "streak")
            )
            events = lookup_join(events, active_streaks, ["vehicle_id"], "left")
            initial_streak = F.coalesce("streak", F.lit(0))
        return events.withColumn(
            "streak_before",
            F.col("faults")
            - fault_flag
            - F.coalesce("faults_when_healthy", -initial_streak),
        )
