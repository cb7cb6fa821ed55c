"""Tests for windowed streaming consumers across micro-batches and restarts."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from axlewise.plans import live, sql, windows
from axlewise.sources.sinks import Output, read_output
from axlewise.sources.tables import Table
from axlewise.sources.topics import RecordedTopics
from axlewise.streaming.consumers import CONSUMERS, Consumer, Windows, reading_counts
from axlewise.streaming.runs import StreamRun
from axlewise.streaming.window_totals import SlidingAverages
from tests.helpers import (
    Inbox,
    query_duckdb,
    timestamp_at,
    delete_last_checkpoint_commit,
    payload,
    collect_sorted_tuples,
)


class ConsumerHarness:
    """Test harness that restarts a consumer from its checkpoint for each batch of messages."""

    def __init__(self, folder, name):
        self.folder = folder
        self.consumer = CONSUMERS[name]
        self.inbox = Inbox(folder.spark, (folder / "inbox").path)
        self.run = StreamRun(folder / "checkpoint")

    def emitted_after(self, *payloads, topic=None):
        self.inbox.deliver(*payloads, topic=topic or self.consumer.topics[0])
        spark = self.folder.spark
        output = Output((self.folder / "output").path)
        self.query = self.consumer.start(
            RecordedTopics(spark, str(self.inbox.path)), output, self.run
        )
        self.query.awaitTermination()
        return read_output(spark, output)


def test_window_is_emitted_once_after_watermark_and_evicted_from_state(folder):
    harness = ConsumerHarness(folder, "engine")
    columns = ("window_start", "avg_engine_temperature")
    assert (
        harness.emitted_after(payload(1, engine_temperature=10), payload(14)).count()
        == 0
    )
    first_window_df = harness.emitted_after(
        payload(9, engine_temperature=20), payload(15)
    )
    assert collect_sorted_tuples(first_window_df, *columns) == [(timestamp_at(0), 15.0)]
    delete_last_checkpoint_commit(harness.run)
    recovered_df = harness.emitted_after(payload(2, engine_temperature=99), payload(60))
    assert collect_sorted_tuples(recovered_df, *columns) == [
        (timestamp_at(0), 15.0),
        (timestamp_at(10), 80.0),
    ]
    assert harness.query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_only_fault_readings_advance_diagnostics_watermark(folder):
    harness = ConsumerHarness(folder, "diagnostics")
    assert (
        harness.emitted_after(payload(1, engine_status="NOT OK"), payload(50)).count()
        == 0
    )
    assert collect_sorted_tuples(
        harness.emitted_after(payload(15, engine_status="NOT OK")), "window_start"
    ) == [(timestamp_at(0),)]


def test_complete_mode_counts_late_readings_and_recovers_from_crash(folder):
    harness = ConsumerHarness(folder, "general")
    harness.emitted_after(
        payload(1, speed=101), payload(900, speed=101), payload(2, speed=100)
    )
    delete_last_checkpoint_commit(harness.run)
    counts_df = harness.emitted_after(payload(3, speed=101))
    assert collect_sorted_tuples(counts_df, "window_start", "count") == [
        (timestamp_at(0), 2),
        (timestamp_at(900), 1),
    ]


def test_dashboard_uses_minimum_watermark_across_topics(folder):
    harness = ConsumerHarness(folder, "dashboard")
    harness.inbox.deliver(
        payload(1, speed=120), payload(99), topic="aggregation_general"
    )
    harness.inbox.deliver(
        payload(2, speed=130, engine_status="NOT OK"), topic="diagnostics"
    )
    assert (
        harness.emitted_after(payload(3), payload(99), topic="aggregation_car").count()
        == 0
    )
    dashboard_df = harness.emitted_after(payload(15), topic="diagnostics")
    columns = "window_start", "speed_fuel_count", "avg_speed", "avg_engine_temperature"
    assert collect_sorted_tuples(dashboard_df, *columns) == [
        (timestamp_at(0), 1, 130.0, 80.0)
    ]
    delete_last_checkpoint_commit(harness.run)
    dashboard_df = harness.emitted_after(
        payload(4, engine_status="NOT OK"), payload(25), topic="diagnostics"
    )
    assert collect_sorted_tuples(dashboard_df, *columns) == [
        (timestamp_at(0), 1, 130.0, 80.0),
        (timestamp_at(10), 0, None, None),
    ]


def test_batch_rewrites_only_affected_sliding_windows(spark, folder):
    inbox = Inbox(spark, (folder / "inbox").path)
    averages = SlidingAverages(folder / "windows")
    for second, temperature in [(0, 10), (50, 30)]:
        inbox.deliver(payload(second, engine_temperature=temperature))
        averages.follow(
            inbox.stream(), StreamRun(folder / "checkpoint")
        ).awaitTermination()
    updated_df = averages.read().where(F.col("readings") > 1)
    assert collect_sorted_tuples(
        updated_df, "window_start", "avg_engine_temperature"
    ) == [(timestamp_at(0), 20.0)]
    assert (averages.read().count(), Table(folder / "windows").read().count()) == (
        11,
        12,
    )


def test_sliding_windows_are_independent_of_batch_boundaries(spark, folder):
    batches = [
        [payload(0, battery_voltage=None), payload(timestamp="2099-01-01 00:00:00")],
        [payload(7 * 3600 + 5), payload(timestamp="1969-12-31 19:00:00")],
        [payload(5, engine_temperature=100, battery_voltage=9)],
    ]
    results = []
    for scenario, scenario_batches in (
        ("apart", batches),
        ("together", [sum(batches, [])]),
    ):
        inbox = Inbox(spark, (folder / scenario / "inbox").path)
        run = StreamRun(folder / scenario / "checkpoint")
        for payloads in scenario_batches:
            inbox.deliver(*payloads)
            SlidingAverages(folder / scenario).follow(
                inbox.stream(), run
            ).awaitTermination()
            delete_last_checkpoint_commit(run)
        results.append(collect_sorted_tuples(SlidingAverages(folder / scenario).read()))
    assert results[0] == results[1] and sum(row[2] for row in results[0]) == 6 * 5
    assert (timestamp_at(0), timestamp_at(60), 2, 90.0, 100.0, 9.0, 9.0) in results[0]


@pytest.mark.parametrize(
    ("job", "topics", "column"),
    [
        (windows.stream_car_averages, "aggregation_car", "window_start"),
        (windows.stream_engine_averages, "aggregation_engine", "window_start"),
        (windows.stream_fault_averages, "diagnostics", "window_start"),
        (windows.stream_long_averages, "database", "window_start"),
        (windows.tumbling_window, "database", "window_start"),
        (windows.event_watermark, "aggregation_car", "window_start"),
        (
            windows.stream_fleet_dashboard,
            "aggregation_car aggregation_general diagnostics",
            "window_start",
        ),
        (live.stream_trip_sessions, "database", "started_at"),
    ],
)
def test_pre_epoch_readings_are_retained(spark, tmp_path, job, topics, column):
    event_times = ["0001-01-01 00:00:00", "1969-12-31 19:00:00", "9999-12-31 23:59:59"]
    inbox = Inbox(spark, tmp_path / "topic_messages.parquet")
    for topic in topics.split():
        inbox.deliver(
            *(
                payload(timestamp=event_time, engine_status="NOT OK")
                for event_time in event_times
            ),
            topic=topic,
        )
    expected = [
        (datetime.fromisoformat(event_time).replace(tzinfo=UTC),)
        for event_time in event_times[:2]
    ]
    assert collect_sorted_tuples(job(spark, str(tmp_path)), column) == expected


def test_windows_of_any_duration_align_to_epoch(folder):
    harness = ConsumerHarness(folder, "long")
    harness.consumer = Consumer(
        reading_counts, ("database",), Windows("7 minutes", "0 seconds")
    )
    counts_df = harness.emitted_after(
        payload(timestamp="1969-12-31 23:59:59"), payload(0)
    )
    assert collect_sorted_tuples(counts_df) == [
        (
            datetime(1969, 12, 31, 23, 53, tzinfo=UTC),
            datetime(1970, 1, 1, tzinfo=UTC),
            1,
        )
    ]


def test_replay_drops_only_events_arriving_after_window_closes(spark, data_dir):
    query = f"SELECT arrived_at, timestamp FROM {sql.load_statement('events')} WHERE topic = 'aggregation_car'"
    events = query_duckdb(data_dir, query)
    first_arrival = min(events)[0]
    last_arrival = max(events)[0]
    counts, watermark = Counter(), timestamp_at(-(10**9))
    for batch_index in range(6):
        event_times = [
            event_time
            for arrival, event_time in events
            if min((arrival - first_arrival) * 6 // (last_arrival - first_arrival), 5)
            == batch_index
        ]
        window_ends = [
            event_time + timedelta(seconds=10 - event_time.second % 10)
            for event_time in event_times
        ]
        counts.update(
            window_end for window_end in window_ends if window_end > watermark
        )
        watermark = max(
            [
                watermark,
                *(event_time - timedelta(seconds=5) for event_time in event_times),
            ]
        )
    assert counts.total() < len(events)
    emitted = collect_sorted_tuples(
        windows.event_watermark(spark, data_dir), "window_end", "readings"
    )
    assert emitted == sorted(
        (window_end, count)
        for window_end, count in counts.items()
        if window_end <= watermark
    )
