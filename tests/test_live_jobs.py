"""Tests for streaming jobs across micro-batches, restarts and crashes. Malformed payloads are intentional."""

import json
import random
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from axlewise.plans import live, sql
from axlewise.sources.sinks import Output, read_output
from axlewise.sources.tables import KeyedTable, Table
from axlewise.streaming.chatty_vehicles import HeavyHitterVehicles
from axlewise.streaming.fault_alerts import FaultAlerts
from axlewise.streaming.repeats import start_deduplication
from axlewise.streaming.runs import StreamRun
from axlewise.streaming.speeding_then_fault import SpeedingThenFault
from axlewise.streaming.trip_sessions import start_trip_sessions
from axlewise.streaming.upserts import RefundLedger, VehicleState
from tests.helpers import (
    DOCUMENT_SCHEMA,
    Inbox,
    query_duckdb,
    assert_matches_sql,
    timestamp_at,
    delete_last_checkpoint_commit,
    payload,
    make_reading,
    make_readings_df,
    collect_sorted_tuples,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def run(folder):
    return StreamRun(folder / "checkpoint")


def fault_payload(second, **fields):
    return payload(second, engine_status="NOT OK", **fields)


def test_ingest_stores_entire_topic_with_contiguous_ids(spark, data_dir, folder):
    ingested_df = live.stream_ingest(spark, data_dir, folder.path)
    from_clause = f"FROM {sql.load_statement('messages')} WHERE topic = 'database'"
    select_list = f"partition_no, offset_no, {sql.load_statement('fields')}"
    assert_matches_sql(
        ingested_df.drop("id"),
        data_dir,
        f"SELECT {select_list} {from_clause} AND NOT malformed",
    )
    quarantined_df = (
        Table(folder / "quarantine").read().select("partition_no", "offset_no")
    )
    assert_matches_sql(
        quarantined_df,
        data_dir,
        f"SELECT partition_no, offset_no {from_clause} AND malformed",
    )
    assert collect_sorted_tuples(ingested_df, "id") == [
        (i + 1,) for i in range(ingested_df.count())
    ]


def test_end_to_end_pipeline_is_idempotent(spark, data_root, folder):
    data_dir = str(data_root / "sf0.001")
    live.telemetry_end_to_end(spark, data_dir, folder.path)
    for job in ("publisher", "ingest", "general", "car"):
        delete_last_checkpoint_commit(StreamRun(folder / "checkpoints").of(job))
    summary_df = live.telemetry_end_to_end(spark, data_dir, folder.path)
    assert_matches_sql(summary_df, data_dir, sql.load_statement("telemetry_end_to_end"))


def test_end_to_end_pipeline_keeps_pre_epoch_readings(spark, tmp_path):
    pre_epoch = datetime(1969, 12, 31, 19, tzinfo=UTC)
    raw_df = make_readings_df(
        spark,
        [
            make_reading(timestamp=time, speed=120.0, engine_status="NOT OK")
            for time in (pre_epoch, timestamp_at(0))
        ],
    )
    raw_df.write.parquet(str(tmp_path / "sensor_readings.parquet"))
    windows = collect_sorted_tuples(
        live.telemetry_end_to_end(spark, str(tmp_path)), "job", "window_start"
    )
    assert [job for job, start in windows if start == pre_epoch] == [
        "car",
        "diagnostics",
        "general",
    ]


def test_deduplicates_across_restarts_and_evicts_expired_state(folder, inbox, run):
    table = Table(folder / "table")
    reordered = json.dumps(
        dict(reversed(json.loads(payload(1, speed=None)).items())) | {"extra": 1}
    ).encode()
    for payloads in (
        [payload(1, speed=None)] * 2,
        [reordered, payload(1), payload(500)],
        [payload(1), payload(500)],
    ):
        inbox.deliver(*payloads, arrival=500)
        query = start_deduplication(inbox.stream(), table, run, memory="1 minute")
        query.awaitTermination()
    assert collect_sorted_tuples(table.read(), "timestamp", "speed") == [
        (timestamp_at(1), 50.0),
        (timestamp_at(500), 50.0),
        (timestamp_at(1), None),
    ]
    # The state store retains only the latest reading and the broker's latest minute.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_future_timestamp_does_not_cause_other_readings_to_be_dropped(
    folder, inbox, run
):
    table = Table(folder / "table")
    future_payload = payload(timestamp="2099-01-01 00:00:00")
    for second in range(3):
        inbox.deliver(future_payload, payload(second))
        start_deduplication(inbox.stream(), table, run).awaitTermination()
    assert table.read().count() == 4


def test_deduplication_handles_epoch_and_pre_epoch_timestamps(folder, inbox, run):
    table = Table(folder / "table")
    inbox.deliver(
        *[payload(timestamp="1970-01-01 00:00:00")] * 2,
        payload(timestamp="1969-12-31 19:00:00"),
    )
    start_deduplication(inbox.stream(), table, run).awaitTermination()
    assert table.read().count() == 2


def test_trip_session_resumes_after_restart_and_closes_at_watermark_boundary(
    spark, folder, inbox, run
):
    output = Output((folder / "trips").path)
    emitted = []
    for payloads in (
        [payload(0)],
        [fault_payload(300), payload(604, vehicle_id="2")],
        [payload(601), payload(605, vehicle_id="2")],
    ):
        inbox.deliver(*payloads)
        start_trip_sessions(inbox.stream(), output, run).awaitTermination()
        emitted.append(collect_sorted_tuples(read_output(spark, output)))
    assert emitted == [
        [],
        [],
        [("0001", timestamp_at(0), timestamp_at(300), 2, 0, 1, 50.0)],
    ]


def test_late_message_does_not_overwrite_newer_vehicle_state(spark, folder, inbox, run):
    seed_df = make_readings_df(
        spark,
        [
            make_reading(10, vehicle_id=vehicle, odometer=i)
            for i, vehicle in enumerate("aabc")
        ],
    )
    for payloads in (
        [
            payload(10, vehicle_id="b", odometer=7),
            payload(30, vehicle_id="c", odometer=None),
        ],
        [
            payload(9, vehicle_id="a"),
            payload(20, vehicle_id="c"),
            payload(99, vehicle_id=None),
        ],
    ):
        inbox.deliver(*payloads)
        state = VehicleState(folder / "state")
        state.seed(seed_df)
        state.follow(inbox.stream(), run).awaitTermination()
    latest = collect_sorted_tuples(state.read(), "vehicle_id", "odometer", "origin")
    assert latest == [("a", 1, "table"), ("b", 7, "topic"), ("c", None, "topic")]


def test_refund_upsert_keeps_latest_document_regardless_of_delivery_order(
    spark, folder, run
):
    inbox = Inbox(spark, (folder / "inbox").path, DOCUMENT_SCHEMA)
    ledger = RefundLedger(folder / "ledger")
    schema = "refund_id long, transaction_id long, reason string, amount_refunded decimal(10,2), refund_date timestamp"
    ledger.seed(
        spark.createDataFrame(
            [(key, 1, "old", Decimal(1), None) for key in (1, 2, 2)], schema
        )
    )
    newer_doc = {
        "document_no": 1,
        "received_at": timestamp_at(9),
        "body": '{"refund_id": "01", "reason": "new"}',
    }
    older_doc = {
        "document_no": 2,
        "received_at": timestamp_at(5),
        "body": '{"refund_id": "1", "reason": "stale"}',
    }
    invalid_id_doc = {
        "document_no": 3,
        "received_at": timestamp_at(5),
        "body": '{"refund_id": "pending"}',
    }
    for documents in ([newer_doc, invalid_id_doc], [older_doc, invalid_id_doc]):
        inbox.deliver_rows(documents)
        ledger.follow(inbox.stream(), run).awaitTermination()
    refunds = collect_sorted_tuples(
        ledger.read(), "refund_id", "reason", "transaction_id", "document_no"
    )
    assert set(refunds) == {(1, "new", None, 1), (2, "old", 1, None)}
    assert collect_sorted_tuples(ledger.quarantine.read(), "document_no") == [(3,)]


def test_fault_streaks_persist_across_batches_and_crash_between_commits(
    folder, inbox, run, monkeypatch
):
    def simulate_crash(*_args, **_kwargs):
        raise OSError("power cut")

    alerts = FaultAlerts(folder / "alerts")
    inbox.deliver(fault_payload(0), fault_payload(1), fault_payload(1, vehicle_id="2"))
    alerts.follow(inbox.stream(), run).awaitTermination()
    inbox.deliver(
        payload(2, engine_status="?"),
        fault_payload(-50),
        fault_payload(4),
        payload(4, vehicle_id="2"),
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(KeyedTable, "upsert", simulate_crash)
        alerts.follow(inbox.stream(), run).awaitTermination()
    inbox.deliver(
        fault_payload(5),
        payload(6),
        payload(7),
        fault_payload(8, vehicle_id="2"),
        fault_payload(9, vehicle_id="2"),
    )
    alerts.follow(inbox.stream(), run).awaitTermination()
    assert collect_sorted_tuples(alerts.read(), "offset_no", "alert") == [
        (4, "raised"),
        (8, "cleared"),
    ]


@pytest.mark.parametrize("deliveries", [1, 3])
def test_speeding_fault_join_handles_late_and_out_of_order_events(
    folder, inbox, run, deliveries
):
    job = SpeedingThenFault(folder / "job")
    later_second = 7 * 3600 + 100
    batches = [
        [
            fault_payload(100),
            payload(40, speed=110),
            payload(39, speed=139),
            payload(500, speed=120),
        ],
        [
            payload(99, speed=105),
            payload(100, speed=139),
            fault_payload(560),
            fault_payload(561),
            fault_payload(later_second),
        ],
        [payload(98, speed=139), payload(later_second - 10, speed=130)],
    ]
    batches[0].append(fault_payload(0, timestamp="2099-01-01 00:00:00"))
    for payloads in batches if deliveries == 3 else [sum(batches, [])]:
        inbox.deliver(*payloads)
        job.follow(inbox.stream(), run).awaitTermination()
        delete_last_checkpoint_commit(run)
    assert collect_sorted_tuples(
        job.read(), "timestamp", "speeding_readings", "max_speed", "last_speeding_at"
    ) == [
        (timestamp_at(100), 3, 139.0, timestamp_at(99)),
        (timestamp_at(560), 1, 120.0, timestamp_at(500)),
        (timestamp_at(later_second), 1, 130.0, timestamp_at(later_second - 10)),
    ]


def test_flags_low_voltages_once_and_keeps_thresholds_across_restarts(
    spark, tmp_path, folder
):
    # With 21 readings, the threshold is the second-lowest voltage. A vehicle with only 19 has no threshold.
    history = [
        make_reading(battery_voltage=float(volts)) for volts in range(10, 31)
    ] + [make_reading(vehicle_id="2")] * 19
    make_readings_df(spark, history).write.parquet(
        str(tmp_path / "car_telemetry.parquet")
    )
    inbox = Inbox(spark, tmp_path / "topic_messages.parquet")
    for voltages in ([10.5, 11, None], [10.5]):
        inbox.deliver(
            *(payload(battery_voltage=volts) for volts in voltages),
            payload(vehicle_id="2", battery_voltage=1),
        )
        flagged_df = live.stream_battery_deviation(
            spark, str(tmp_path), (folder / "job").path
        )
        delete_last_checkpoint_commit(StreamRun(folder / "job" / "checkpoint"))
    actual = collect_sorted_tuples(
        flagged_df, "offset_no", "battery_voltage", "low_limit", "history_readings"
    )
    assert actual == [(0, 10.5, 11.0, 21), (4, 10.5, 11.0, 21)]


def test_finds_heavy_hitters_with_limited_counters(folder, inbox, run):
    rng = random.Random(1)
    job = HeavyHitterVehicles(folder / "summary", counters=20)
    exact_counts = Counter()
    for heavy_hitter in ("early", "late"):
        vehicles = [
            rng.choice([heavy_hitter, "steady", *[str(rng.random())] * 2])
            for _ in range(500)
        ]
        exact_counts.update(vehicles)
        inbox.deliver(
            *(payload(vehicle_id=vehicle) for vehicle in vehicles),
            payload(vehicle_id=None),
        )
        job.follow(inbox.stream(), run).awaitTermination()
        delete_last_checkpoint_commit(run)
    actual = collect_sorted_tuples(job.read(share=0.1))
    assert job.summary.read().count() <= 20
    assert [(vehicle, total) for vehicle, _, total in actual] == [
        ("early", 1000),
        ("late", 1000),
        ("steady", 1000),
    ]
    assert all(
        0 <= exact_counts[vehicle] - estimate <= 1000 / 20
        for vehicle, estimate, _ in actual
    )


def test_sample_heavy_hitters_match_vehicles_above_frequency_threshold(spark, data_dir):
    query = f"SELECT vehicle_id FROM {sql.load_statement('messages')} WHERE topic = 'database' AND vehicle_id IS NOT NULL"
    exact_counts = Counter(vehicle for (vehicle,) in query_duckdb(data_dir, query))
    expected = [
        (vehicle, count, exact_counts.total())
        for vehicle, count in exact_counts.items()
        if count > 0.002 * exact_counts.total()
    ]
    assert collect_sorted_tuples(
        live.approx_chatty_vehicles(spark, data_dir)
    ) == sorted(expected)
