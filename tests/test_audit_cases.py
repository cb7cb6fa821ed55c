"""Tests for the shop, log and topic audits on small hand-computed cases. Malformed payloads are intentional."""

from datetime import date
from decimal import Decimal

from axlewise.operators import maintenance, run_logs, shop, topic_health
from axlewise.schemas import MESSAGE_SCHEMA
from tests.helpers import (
    timestamp_at,
    make_df,
    make_message,
    payload,
    make_reading,
    make_readings_df,
    collect_sorted_tuples,
)

SECONDS_PER_DAY = 86400
TRANSACTION_SCHEMA = "transaction_id long, payment_method string, transaction_date timestamp, order_total decimal(10,2)"
REFUND_SCHEMA = "refund_id long, transaction_id long, amount_refunded decimal(10,2)"
ITEM_SCHEMA = (
    "item_id long, transaction_id long, quantity int, unit_price decimal(10,2)"
)


def create_unambiguous_df(spark, rows, schema):
    decimal_rows = [
        [Decimal(str(value)) if isinstance(value, float) else value for value in row]
        for row in rows
    ]
    return shop.deduplicate_and_drop_conflicts(
        spark.createDataFrame(decimal_rows, schema), schema.split()[0]
    )


def create_log_df(spark, *lines):
    rows = [("a.log", line_no, line) for line_no, line in enumerate(lines, 1)]
    return spark.createDataFrame(
        rows, "log_file string, line_no long, line_text string"
    )


def test_key_audit_avoids_join_fanout_and_allows_null_foreign_keys(spark):
    tables = {
        "shop_customers": spark.createDataFrame(
            [(1,), (1,), (None,)], "customer_id long"
        ),
        "shop_transactions": spark.createDataFrame(
            [(5, 1), (6, None), (7, 2), (7, 2)], "transaction_id long, customer_id long"
        ),
        "shop_refunds": spark.createDataFrame(
            [(None, 9), (None, 7)], "refund_id long, transaction_id long"
        ),
        "shop_items": spark.createDataFrame(
            [(1, 5)], "item_id long, transaction_id long"
        ),
    }
    assert set(collect_sorted_tuples(shop.key_violations(tables))) == {
        ("shop_customers", "duplicate_key", 1, 2),
        ("shop_customers", "null_key", None, 1),
        ("shop_transactions", "duplicate_key", 7, 2),
        ("shop_transactions", "orphan", 2, 2),
        ("shop_refunds", "null_key", None, 2),
        ("shop_refunds", "orphan", 9, 1),
    }


def test_amount_audit_flags_one_cent_discrepancy_but_allows_full_refund(spark):
    transactions = create_unambiguous_df(
        spark,
        [
            (key, "card", timestamp_at(0), total)
            for key, total in enumerate([9.0, 9.0, 0.01, None])
        ],
        TRANSACTION_SCHEMA,
    )
    items = create_unambiguous_df(
        spark,
        [
            (1, 0, 2, 5.0),
            (1, 0, 2, 5.0),
            (2, 0, -1, 1.0),
            (3, 1, 1, 9.0),
            (4, 1, None, 1.0),
        ],
        ITEM_SCHEMA,
    )
    refunds = create_unambiguous_df(
        spark,
        [(1, 0, 9.0), (2, 1, 4.0), (3, 1, 5.01), (4, 0, 1.0), (4, 0, 2.0), (5, 3, 1.0)],
        REFUND_SCHEMA,
    )
    assert collect_sorted_tuples(
        shop.transaction_amount_audit(transactions, refunds, items)
    ) == [
        (1, 9, 9, Decimal("9.01"), False, True),
        (2, Decimal("0.01"), 0, 0, True, False),
    ]


def test_sale_with_multiple_refunds_counts_once_in_its_utc_month(spark):
    sales = [
        (1, "card", timestamp_at(-3 * SECONDS_PER_DAY), 30.0),
        (2, "card", timestamp_at(0), 10.0),
        (3, "card", timestamp_at(-3 * SECONDS_PER_DAY - 1), 0.0),
        (4, None, None, 5.0),
    ]
    refunds = create_unambiguous_df(
        spark, [(1, 1, 4.0), (2, 1, 6.0), (3, 3, None), (4, 99, 1.0)], REFUND_SCHEMA
    )
    assert set(
        collect_sorted_tuples(
            shop.monthly_refund_rates(
                create_unambiguous_df(spark, sales, TRANSACTION_SCHEMA), refunds
            )
        )
    ) == {
        (date(2024, 3, 1), "card", 2, 1, 40, 10, 0.25),
        (date(2024, 2, 1), "card", 1, 1, 0, 0, None),
        (None, None, 1, 0, 5, 0, 0.0),
    }


def test_parses_only_well_formed_timing_lines(spark):
    log_df = create_log_df(
        spark,
        " batch # 3, time: 2.1e-05 s ",
        "a.py: 1sfull DB , time: 12.5 s",
        "some_job.py: 0s",
        "Batch # 3, time: 1 s",
        "batch # 3, time: -1 s",
        "ran a.py: 1 s",
        "",
    )
    assert set(
        collect_sorted_tuples(run_logs.parse_run_log(log_df).drop("log_file"))
    ) == {
        (1, "chunk", 3, None, 0.000021),
        (2, "full_table", None, None, 12.5),
        (3, "script", None, "some_job.py", 0.0),
    }


def test_new_run_begins_at_file_start_and_each_chunk_zero(spark):
    timings = [(4, 3), (5, 1), (5, 2), (0, 0), (0, 1.5)]
    log_df = create_log_df(
        spark,
        "warning",
        *(f"batch # {index}, time: {seconds} s" for index, seconds in timings),
    )
    assert set(
        collect_sorted_tuples(run_logs.run_timings(log_df).drop("log_file"))
    ) == {
        (2, 3, 6.0, 3.0, 1.5, 150.0),
        (5, 1, 0.0, 0.0, None, None),
        (6, 1, 1.5, 1.5, None, 200.0),
    }


def test_throughput_summary_matches_recorded_run(spark):
    # Chunk durations in seconds from a recorded run, to six decimal places.
    durations = [
        2.535635,
        0.968514,
        0.846408,
        0.739955,
        0.643515,
        0.689642,
        0.625408,
        0.529010,
        0.617192,
    ]
    log_df = create_log_df(
        spark,
        *(
            f"batch # {index}, time: {seconds} s"
            for index, seconds in enumerate(durations)
        ),
    )
    assert collect_sorted_tuples(run_logs.throughput_summary(log_df)) == [
        (9, 0.9106, 402.44)
    ]


def test_topic_reconciliation_matches_duplicates_one_to_one(spark):
    general_payloads = [
        payload(59, speed=None),
        payload(59, speed=1),
        payload(60),
        b"{",
    ]
    messages = [
        make_message(offset, payload(59, speed=None, vehicle_id=str(offset)))
        for offset in range(3)
    ]
    messages += [
        make_message(offset, body, "aggregation_general")
        for offset, body in enumerate(general_payloads)
    ]
    assert collect_sorted_tuples(
        topic_health.topic_reconciliation(make_df(spark, messages, MESSAGE_SCHEMA))
    ) == [
        ("aggregation_car", timestamp_at(0), 3, 0, 3, 0),
        ("aggregation_general", timestamp_at(0), 3, 2, 2, 1),
        ("aggregation_general", timestamp_at(60), 0, 1, 0, 1),
        ("diagnostics", timestamp_at(0), 3, 0, 3, 0),
    ]


def test_detects_offset_gaps_per_partition(spark):
    messages = [
        *(make_message(offset, None) for offset in (5, 6, 8, 12)),
        make_message(7, b"", partition=1),
        make_message(9, b"", "other"),
    ]
    assert collect_sorted_tuples(
        topic_health.offset_gaps(make_df(spark, messages, MESSAGE_SCHEMA))
    ) == [
        ("database", 0, 7, 7, 1, timestamp_at(6), timestamp_at(8)),
        ("database", 0, 9, 11, 3, timestamp_at(8), timestamp_at(12)),
    ]


def test_lateness_is_measured_against_strictly_earlier_arrivals(spark):
    # (arrival time, event time) pairs. For the last three, the maximum event time seen so far is 75 seconds.
    times = [(0, 75), (0, 1), (1, 70), (1, 69), (1, 9)]
    messages = [
        make_message(offset, payload(event_time), arrival=arrival)
        for offset, (arrival, event_time) in enumerate(times)
    ]
    profile = topic_health.lateness_profile(make_df(spark, messages, MESSAGE_SCHEMA))
    assert collect_sorted_tuples(profile.drop("topic")) == [
        (0, 5, 2, 0.4),
        (5, 5, 2, 0.4),
        (60, 5, 1, 0.2),
        (660, 5, 0, 0.0),
    ]


def test_stream_table_reconciliation_covers_only_stream_windows(spark):
    payloads = [payload(0, speed=101), payload(10, speed=101), payload(SECONDS_PER_DAY)]
    messages = make_df(
        spark,
        [make_message(offset, body) for offset, body in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    readings = make_readings_df(
        spark,
        [
            make_reading(9.5, speed=120.0),
            make_reading(19, speed=100.0),
            make_reading(20),
        ],
    )
    assert collect_sorted_tuples(
        topic_health.stream_table_reconciliation(messages, readings)
    ) == [
        (timestamp_at(0), 1, 1, 1, 1, True),
        (timestamp_at(10), 1, 1, 1, 0, False),
        (timestamp_at(SECONDS_PER_DAY), 1, 0, 0, 0, False),
    ]


def test_deduplication_compares_all_fields_with_null_safe_equality(spark):
    readings = [
        make_reading(id=9, speed=None),
        make_reading(id=4, speed=None),
        make_reading(id=5),
        make_reading(id=6, engine_status="OK "),
    ]
    deduplicated_df = maintenance.deduplicate_readings(
        make_readings_df(spark, readings)
    )
    assert collect_sorted_tuples(deduplicated_df, "id", "copies") == [
        (4, 2),
        (5, 1),
        (6, 1),
    ]
