"""Small synthetic tables with ties, nulls, duplicates, boundary values and key skew (one vehicle has half the rows)."""

import json
import random
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from axlewise.schemas import (
    MESSAGE_SCHEMA,
    MONEY_TYPE,
    READING_FIELDS,
    TIRES,
    TOPIC_FIELDS,
    struct_of,
)
from tests.helpers import (
    STORED_READING_SCHEMA,
    make_arrow_table,
    timestamp_at,
    make_message,
    make_reading,
)

TEXT = StringType()
NUMBER = LongType()
TIME = TimestampType()


def write_edge_case_tables(output_dir):
    """Write all tables except the raw readings and the refund documents to ``output_dir``."""
    rng = random.Random(5)
    readings = _generate_readings(rng)
    ids = rng.sample(range(-700, 5000), len(readings))
    tables = {
        "car_telemetry": (
            [row | {"id": row_id} for row, row_id in zip(readings, ids)],
            STORED_READING_SCHEMA,
        ),
        "topic_messages": (
            _generate_messages(rng, readings[:150] + _generate_readings(rng)[:250]),
            MESSAGE_SCHEMA,
        ),
        "run_log": (
            _generate_log_lines(rng),
            struct_of(log_file=TEXT, line_no=NUMBER, line_text=TEXT),
        ),
        **_generate_shop_tables(rng),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")


def _generate_readings(rng):
    rows, second = [], -4000
    for _ in range(700):
        second += rng.choice([0, 0, 1, 1, 5, 10, 10, 20, 60] * 4 + [300, 301, 600])
        row = make_reading(
            second,
            vehicle_id=rng.choice(["0417"] * 5 + ["417", "0417 ", "", "0002", "0003"]),
            latitude=rng.choice(
                [f"{rng.uniform(-0.02, 0.02):.6f}"] * 6
                + ["0.29", "90", "-0.0", "1e1", "48,1"]
            ),
            longitude=rng.choice(
                [f"{rng.choice('-0')}{rng.uniform(179.98, 180):.6f}"] * 8
                + ["180.01", " 1"]
            ),
            speed=rng.choice([10.0, 61.5, 100.0, 100.1, 120.0, 140.0, 255.0]),
            fuel_level=rng.choice([5.0, 15.0, 15.1, 16.1, 20.1, 20.2, 63.5]),
            engine_temperature=rng.choice([round(rng.gauss(80, 2), 1)] * 30 + [215.0]),
            odometer=rng.choice([1000, 1001, 1020, 1021, -(2**31), 2**31 - 1]),
            engine_status=rng.choice(
                ["OK"] * 4 + ["NOT OK"] * 6 + ["not ok", "NOT OK ", ""]
            ),
            battery_voltage=round(rng.uniform(5.9, 14.5), 1),
            owner_name=rng.choice(["Zoé", "Zoé", "", 'O"s\\']),
            driving_license_number=rng.choice(["00000001"] * 5 + ["0002", ""]),
            **{tire: rng.randint(24, 36) for tire in TIRES[:3]},
        )
        with_nulls = {
            name: None if rng.random() < 0.05 else row[name] for name in READING_FIELDS
        }
        rows += [with_nulls] * rng.choice([1] * 9 + [3])
    return rows


def _generate_messages(rng, readings):
    rows = []
    for offset, row in enumerate(readings):
        for topic, fields in (TOPIC_FIELDS | {"Database": READING_FIELDS}).items():
            content = {name: row[name] for name in fields if rng.random() > 0.01}
            content |= rng.choice(
                [{}] * 20
                + [{"speed": "31"}, {"odometer": 1.5}, {"SPEED": {"speed": 1}}]
            )
            body = json.dumps(
                content, default=lambda time: f"{time:%Y-%m-%d %H:%M:%S}"
            ).encode()
            # Some payloads are corrupted on purpose.
            body = rng.choice([body] * 40 + [body[:-9], body + b"}", None, b"\xff"])
            if rng.random() > 0.05:
                partition = rng.choice([0, 0, 0, 1])
                arrival = (offset + rng.randint(0, 9)) // 4
                rows.append(make_message(offset, body, topic, partition, arrival))
    return rows


def _generate_log_lines(rng):
    durations = ["0", "0.0", "1.25", "3", "2.1e-05"]
    templates = ["batch # {index}, time: {seconds} s"] * 5 + [
        " \tbatch # {index}, time: {seconds} s ",
        "job.py: 0.2sbatch # {index}, time: {seconds} s",
        "batch # {index}, time: {seconds}",
        "batch # {index}, time: -{seconds} s",
        "batch # 1234567890123456789, time: {seconds} s",
        "full DB , time: {seconds} s",
        "some_job.py: {seconds}s",
        "a job.py: {seconds} s",
        "Average time taken per batch: {seconds} s",
        "",
    ]
    return [
        {
            "log_file": rng.choice("aaab"),
            "line_no": line_no,
            "line_text": rng.choice(templates).format(
                index=rng.randint(0, 20), seconds=rng.choice(durations)
            ),
        }
        for line_no in range(400)
    ]


def _generate_shop_tables(rng):
    generators = {
        NUMBER: lambda: rng.choice([1] + [rng.randint(1, 150)] * 3),
        TEXT: lambda: rng.choice(["card", "Card ", 'say "ü"\n']),
        TIME: lambda: timestamp_at(rng.randint(-3 * 86400 - 2, -3 * 86400 + 2)),
        MONEY_TYPE: lambda: Decimal(
            rng.choice(["0.00", "2.50", "-1.10", "99999999.99"])
        ),
        IntegerType(): lambda: rng.choice([-1, 0, 1, 2**31 - 1]),
    }
    schemas = {
        "shop_customers": struct_of(
            customer_id=NUMBER, name=TEXT, email=TEXT, phone=TEXT, address=TEXT
        ),
        "shop_transactions": struct_of(
            transaction_id=NUMBER,
            customer_id=NUMBER,
            payment_method=TEXT,
            transaction_date=TIME,
            order_total=MONEY_TYPE,
        ),
        "shop_refunds": struct_of(
            refund_id=NUMBER,
            transaction_id=NUMBER,
            reason=TEXT,
            amount_refunded=MONEY_TYPE,
            refund_date=TIME,
        ),
        "shop_items": struct_of(
            item_id=NUMBER,
            transaction_id=NUMBER,
            item_name=TEXT,
            quantity=IntegerType(),
            unit_price=MONEY_TYPE,
        ),
    }
    tables = {}
    for name, schema in schemas.items():
        rows = [
            {
                field.name: None if rng.random() < 0.1 else generators[field.dataType]()
                for field in schema
            }
            for _ in range(120)
        ]
        tables[name] = rows + rows[:20], schema
    return tables
