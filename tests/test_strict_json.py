"""Tests for decoding untrusted JSON. All payloads are synthetic, and most are deliberately corrupted."""

import json
import random
import re
from contextlib import suppress
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from axlewise.operators.messages import decode_messages
from axlewise.operators.strict_json import decode_json, flatten_payload
from axlewise.operators.topic_health import message_schema_audit
from axlewise.schemas import (
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    READING_FIELDS,
    REFUND_DOCUMENT_SCHEMA,
)
from tests.helpers import (
    timestamp_at,
    collect_dicts,
    make_df,
    make_message,
    collect_sorted_tuples,
)

MALFORMED = [
    None,
    b"",
    b"null",
    b"17",
    b'"{}"',
    b"[]",
    b'[{"speed": 1}]',
    b"{",
    b"}",
    b'{"speed": 1',
    b'{"speed": 1, "extra": {"a": 1}',
    b'{"speed": 1,}',
    b'{"speed": 1} and more',
    b'{"speed": 1}}',
    b'{"speed":120,"_axlewise_end":true} junk }',
    b'{"speed": 1}{"speed": 2}',
    b'{"speed": 1}, "extra": {"a": 1}',
    b"{'speed': 1}",
    b"{speed: 1}",
    b'{"speed": NaN}',
    b'{"speed": -Infinity, "odometer": 1}',
    b'{"extra": NaN}',
    b'{"odometer": 01}',
    b'{"latitude": 01.5}',
    b'{"speed": "x", "odometer": }',
    b'{"owner_name": "a\\x"}',
    b'{"owner_name": "line\nbreak"}',
    b'{"owner_name": "\xff"}',
    b'\xef\xbb\xbf{"speed": 1}',
]
WELL_FORMED = {
    b"{}": {},
    b" {\n} \r\n": {},
    b'\t{"speed" : 12 }\n': {"speed": 12.0},
    b'{"speed": 1.25e2, "odometer": -0}': {"speed": 125.0, "odometer": 0},
    b'{"speed": "31", "odometer": 7}': {"odometer": 7},
    b'{"speed": "NaN", "fuel_level": "", "engine_temperature": 2.5}': {
        "engine_temperature": 2.5
    },
    b'{"speed": true, "odometer": false, "front_left": 30}': {"front_left": 30},
    b'{"speed": [1], "odometer": {"odometer": 2}, "rear_left": 3}': {"rear_left": 3},
    b'{"odometer": 30.0, "front_left": 3e1, "front_right": 30.5, "speed": 30}': {
        "speed": 30.0
    },
    b'{"odometer": 2147483648, "front_left": -2147483648}': {"front_left": -(2**31)},
    b'{"speed": 1e39}': {},
    b'{"latitude": 0.0001, "longitude" :-11.50}': {
        "latitude": "0.0001",
        "longitude": "-11.50",
    },
    b'{"latitude": "x", "latitude": 1E999, "owner_name": "\\"latitude\\": 1"}': {
        "latitude": "1E999",
        "owner_name": '"latitude": 1',
    },
    b'{"speed": -1e39, "odometer": "x"}': {},
    b'{"SPEED": 1, "extra": {"speed": 2}}': {},
    b'{"sp\\u0065ed": 4}': {"speed": 4.0},
    b'{"speed": 1, "speed": 2}': {"speed": 2.0},
    b'{"speed": 1, "speed": "1"}': {},
    b'{"speed": "x", "speed": 2, "owner_name": "a", "owner_name": null}': {
        "speed": 2.0
    },
    b'{"vehicle_id": 417, "latitude": 1.5, "engine_status": true, "owner_name": ["a"]}': {
        "vehicle_id": "417",
        "latitude": "1.5",
        "engine_status": "true",
        "owner_name": '["a"]',
    },
    '{"owner_name": " \\"Zo\\u00e9\\" \\ud83d\\ude97 ü}"}'.encode(): {
        "owner_name": ' "Zoé" 🚗 ü}'
    },
    b'{"timestamp": "2024-02-29 23:59:59"}': {
        "timestamp": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)
    },
    b'{"timestamp": "2024-03-10 02:30:00"}': {
        "timestamp": datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    },
    b'{"timestamp": "2023-02-29 00:00:00"}': {},
    b'{"timestamp": "2024-01-01 24:00:00"}': {},
    b'{"timestamp": "2024-01-01T00:00:00"}': {},
    b'{"timestamp": "2024-1-1 0:0:0"}': {},
    b'{"timestamp": "2024-01-01 00:00:00\\n"}': {},
    b'{"timestamp": 1704067200}': {},
}


@pytest.fixture(scope="module")
def decoded(spark):
    messages = [
        make_message(offset, body)
        for offset, body in enumerate([*MALFORMED, *WELL_FORMED])
    ]
    return {
        row["payload"]: (
            row["malformed"],
            {name: row[name] for name in READING_FIELDS if row[name] is not None},
        )
        for row in collect_dicts(
            decode_messages(make_df(spark, messages, MESSAGE_SCHEMA))
        )
    }


@pytest.mark.parametrize("body", MALFORMED)
def test_payload_is_malformed_unless_single_json_object(decoded, body):
    assert decoded[body] == (True, {})


@pytest.mark.parametrize("body", WELL_FORMED)
def test_only_invalid_fields_are_set_to_null(decoded, body):
    assert decoded[body] == (False, WELL_FORMED[body])


def test_schema_audit_uses_last_value_of_duplicate_key(spark):
    body = b'{"timestamp": "x", "timestamp": null, "battery_voltage": 1, "battery_voltage": "1", "a": 1, "a": 2}'
    audit_df = message_schema_audit(
        make_df(spark, [make_message(0, body, "aggregation_engine")], MESSAGE_SCHEMA)
    )
    assert collect_sorted_tuples(audit_df, "field_name", "finding", "messages") == [
        ("a", "unknown", 1),
        ("battery_voltage", "mistyped", 1),
        ("engine_temperature", "missing", 1),
        ("timestamp", "null", 1),
    ]


EDGE_CASE_VALUES = (
    r'null true "" "31" "\"}" 7 -30.5 1e2 4e60 3000000000 [] [1] {"a":{}}'.split()
)
TYPICAL_VALUES = {
    "string": '"text"',
    "timestamp": '"2024-02-29 10:20:30"',
    "integer": "30",
}


def random_json(rng, data_type, is_root=True):
    """Generate JSON that mostly matches ``data_type``, with some missing keys, duplicate keys and mistyped values."""
    if not is_root and rng.random() < 0.15:
        return rng.choice(EDGE_CASE_VALUES)
    if data_type.typeName() == "struct":
        fields = rng.choices(data_type.fields, k=len(data_type))
        return (
            "{"
            + ", ".join(
                f'"{f.name}": {random_json(rng, f.dataType, False)}' for f in fields
            )
            + "}"
        )
    if data_type.typeName() == "array":
        return (
            "["
            + ",".join(random_json(rng, data_type.elementType, False) for _ in range(3))
            + "]"
        )
    return TYPICAL_VALUES.get(data_type.typeName(), "12.345")


def corrupt_text(rng, text):
    position = rng.randrange(len(text) + 1)
    inserted_char = rng.choice(["", *'{}[]",:\\ 0e-.'])
    return (
        text[:position]
        + inserted_char
        + text[position + rng.choice([0, 1, 1, 5, 30, 10**6]) :]
    )


def expected_decoded_value(value, data_type):
    """Return the expected decoder output for a ``value`` produced by Python's JSON parser."""
    is_number = type(value) in (int, Decimal)
    match data_type.typeName():
        case "struct":
            members = value if isinstance(value, dict) else {}
            return {
                field.name: expected_decoded_value(
                    members.get(field.name), field.dataType
                )
                for field in data_type
            }
        case "array" if isinstance(value, list):
            return [
                expected_decoded_value(element, data_type.elementType)
                for element in value
            ]
        case "string" if value is not None:
            return value if isinstance(value, str) else AnyString()
        case "timestamp" if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", str(value)):
            with suppress(ValueError):
                return datetime.fromisoformat(f"{value}Z")
        case "integer" if type(value) is int and -(2**31) <= value < 2**31:
            return value
        case "float" if is_number and abs(float(value)) < 3.4e38:
            return float(np.float32(value))
        case "decimal" if is_number and abs(float(value)) < 99999999.995:
            return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


class AnyString:
    def __eq__(self, other):
        return isinstance(other, str)


@pytest.mark.parametrize(
    "schema", [READING_SCHEMA, REFUND_DOCUMENT_SCHEMA], ids=["flat", "nested"]
)
def test_decoder_matches_python_parser_on_fuzzed_json(spark, schema):
    rng = random.Random(9)
    texts = [random_json(rng, schema) for _ in range(1000)]
    texts += [corrupt_text(rng, text) for text in texts * 8]
    messages_df = make_df(
        spark,
        [make_message(offset, text.encode()) for offset, text in enumerate(texts)],
        MESSAGE_SCHEMA,
    )
    for row in collect_dicts(
        flatten_payload(decode_json(messages_df, schema), "payload", "malformed")
    ):
        body, parsed = row.pop("payload"), None
        with suppress(ValueError):
            parsed = json.loads(body, parse_float=Decimal)
        if isinstance(parsed, dict):
            assert row == expected_decoded_value(parsed, schema) | {
                "malformed": False
            }, body
        else:
            assert row == dict.fromkeys(schema.names) | {"malformed": True}, body
