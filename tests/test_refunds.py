"""Tests for loading and exporting refund documents. The documents are synthetic, and some are deliberately invalid."""

import json
from pathlib import Path

import pytest

from axlewise.loads.refunds import load_refund_tables
from axlewise.schemas import SHOP_KEYS
from axlewise.sources.datasets import load
from axlewise.sources.tables import Table
from tests.helpers import (
    DOCUMENT_SCHEMA,
    timestamp_at,
    collect_dicts,
    make_df,
    collect_sorted_tuples,
)


def test_load_keeps_entire_latest_record_and_quarantines_rejects(spark, folder):
    items = [
        {"item_id": "5", "quantity": 1},
        {"item_id": "x"},
        {"item_id": "05", "quantity": 2},
    ]
    details = {"order_items": items}
    bodies = [
        (
            9,
            {
                "customer_id": "1",
                "refund_id": "pending",
                "transaction_id": "3",
                "transaction_details": details,
            },
        ),
        (
            5,
            {
                "customer_id": "1",
                "refund_id": "2",
                "transaction_id": "3",
                "customer_details": {"name": "stale"},
            },
        ),
        (7, []),
    ]
    rows = [
        {
            "document_no": document_no,
            "received_at": timestamp_at(second),
            "body": json.dumps(body),
        }
        for document_no, (second, body) in enumerate(bodies)
    ]
    for _ in range(2):
        tables = load_refund_tables(make_df(spark, rows, DOCUMENT_SCHEMA), folder)
    assert collect_sorted_tuples(tables["customers"].read()) == [
        (1, None, None, None, None)
    ]
    assert collect_sorted_tuples(
        tables["refunds"].read(), "refund_id", "transaction_id"
    ) == [(2, 3)]
    assert collect_sorted_tuples(
        tables["items"].read(), "item_id", "transaction_id", "quantity"
    ) == [(5, 3, 2)]
    assert collect_sorted_tuples(
        Table(folder / "quarantine").read(), "document_no", "problems"
    ) == [
        (0, ["invalid refund_id", "invalid item_id at position 2"]),
        (2, ["malformed"]),
    ]


def load_unambiguous_rows_by_key(spark, data_dir, table_name):
    versions_by_key = {}
    for row in collect_dicts(load(spark, data_dir, table_name)):
        versions_by_key.setdefault(row[SHOP_KEYS[table_name]], set()).add(
            tuple(row.items())
        )
    return {
        key: dict(*rows)
        for key, rows in versions_by_key.items()
        if key is not None and len(rows) == 1
    }


def to_source_record(row, *field_names):
    values = {name: row.get(name) for name in field_names}
    ids = {
        name: str(value)
        for name, value in values.items()
        if name.endswith("_id") and value is not None
    }
    dates = {
        name: f"{value:%Y-%m-%d %H:%M:%S}"
        for name, value in values.items()
        if name.endswith("_date") and value
    }
    return values | ids | dates
