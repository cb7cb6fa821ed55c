"""Test data builders and assertion helpers. All names and license numbers are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from axlewise.schemas import MESSAGE_SCHEMA, READING_SCHEMA, struct_of

START = datetime(2024, 3, 4, tzinfo=UTC)
STORED_READING_SCHEMA = StructType([StructField("id", LongType()), *READING_SCHEMA])
DOCUMENT_SCHEMA = struct_of(
    document_no=LongType(), received_at=TimestampType(), body=StringType()
)


def timestamp_at(seconds):
    """Return the timestamp ``seconds`` after `START`, a Monday at midnight UTC."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_reading(second=0, **overrides):
    """Build a reading from valid defaults and ``overrides``."""
    return {
        "vehicle_id": "0001",
        "timestamp": timestamp_at(second),
        "latitude": "48.1",
        "longitude": "11.5",
        "speed": 50.0,
        "fuel_level": 30.0,
        "engine_temperature": 80.0,
        "odometer": 1000,
        "engine_status": "OK",
        "battery_voltage": 13.0,
        "front_left": 30,
        "front_right": 31,
        "rear_left": 32,
        "rear_right": 33,
        "owner_name": "Bado Kalumri",
        "driving_license_number": "00000001",
    } | overrides


def payload(second=0, **overrides):
    return json.dumps(
        make_reading(second, **overrides),
        default=lambda time: f"{time:%Y-%m-%d %H:%M:%S}",
    ).encode()


def make_message(offset, body, topic="database", partition=0, arrival=None):
    arrived_at = timestamp_at(offset if arrival is None else arrival)
    return {
        "topic": topic,
        "partition_no": partition,
        "offset_no": offset,
        "arrived_at": arrived_at,
        "payload": body,
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_readings_df(spark, readings):
    """Build a DataFrame of stored ``readings``. Missing IDs default to the 1-based row number."""
    return make_df(
        spark,
        [{"id": row_id} | row for row_id, row in enumerate(readings, 1)],
        STORED_READING_SCHEMA,
    )


class Inbox:
    """A file-based streaming source that tests write to, one Parquet file at a time."""

    def __init__(self, spark, path, schema=MESSAGE_SCHEMA):
        self.spark = spark
        self.path = Path(path)
        self.schema = schema
        self.offset = 0
        self.path.mkdir(parents=True)

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(str(self.path))

    def deliver_rows(self, rows):
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.path / f"{len(list(self.path.iterdir()))}.parquet",
        )

    def deliver(self, *payloads, topic="database", arrival=None):
        self.deliver_rows(
            make_message(self.offset + index, body, topic, arrival=arrival)
            for index, body in enumerate(payloads)
        )
        self.offset += len(payloads)


def fail_first_attempt(df):
    """Wrap ``df`` so that each task fails on its first attempt, after emitting its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    struct_df = df.select(F.struct("*").alias("row"))
    return struct_df.mapInArrow(yield_then_fail, struct_df.schema).select("row.*")


def delete_last_checkpoint_commit(run):
    """Simulate a crash between writing a batch's output and committing the batch to the checkpoint."""
    commits_dir = Path(run.checkpoint.path) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def collect_dicts(df: DataFrame):
    """Collect the rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns):
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and floating-point rounding."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def query_duckdb(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir, sql):
    assert df.columns == [
        column[0] for column in query_duckdb(data_dir, f"DESCRIBE {sql}")
    ]
    assert_same_rows(collect_sorted_tuples(df), query_duckdb(data_dir, sql))


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def _sort_key(row):
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    null_mask = [value is None for value in row]
    return (
        any(null_mask),
        null_mask,
        exact_values,
        [round(value, 5) for value in row if isinstance(value, float)],
    )
