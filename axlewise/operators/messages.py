"""Conversion between readings and messages: timestamping, encoding, topic routing and decoding."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.functions.times import floor_time, format_utc
from axlewise.operators.strict_json import decode_json, flatten_payload
from axlewise.schemas import (
    DEFAULT_ROUTES,
    MESSAGE_KEY,
    READING_FIELDS,
    TOPIC_FIELDS,
    reading_schema,
)

Routes = Mapping[str, Sequence[str]]


def with_event_time(readings: DataFrame, time_column: str | None = None) -> DataFrame:
    """Add ``timestamp`` from ``time_column`` (default: the current time), truncated to the second."""
    return readings.withColumn(
        "timestamp", floor_time(time_column or F.current_timestamp(), 1)
    )


def encode_json(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a JSON object, keeping nulls and writing decimals as numbers at any nesting level."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def route_topics(readings: DataFrame, routes: Routes = DEFAULT_ROUTES) -> DataFrame:
    """Fan out each timestamped reading to one ``(topic, payload)`` row per route in a single scan."""
    messages = [
        F.struct(
            F.lit(topic).alias("topic"),
            encode_json(*fields).cast("binary").alias("payload"),
        )
        for topic, fields in routes.items()
    ]
    return readings.withColumn("timestamp", format_utc("timestamp")).select(
        F.inline(F.array(*messages))
    )


def decode_messages(
    messages: DataFrame, fields: Iterable[str] = READING_FIELDS
) -> DataFrame:
    """Add the decoded ``fields`` and a ``malformed`` flag to every message. Decoding fewer fields is faster."""
    return flatten_payload(
        decode_json(messages, reading_schema(fields)), *messages.columns, "malformed"
    )


def decode_readings(
    messages: DataFrame, fields: Iterable[str] = READING_FIELDS
) -> DataFrame:
    """Replace the payload with the decoded ``fields``, dropping malformed messages."""
    return (
        decode_messages(messages, fields)
        .where(~F.col("malformed"))
        .drop("payload", "malformed")
    )


def decode_events(
    messages: DataFrame, fields: Iterable[str] = READING_FIELDS
) -> DataFrame:
    """Replace the payload with ``timestamp`` and ``fields``, keeping only well-formed messages with an event time."""
    readings = decode_readings(messages, dict.fromkeys([*fields, "timestamp"]))
    return readings.where(F.col("timestamp").isNotNull())


def carried_by_topic(field: str) -> Column:
    """Return ``field`` if it is in the schema of the row's topic, otherwise null."""
    topics = [topic for topic, fields in TOPIC_FIELDS.items() if field in fields]
    return F.when(F.col("topic").isin(topics), F.col(field)).alias(field)


def decode_topics(messages: DataFrame) -> DataFrame:
    """Decode messages from all known topics in one pass, keeping only the fields in each topic's schema."""
    decoded = decode_messages(messages.where(F.col("topic").isin(*TOPIC_FIELDS)))
    return decoded.select(
        "topic", *MESSAGE_KEY, "malformed", *map(carried_by_topic, READING_FIELDS)
    )


def describe_messages(messages: DataFrame) -> DataFrame:
    """Return each message's sorted JSON keys and all reading fields in its payload, regardless of topic schema."""
    field_names = F.array_join(
        F.sort_array(F.json_object_keys(F.col("payload").cast("string"))), ","
    )
    return decode_messages(messages).select(
        "topic", field_names.alias("field_names"), *READING_FIELDS
    )
