"""Data quality audits for topics: schema violations, missing messages and late arrivals."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from axlewise.functions.measures import is_speeding
from axlewise.functions.times import MINUTE, floor_time
from axlewise.operators.messages import carried_by_topic, decode_events
from axlewise.operators.sequences import Sequences, previous_non_null, running_max
from axlewise.operators.strict_json import decode_json
from axlewise.operators.time_windows import is_within, time_ranges
from axlewise.schemas import (
    FULL_TOPIC,
    NARROW_TOPICS,
    READING_SCHEMA,
    READING_FIELDS,
    TOPIC_FIELDS,
    struct_of,
)
from axlewise.sources.files import materialize

_FIELD_BITS = {name: 1 << index for index, name in enumerate(READING_FIELDS)}


def message_schema_audit(messages: DataFrame) -> DataFrame:
    """Count messages by topic, field and finding: ``ok``, ``missing``, ``null``, ``mistyped`` or ``unknown``.

    A malformed payload yields a single ``malformed`` finding. Nearly all messages in a topic have the same shape,
    so they are aggregated by shape before being exploded into per-field findings.
    """

    def build_finding(field: Column, status: Column) -> Column:
        return F.struct(field.alias("field_name"), status.alias("finding"))

    def classify_field(field: Column) -> Column:
        bit_index = (F.array_position(F.lit(list(READING_FIELDS)), field) - 1).cast(
            "int"
        )
        status = (
            F.when(F.getbit("usable", bit_index) == 1, "ok")
            .when(F.getbit("sent", bit_index) == 1, "mistyped")
            .when(F.array_contains("keys", field), "null")
        )
        return build_finding(field, status.otherwise("missing"))

    declared_fields = _by_topic(lambda fields: F.lit(list(fields)))
    unknown_findings = F.transform(
        F.array_except("keys", declared_fields),
        lambda key: build_finding(key, F.lit("unknown")),
    )
    malformed_findings = F.array(build_finding(F.lit(""), F.lit("malformed")))
    findings = F.when(F.col("malformed"), malformed_findings).otherwise(
        F.concat(F.transform(declared_fields, classify_field), unknown_findings)
    )
    return (
        _count_message_shapes(messages.where(F.col("topic").isin(*TOPIC_FIELDS)))
        .select("topic", "count", F.inline(findings))
        .groupBy("topic", "field_name", "finding")
        .agg(F.sum("count").alias("messages"))
    )


def topic_reconciliation(messages: DataFrame) -> DataFrame:
    """Count missing and surplus readings per narrow topic and minute, relative to the full topic.

    Messages have no shared ID, so they are matched by content. Comparing counts of identical content on both sides
    handles duplicates without a join.
    """
    fields = list(
        dict.fromkeys(field for topic in NARROW_TOPICS for field in TOPIC_FIELDS[topic])
    )
    events = decode_events(
        messages.where(F.col("topic").isin(FULL_TOPIC, *NARROW_TOPICS)), fields
    )
    is_full_topic = F.col("topic") == FULL_TOPIC
    target_topics = F.when(is_full_topic, F.lit(list(NARROW_TOPICS))).otherwise(
        F.array("topic")
    )
    content_counts = (
        events.select(
            is_full_topic.alias("is_full"),
            F.explode(target_topics).alias("topic"),
            *fields,
        )
        .groupBy("topic", *map(carried_by_topic, fields))
        .agg(
            F.count_if("is_full").alias("expected"),
            F.count_if(~F.col("is_full")).alias("received"),
        )
    )
    matched_count = F.least("expected", "received")
    return content_counts.groupBy(
        "topic", floor_time("timestamp", MINUTE).alias("minute_start")
    ).agg(
        F.sum("expected").alias("expected"),
        F.sum("received").alias("received"),
        F.sum(F.col("expected") - matched_count).alias("missing"),
        F.sum(F.col("received") - matched_count).alias("surplus"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each topic partition, with the arrival times of the adjacent messages."""
    partitions = Sequences.of(messages, ["topic", "partition_no"], ["offset_no"])
    with_previous = partitions.scan(
        lower_offset=previous_non_null("offset_no"),
        before_at=previous_non_null("arrived_at"),
    ).rows
    return with_previous.where(F.col("offset_no") > F.col("lower_offset") + 1).select(
        "topic",
        "partition_no",
        (F.col("lower_offset") + 1).alias("first_missing"),
        (F.col("offset_no") - 1).alias("last_missing"),
        (F.col("offset_no") - F.col("lower_offset") - 1).alias("missing"),
        "before_at",
        F.col("arrived_at").alias("after_at"),
    )


def lateness_profile(
    messages: DataFrame,
    delays: Sequence[int] = (0, 5, 60, 660),
    window_seconds: int = 10,
) -> DataFrame:
    """Count messages that arrived after their window would have closed, per topic and watermark delay in seconds.

    The ``front`` column is the maximum event time seen before a message. Messages with the same arrival time are
    ordered by window, so none of them can make another late and a running maximum is sufficient.
    """
    window_end = (
        F.unix_seconds(floor_time("timestamp", window_seconds)) + window_seconds
    )
    arrivals = (
        decode_events(messages, [])
        .groupBy("topic", "arrived_at", window_end.alias("window_end"))
        .agg(
            F.count("*").alias("arrivals"),
            F.max(F.unix_seconds("timestamp")).alias("event_time"),
        )
    )
    ordered_arrivals = Sequences.of(
        materialize(arrivals), ["topic"], ["arrived_at", "window_end"]
    )

    def count_late_messages(delay: int) -> Column:
        late_count = F.when(
            F.col("front") >= F.col("window_end") + delay, F.col("arrivals")
        ).otherwise(0)
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.sum("arrivals").alias("messages"),
            F.sum(late_count).alias("late_messages"),
        )

    return (
        ordered_arrivals.scan(front=running_max("event_time"))
        .rows.groupBy("topic")
        .agg(F.array(*map(count_late_messages, delays)).alias("losses"))
        .select("topic", F.inline("losses"))
        .withColumn("late_share", F.col("late_messages") / F.col("messages"))
    )


def stream_table_reconciliation(
    messages: DataFrame, readings: DataFrame, window_seconds: int = 10
) -> DataFrame:
    """Compare counts from a topic's ``messages`` with the stored ``readings`` for each window that has messages."""

    def count_by_window(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(
            floor_time("timestamp", window_seconds).alias("window_start")
        ).agg(
            F.count("*").alias(f"{prefix}_readings"),
            F.count_if(is_speeding()).alias(f"{prefix}_speeding"),
        )

    stream_counts = materialize(
        count_by_window(decode_events(messages, ["speed", "fuel_level"]), "stream")
    )
    stream_ranges = time_ranges(
        stream_counts.withColumnRenamed("window_start", "timestamp"), window_seconds
    )
    readings_match = F.col("stream_readings") == F.col("table_readings")
    speeding_matches = F.col("stream_speeding") == F.col("table_speeding")
    return (
        stream_counts.join(
            count_by_window(readings.where(is_within(stream_ranges)), "table"),
            "window_start",
            "left",
        )
        .fillna(0, ["table_readings", "table_speeding"])
        .withColumn("agrees", readings_match & speeding_matches)
    )


def _count_message_shapes(messages: DataFrame) -> DataFrame:
    """Count messages by their JSON ``keys`` and the ``sent`` and ``usable`` bitmasks (one bit per reading field)."""

    def build_non_null_mask(record: Column) -> Column:
        return sum(
            F.when(record[name].isNotNull(), bit).otherwise(0)
            for name, bit in _FIELD_BITS.items()
        )

    json_text = F.when(~F.col("malformed"), F.col("payload").cast("string"))
    declared_mask = _by_topic(
        lambda fields: F.lit(sum(_FIELD_BITS[name] for name in fields))
    )
    # Only reparse payloads with an unusable field, to distinguish nulls from mistyped values.
    has_unusable_field = F.col("usable").bitwiseAND(declared_mask) != declared_mask
    raw_fields = F.when(
        has_unusable_field,
        F.from_json(
            json_text, struct_of(**dict.fromkeys(READING_FIELDS, StringType()))
        ),
    )
    return (
        decode_json(messages, READING_SCHEMA)
        .withColumn("usable", build_non_null_mask(F.col("decoded")))
        .withColumn("as_sent", raw_fields)
        .withColumns(
            {
                "sent": build_non_null_mask(F.col("as_sent")),
                "keys": F.sort_array(F.json_object_keys(json_text)),
            }
        )
        .groupBy("topic", "malformed", "keys", "sent", "usable")
        .count()
    )


def _by_topic(build_expr: Callable[[Sequence[str]], Column]) -> Column:
    """Return ``build_expr`` applied to the fields declared for each row's topic."""
    return F.coalesce(
        *[
            F.when(F.col("topic") == topic, build_expr(fields))
            for topic, fields in TOPIC_FIELDS.items()
        ]
    )
