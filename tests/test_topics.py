"""Tests for publishing and subscribing to topics."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from axlewise.operators.messages import with_event_time
from axlewise.plans.messages import route_topics
from axlewise.schemas import DEFAULT_ROUTES, MESSAGE_SCHEMA
from axlewise.sources.sinks import Output, start_output_stream, read_output
from axlewise.sources.topics import (
    FolderTopics,
    KafkaTopics,
    RecordedTopics,
    open_topics,
)
from axlewise.streaming.publisher import publish_readings
from axlewise.streaming.runs import StreamRun
from tests.helpers import (
    Inbox,
    query_duckdb,
    timestamp_at,
    make_message,
    make_reading,
    make_readings_df,
    collect_sorted_tuples,
)


def consume_subscription(spark, folder, source, topic, start):
    """Consume all available messages and return the cumulative output, including earlier runs."""
    run = StreamRun(folder / "checkpoint")
    output = Output((folder / "delivered").path)
    start_output_stream(
        source.subscribe(topic, start, run.checkpoint), output, run
    ).awaitTermination()
    return read_output(spark, output)


def test_payload_has_explicit_nulls_json_numbers_and_utc_timestamp(spark, folder):
    readings_df = make_readings_df(
        spark, [make_reading(7.9, speed=100.1, odometer=None, owner_name='Zoé "Z"')]
    )
    broker = FolderTopics(folder)
    publish_readings(
        readings_df,
        broker,
        {"custom": ["timestamp", "speed", "odometer", "owner_name"]},
    )
    assert json.loads(broker.read("custom").first().payload) == {
        "timestamp": "2024-03-04 00:00:07",
        "speed": 100.1,
        "odometer": None,
        "owner_name": 'Zoé "Z"',
    }


def test_raw_readings_are_routed_to_every_topic_with_configured_fields(spark, data_dir):
    ((count,),) = query_duckdb(data_dir, "SELECT count(*) FROM sensor_readings")
    topic_fields = [
        (topic, tuple(json.loads(body)))
        for topic, body in collect_sorted_tuples(route_topics(spark, data_dir))
    ]
    assert topic_fields == sorted(list(DEFAULT_ROUTES.items()) * count)


def test_missing_timestamp_column_defaults_to_current_second(spark):
    timestamped_df = with_event_time(spark.range(1))
    assert timestamped_df.select(
        F.col("timestamp") == F.date_trunc("second", F.current_timestamp())
    ).first()[0]


def test_offsets_are_unique_and_increasing_with_more_tasks_than_partitions(
    spark, folder
):
    broker = FolderTopics(folder, partitions=2)
    for body, count in [(b"first", 20), (b"empty", 0), (b"last", 20)]:
        batch_df = spark.range(0, count, numPartitions=5)
        broker.publish(
            batch_df.select(F.lit("t").alias("topic"), F.lit(body).alias("payload"))
        )
    messages = collect_sorted_tuples(
        broker.read("t"), "offset_no", "partition_no", "payload"
    )
    assert len({message[:2] for message in messages}) == 40
    assert {message[1] for message in messages} == {0, 1}
    assert [message[2] for message in messages] == [b"first"] * 20 + [b"last"] * 20


def test_subscriber_can_start_before_first_publish(spark, folder):
    broker = FolderTopics(folder / "topics")
    assert (
        consume_subscription(spark, folder, broker, "diagnostics", "latest").count()
        == 0
    )
    for _ in range(2):
        publish_readings(
            make_readings_df(spark, [make_reading(), make_reading()]), broker
        )
    positions = collect_sorted_tuples(
        consume_subscription(spark, folder, broker, "diagnostics", "latest"),
        "topic",
        "partition_no",
        "offset_no",
    )
    assert [position[0] for position in set(positions)] == ["diagnostics"] * 4


@pytest.mark.parametrize(
    ("start", "backlog"),
    [
        ("earliest", [(0, 1), (0, 2), (0, 3), (1, 1)]),
        ("latest", []),
        (timestamp_at(20), [(0, 2), (0, 3)]),
    ],
)
def test_subscription_honors_starting_position_and_resumes_from_checkpoint(
    spark, folder, tmp_path, start, backlog
):
    inbox = Inbox(spark, tmp_path / "recording")
    arrival_seconds = {(0, 1): 10, (0, 2): 20, (0, 3): 15, (1, 1): 19}
    inbox.deliver_rows(
        make_message(offset, None, "t", partition, second)
        for (partition, offset), second in arrival_seconds.items()
    )
    inbox.deliver_rows([make_message(9, None, "T")])
    source = RecordedTopics(spark, str(inbox.path))
    assert (
        collect_sorted_tuples(
            consume_subscription(spark, folder, source, "t", start),
            "partition_no",
            "offset_no",
        )
        == backlog
    )

    inbox.deliver_rows(
        [make_message(2, None, "t", 1, 30), make_message(0, None, "t", 2, 30)]
    )
    resumed_df = consume_subscription(spark, folder, source, "t", start)
    assert collect_sorted_tuples(resumed_df, "partition_no", "offset_no") == [
        *backlog,
        (1, 2),
        (2, 0),
    ]


def test_kafka_read_options_include_starting_position(spark):
    kafka = open_topics(spark, "kafka://a:9092,b:9092")
    common_options = {"kafka.bootstrap.servers": "a:9092,b:9092", "subscribe": "t"}
    assert kafka.read_options("t", "latest") == common_options | {
        "startingOffsets": "latest"
    }
    assert kafka.read_options(
        "t", timestamp_at(0) + timedelta(microseconds=1)
    ) == common_options | {
        "startingTimestamp": "1709510400001",
        "startingOffsetsByTimestampStrategy": "latest",
    }


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = KafkaTopics.as_messages(
        spark.createDataFrame([(None, b"{}", "t", 3, 9, timestamp_at(1))], kafka_schema)
    )
    assert (messages_df.schema, collect_sorted_tuples(messages_df)) == (
        MESSAGE_SCHEMA,
        [("t", 3, 9, timestamp_at(1), b"{}")],
    )
