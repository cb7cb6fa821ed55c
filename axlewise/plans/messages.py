"""Jobs that publish readings to topics, consume them, and audit message quality and delivery."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewise.operators import messages, topic_health
from axlewise.schemas import (
    DEFAULT_ROUTES,
    FULL_TOPIC,
    MESSAGE_KEY,
    READING_FIELDS,
    TOPIC_FIELDS,
)
from axlewise.sources.datasets import load, load_readings, stream_parquet, table_path
from axlewise.sources.files import work_folder
from axlewise.sources.sinks import Output, start_output_stream, read_output
from axlewise.sources.topics import FolderTopics, StartPosition, recorded_topics
from axlewise.streaming import publisher
from axlewise.streaming.runs import StreamRun


def stamp_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an event time to the raw readings by truncating the producer timestamp to the second."""
    return messages.with_event_time(
        load(spark, data_dir, "sensor_readings"), "captured_at"
    )


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each raw reading to one JSON message per topic, without publishing."""
    return publisher.as_messages(load(spark, data_dir, "sensor_readings"))


def publish_readings(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    routes: messages.Routes = DEFAULT_ROUTES,
) -> DataFrame:
    """Publish the raw readings to their topics and describe the contents of each published message."""
    broker = FolderTopics(work_folder(spark, folder) / "topics")
    if not broker.progress():
        publisher.publish_readings(
            load(spark, data_dir, "sensor_readings"), broker, routes
        )
    return messages.describe_messages(broker.read(*routes))


def topic_sink(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the raw readings to all five topics and return the message count per topic."""
    work_dir = work_folder(spark, folder)
    broker = FolderTopics(work_dir / "topics")
    readings = stream_parquet(spark, table_path(data_dir, "sensor_readings"))
    publisher.start_publisher(
        readings, broker, StreamRun(work_dir / "checkpoint"), TOPIC_FIELDS
    ).awaitTermination()
    return (
        broker.read(*TOPIC_FIELDS).groupBy("topic").agg(F.count("*").alias("messages"))
    )


def topic_source(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    topic: str = "diagnostics",
    start: StartPosition | None = None,
) -> DataFrame:
    """Consume a topic from ``start``, which defaults to one hour before its last message arrived."""
    work_dir = work_folder(spark, folder)
    broker = recorded_topics(spark, data_dir)
    if start is None:
        last_arrival_micros = (
            broker.read(topic).agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0
        )
        start = datetime.fromtimestamp(0, UTC) + timedelta(
            microseconds=last_arrival_micros, hours=-1
        )
    run = StreamRun(work_dir / "checkpoint")
    output = Output((work_dir / "messages").path)
    message_stream = broker.subscribe(topic, start, run.checkpoint).select(
        *MESSAGE_KEY, "arrived_at", "payload"
    )
    start_output_stream(message_stream, output, run).awaitTermination()
    return read_output(spark, output)


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into typed columns using its topic's schema, and flag malformed messages."""
    return messages.decode_topics(recorded_topics(spark, data_dir).read())


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the full topic's well-formed messages into readings, dropping the broker metadata columns."""
    return messages.decode_readings(
        recorded_topics(spark, data_dir).read(FULL_TOPIC)
    ).select(*READING_FIELDS)


def message_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, mistyped and unknown fields per topic."""
    return topic_health.message_schema_audit(recorded_topics(spark, data_dir).read())


def topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each narrow topic with the full topic, reporting missing and extra readings per minute."""
    return topic_health.topic_reconciliation(recorded_topics(spark, data_dir).read())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return topic_health.offset_gaps(load(spark, data_dir, "topic_messages"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late messages that would be dropped from each topic under different watermark delays."""
    return topic_health.lateness_profile(recorded_topics(spark, data_dir).read())


def stream_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-window reading and speeding counts between the stream and the stored table."""
    general_messages = recorded_topics(spark, data_dir).read("aggregation_general")
    return topic_health.stream_table_reconciliation(
        general_messages, load_readings(spark, data_dir)
    )
