"""Topic sources backed by Kafka, a directory or a recording. All three produce streams with `MESSAGE_SCHEMA`."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from axlewise.functions.numbers import floor_div
from axlewise.schemas import MESSAGE_SCHEMA
from axlewise.sources.datasets import empty_dataframe, stream_parquet, table_path
from axlewise.sources.files import Location, work_folder
from axlewise.sources.tables import COMMIT_GLOB, Table

StartPosition = Literal["earliest", "latest"] | datetime
# Size of the ID range that monotonically_increasing_id reserves for each task.
_ROWS_PER_TASK = 2**33


class TopicSource(ABC):
    """Base class for topic sources. Each accepts Spark reader ``options``, such as a limit per micro-batch."""

    @abstractmethod
    def subscribe(
        self,
        topic: str,
        start: StartPosition = "earliest",
        checkpoint: Location | None = None,
    ) -> DataFrame:
        """Return the messages in ``topic`` as a streaming DataFrame.

        ``start`` is ``"earliest"``, ``"latest"`` or a timestamp. With a timestamp, each partition starts at the
        lowest offset that arrived at or after it. ``start`` applies only to the first run of the job that owns
        ``checkpoint``; later runs resume from the saved position.
        """


@dataclass(frozen=True)
class KafkaTopics(TopicSource):
    """Topics on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` connector."""

    spark: SparkSession
    servers: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self,
        topic: str,
        start: StartPosition = "earliest",
        checkpoint: Location | None = None,
    ) -> DataFrame:
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.read_options(topic, start))
            .load()
        )
        return self.as_messages(records)

    def publish(self, messages: DataFrame, **progress: object) -> None:
        """Publish ``(topic, payload)`` rows without keys. Spark's Kafka sink provides at-least-once delivery."""
        records = messages.select("topic", F.col("payload").alias("value"))
        records.write.format("kafka").options(**self._connection()).save()

    def progress(self) -> dict:
        """Return an empty dict, since Kafka does not store publisher progress."""
        return {}

    def read_options(self, topic: str, start: StartPosition) -> dict[str, str]:
        """Build the Kafka connector options for a subscription."""
        start_options = {"startingOffsets": start}
        if isinstance(start, datetime):
            since_epoch = start.astimezone(UTC) - datetime.fromtimestamp(0, UTC)
            start_options = {
                "startingTimestamp": str(-(-since_epoch // timedelta(milliseconds=1))),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return self._connection() | {"subscribe": topic} | start_options

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Rename and cast the Kafka connector's columns to match `MESSAGE_SCHEMA`."""
        return (
            records.select("topic", "partition", "offset", "timestamp", "value")
            .toDF(*MESSAGE_SCHEMA.names)
            .to(MESSAGE_SCHEMA)
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | self.options


class FileTopics(TopicSource):
    """Base class for topics stored in Parquet files."""

    @abstractmethod
    def read(self, *topics: str) -> DataFrame:
        """Read the messages currently in ``topics``, or in all topics if none are given."""

    @abstractmethod
    def _stream(self, topic: str) -> DataFrame:
        """Return a stream of all existing and future messages in ``topic``."""

    def subscribe(
        self,
        topic: str,
        start: StartPosition = "earliest",
        checkpoint: Location | None = None,
    ) -> DataFrame:
        messages = self._stream(topic)
        if start == "earliest":
            return messages
        start_offsets = Table(
            (checkpoint or work_folder(messages.sparkSession)) / f"start-of-{topic}"
        )
        if not start_offsets.exists():
            start_offsets.replace(self._first_offsets(topic, start))
        # Partitions added later have no saved starting offset and are read from the beginning.
        in_range = F.coalesce(F.col("offset_no") >= F.col("first_offset"), F.lit(True))
        return (
            messages.join(start_offsets.read(), "partition_no", "left")
            .where(in_range)
            .select(*MESSAGE_SCHEMA.names)
        )

    def _first_offsets(self, topic: str, start: StartPosition) -> DataFrame:
        first_offset = F.max("offset_no") + 1
        if isinstance(start, datetime):
            first_offset = F.coalesce(
                F.min(F.when(F.col("arrived_at") >= start, F.col("offset_no"))),
                first_offset,
            )
        elif start != "latest":
            raise ValueError(
                f"A subscription starts at 'earliest', 'latest' or a moment, not {start!r}."
            )
        return (
            self.read(topic)
            .groupBy("partition_no")
            .agg(first_offset.alias("first_offset"))
        )


@dataclass(frozen=True)
class RecordedTopics(FileTopics):
    """A read-only Parquet dump of broker records, with all topics in one table."""

    spark: SparkSession
    path: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, *topics: str) -> DataFrame:
        return _filter_topics(self.spark.read.parquet(self.path), topics)

    def _stream(self, topic: str) -> DataFrame:
        return _filter_topics(
            stream_parquet(self.spark, self.path, **self.options), (topic,)
        )


@dataclass(frozen=True)
class FolderTopics(FileTopics):
    """Topics in a shared directory, for clusters without a broker. A subscriber reads only its topic's files."""

    location: Location
    options: dict[str, str] = field(default_factory=dict)
    partitions: int = 16

    def publish(self, messages: DataFrame, **progress: object) -> None:
        """Atomically publish ``(topic, payload)`` rows across topics and record the publisher's ``progress``.

        Each write task uses its own offset range in one partition. This leaves offset gaps but avoids a shuffle.
        """
        first_offset = self._first_free_offset()
        task_id = F.spark_partition_id().cast("long")
        task_row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
        records = messages.withColumns(
            {
                "partition_no": task_id % self.partitions,
                "offset_no": first_offset
                + floor_div(task_id, self.partitions) * _ROWS_PER_TASK
                + task_row_index,
                "arrived_at": F.current_timestamp(),
            }
        )
        self._latest.replace(
            records.select(*MESSAGE_SCHEMA.names), first_offset=first_offset, **progress
        )

    def progress(self) -> dict:
        """Return the publisher's progress as of the latest commit."""
        return self._latest.progress()

    def read(self, *topics: str) -> DataFrame:
        spark = self.location.spark
        if not self.location.last_match(f"{COMMIT_GLOB}/topic=*"):
            return empty_dataframe(spark, MESSAGE_SCHEMA)
        return _filter_topics(
            spark.read.schema(MESSAGE_SCHEMA).parquet(self.location.path), topics
        )

    def _stream(self, topic: str) -> DataFrame:
        file_schema = StructType(
            [column for column in MESSAGE_SCHEMA if column.name != "topic"]
        )
        topic_glob = self.location / COMMIT_GLOB / f"topic={topic}"
        records = (
            self.location.spark.readStream.schema(file_schema)
            .options(**self.options)
            .parquet(topic_glob.path)
        )
        return records.select(F.lit(topic).alias("topic"), "*")

    @cached_property
    def _latest(self) -> Table:
        """A table holding the latest published batch. Earlier commits stay on disk, and subscribers read them all."""
        return Table(self.location, partition_by=["topic"])

    def _first_free_offset(self) -> int:
        """Return an offset above all existing ones. The latest batch contains the maximum unless it was empty."""
        max_offset = (
            self._latest.read().agg(F.max("offset_no")).first()[0]
            if self._latest.exists()
            else None
        )
        return (
            self.progress().get("first_offset", 0)
            if max_offset is None
            else max_offset + 1
        )


Broker = KafkaTopics | FolderTopics


def recorded_topics(spark: SparkSession, data_dir: str) -> RecordedTopics:
    """Return a source for the recorded topics in ``data_dir``."""
    return RecordedTopics(spark, table_path(data_dir, "topic_messages"))


def open_broker(spark: SparkSession, address: str, **options: str) -> Broker:
    """Return `KafkaTopics` for ``kafka://host:port[,host:port]``, or `FolderTopics` for any other address."""
    if address.startswith("kafka://"):
        return KafkaTopics(spark, address.removeprefix("kafka://"), options)
    return FolderTopics(Location(spark, address), options)


def open_topics(spark: SparkSession, address: str, **options: str) -> TopicSource:
    """Return `RecordedTopics` for a path ending in ``.parquet``; otherwise delegate to `open_broker`."""
    if address.endswith(".parquet"):
        return RecordedTopics(spark, address, options)
    return open_broker(spark, address, **options)


def _filter_topics(records: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    return (records.where(F.col("topic").isin(*topics)) if topics else records).select(
        *MESSAGE_SCHEMA.names
    )
