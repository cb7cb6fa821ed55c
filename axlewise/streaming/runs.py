"""Run configuration for streaming jobs: checkpoint location, trigger and Spark settings."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from axlewise.session import shuffle_partitions, using_settings
from axlewise.sources.files import Location

_QUERY_START_LOCK = threading.Lock()


class ProgressTrackingSink(Protocol):
    """A sink that commits progress metadata with each write."""

    def progress(self) -> dict: ...


@dataclass(frozen=True)
class StreamRun:
    """A run that processes the available data and exits or, if ``every`` sets a trigger interval, runs until stopped."""

    checkpoint: Location
    every: str | None = None
    settings: Mapping[str, object] = field(default_factory=dict)

    def of(self, job_name: str) -> "StreamRun":
        """Return a copy with a separate checkpoint subdirectory for ``job_name``."""
        return replace(self, checkpoint=self.checkpoint / job_name)

    def with_defaults(self, settings: Mapping[str, object]) -> "StreamRun":
        """Return a copy with default Spark ``settings``. The run's existing settings take precedence."""
        return replace(self, settings={**settings, **self.settings})

    def start(self, writer: DataStreamWriter, mode: str = "append") -> StreamingQuery:
        """Start ``writer``. The query keeps its settings in a cloned session, leaving the original unchanged."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            writer.outputMode(mode)
            .trigger(**trigger)
            .option("checkpointLocation", self.checkpoint.path)
        )
        # State store partitions are never coalesced, so the partition count must be right from the first run.
        spark = self.checkpoint.spark
        settings = {
            "spark.sql.shuffle.partitions": shuffle_partitions(spark),
            **self.settings,
        }
        with _QUERY_START_LOCK, using_settings(spark, settings):
            return writer.start()

    def for_each(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch_df, batch_id)`` for every micro-batch.

        After a crash, Spark replays the uncommitted micro-batch with the same rows and the same ID.
        """

        def on_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = (self.checkpoint / "metadata").read_json()["id"]
            handler(batch_df, f"{query_id}/{batch_number}")

        return self.start(stream.writeStream.foreachBatch(on_batch), mode)

    def commit_each(
        self,
        stream: DataFrame,
        sink: ProgressTrackingSink,
        write: Callable[..., None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that writes each micro-batch exactly once using ``write``, a method of ``sink``."""

        def commit_batch(batch_df: DataFrame, batch_id: str) -> None:
            if has_committed_batch(sink, batch_id):
                # Stateful operators save their state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                write(batch_df, delivery=batch_id)

        return self.for_each(stream, commit_batch, mode)


def has_committed_batch(sink: ProgressTrackingSink, batch_id: str) -> bool:
    """Return whether ``sink`` already committed this micro-batch. Only the latest one is replayed after a crash."""
    return sink.progress().get("delivery") == batch_id
