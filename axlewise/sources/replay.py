"""Replay recorded messages in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewise.sources.files import work_folder


class Replay:
    """Split messages into equal arrival-time intervals and feed them to a stream one batch at a time.

    Reading a recording as a single backlog produces no late data or intermediate results. A replay shows how a job
    would have behaved live. The last interval includes its upper bound, and the messages are not modified.
    """

    def __init__(self, messages: DataFrame, num_batches: int):
        self._spark = messages.sparkSession
        self._schema = messages.schema
        work_dir = work_folder(self._spark)
        self._waiting = work_dir / "waiting"
        self._delivered = work_dir / "delivered"
        self._numbers = iter(range(num_batches))

        arrival_micros = F.unix_micros("arrived_at")
        min_arrival, max_arrival = (
            messages.agg(F.min(arrival_micros), F.max(arrival_micros))
            .na.fill(0)
            .first()
        )
        scaled_elapsed = (arrival_micros - min_arrival) * num_batches
        boundary_flags = [
            (scaled_elapsed >= (max_arrival - min_arrival) * i).cast("int")
            for i in range(1, num_batches)
        ]
        batched_df = messages.withColumn("delivery", sum(boundary_flags, F.lit(0)))
        batched_df.write.partitionBy("delivery").parquet(self._waiting.path)

    def stream(self) -> DataFrame:
        """Return a stream of the messages in all published and future batches."""
        return self._spark.readStream.schema(self._schema).parquet(
            (self._delivered / "*").path
        )

    def deliver_next(self) -> bool:
        """Atomically publish the next non-empty batch. Return False if none remain."""
        for batch_number in self._numbers:
            batch_dir = self._waiting / f"delivery={batch_number}"
            if batch_dir.exists():
                batch_dir.publish_as(self._delivered / str(batch_number))
                return True
        return False
