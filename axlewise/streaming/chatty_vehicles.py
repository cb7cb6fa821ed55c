"""Detect heavy-hitter vehicles in a topic using a fixed-size Misra-Gries summary.

The merge step follows Agarwal et al., "Mergeable summaries" (2012).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from axlewise.operators.messages import decode_readings
from axlewise.schemas import struct_of
from axlewise.sources.files import Location, materialize
from axlewise.sources.tables import Table
from axlewise.streaming.runs import StreamRun


class HeavyHitterVehicles:
    """Track at most ``counters`` vehicles, each undercounted by less than ``1 / counters`` of all messages."""

    def __init__(self, location: Location, counters: int = 2000):
        self.summary = Table(location)
        self._counters = counters

    def follow(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a streaming query that counts messages per vehicle, ignoring null vehicle IDs."""
        self.summary.declare(struct_of(vehicle_id=StringType(), messages=LongType()))
        vehicle_ids = (
            decode_readings(messages, ["vehicle_id"]).select("vehicle_id").dropna()
        )
        return run.commit_each(vehicle_ids, self.summary, self._merge)

    def read(self, share: float = 0.002) -> DataFrame:
        """Return every vehicle that may have sent more than ``share`` of all messages, with its estimated count."""
        progress = self.summary.progress()
        total = progress.get("total", 0)
        undercount = progress.get("undercount", 0)
        candidates = self.summary.read().where(
            F.col("messages") + undercount > share * total
        )
        return candidates.withColumn("total_messages", F.lit(total).cast("long"))

    def _merge(self, vehicle_ids: DataFrame, delivery: str) -> None:
        """Merge a micro-batch's counts into the summary, then decrement all counters by the largest evicted count.

        Only a top-k pass over the counts is needed. The rollup's grand total is the largest, so it is included.
        """
        unit_count = F.lit(1).cast("long")
        top_counts = materialize(
            vehicle_ids.withColumns({"messages": unit_count, "new": unit_count})
            .unionByName(self.summary.read(), allowMissingColumns=True)
            .rollup("vehicle_id")
            .agg(F.sum("messages").alias("messages"), F.count("new").alias("new"))
            .orderBy(F.desc("messages"))
            .limit(self._counters + 2)
        )
        over_capacity = F.count("vehicle_id") > self._counters
        new_count, decrement = (
            top_counts.agg(F.max("new"), F.when(over_capacity, F.min("messages")))
            .na.fill(0)
            .first()
        )
        adjusted_counts = top_counts.dropna().select(
            "vehicle_id", (F.col("messages") - decrement).alias("messages")
        )
        progress = self.summary.progress()
        self.summary.replace(
            adjusted_counts.where(F.col("messages") > 0),
            delivery=delivery,
            total=progress.get("total", 0) + new_count,
            undercount=progress.get("undercount", 0) + decrement,
        )
