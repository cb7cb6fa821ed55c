"""Streaming deduplication of readings resent by producer retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewise.functions.times import MINUTE, floor_time
from axlewise.operators.messages import decode_events
from axlewise.schemas import READING_SCHEMA, READING_FIELDS
from axlewise.sources.tables import Table
from axlewise.streaming.runs import StreamRun

DEDUP_RETENTION = "6 hours"


def start_deduplication(
    messages: DataFrame, table: Table, run: StreamRun, memory: str = DEDUP_RETENTION
) -> StreamingQuery:
    """Append the first occurrence of each distinct reading to ``table``.

    ``memory`` is the watermark delay. State behind the watermark is evicted, and late readings are dropped and reported
    as ``numRowsDroppedByWatermark`` in the query progress. The watermark follows the maximum event time of earlier
    micro-batches, capped at the broker arrival time, so a future-dated reading cannot cause others to be dropped.

    Streaming ``dropDuplicates`` would shuffle every duplicate of a reading to one task. An aggregation combines
    duplicates before the shuffle: it tracks the first and last micro-batch containing each reading, and the reading
    is new exactly when the two are equal.
    """
    # Spark's watermark starts at the epoch, so it would drop readings from a producer whose clock was never set.
    event_time = F.greatest("timestamp", F.timestamp_seconds(F.lit(1)))
    readings = decode_events(messages).select(
        *READING_FIELDS, event_time.alias("age"), F.current_timestamp().alias("seen")
    )
    # Spark uses the minimum of the two watermarks. These rows have a null "seen", so they are never emitted.
    arrival_times = messages.select(floor_time("arrived_at", MINUTE).alias("age"))
    deduplicated = (
        readings.withWatermark("age", memory)
        .unionByName(
            arrival_times.withWatermark("age", memory), allowMissingColumns=True
        )
        .groupBy("age", *READING_FIELDS)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        .where("is_new")
        .select(*READING_FIELDS)
    )
    table.declare(READING_SCHEMA)
    return run.commit_each(deduplicated, table, table.append, mode="update")
