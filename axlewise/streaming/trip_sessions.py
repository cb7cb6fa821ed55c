"""Sessionize readings into trips and emit each trip's summary after an inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewise.functions.measures import activity_counts, has_vehicle_and_timestamp
from axlewise.functions.times import add_micros
from axlewise.operators.messages import decode_events
from axlewise.operators.trips import TRIP_GAP_SECONDS
from axlewise.sources.sinks import Output, start_output_stream
from axlewise.streaming.consumers import EVENT_TIME_SHIFT_MICROS, with_event_watermark
from axlewise.streaming.runs import StreamRun

# Merge sessions within each partition first, so a high-volume vehicle shuffles only a few rows.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_trip_sessions(
    messages: DataFrame,
    output: Output,
    run: StreamRun,
    gap_seconds: int = TRIP_GAP_SECONDS,
    watermark_delay: str = "5 seconds",
) -> StreamingQuery:
    """Emit each trip once the maximum event time is ``gap_seconds`` plus ``watermark_delay`` past its last reading."""
    events = decode_events(
        messages, ["vehicle_id", "speed", "fuel_level", "engine_status"]
    ).where(has_vehicle_and_timestamp())
    trips = (
        with_event_watermark(events, watermark_delay)
        .groupBy("vehicle_id", F.session_window("timestamp", f"{gap_seconds} seconds"))
        .agg(
            add_micros(F.min("timestamp"), -EVENT_TIME_SHIFT_MICROS).alias(
                "started_at"
            ),
            add_micros(F.max("timestamp"), -EVENT_TIME_SHIFT_MICROS).alias("ended_at"),
            *activity_counts(),
            F.max("speed").alias("max_speed"),
        )
        .drop("session_window")
    )
    return start_output_stream(trips, output, run.with_defaults(_MERGE_BEFORE_SHUFFLE))
