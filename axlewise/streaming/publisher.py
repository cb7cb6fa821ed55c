"""Publish raw readings to their topics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from axlewise.operators.messages import Routes, route_topics, with_event_time
from axlewise.schemas import DEFAULT_ROUTES
from axlewise.sources.topics import Broker
from axlewise.streaming.runs import StreamRun


def as_messages(readings: DataFrame, routes: Routes = DEFAULT_ROUTES) -> DataFrame:
    """Route readings to topics, taking event time from ``captured_at``, ``timestamp`` or else the current time."""
    time_column = next(
        (name for name in ("captured_at", "timestamp") if name in readings.columns),
        None,
    )
    return route_topics(with_event_time(readings, time_column), routes)


def publish_readings(
    readings: DataFrame, broker: Broker, routes: Routes = DEFAULT_ROUTES
) -> None:
    """Publish a batch of readings, one JSON message per reading and route."""
    broker.publish(as_messages(readings, routes))


def start_publisher(
    readings: DataFrame, broker: Broker, run: StreamRun, routes: Routes = DEFAULT_ROUTES
) -> StreamingQuery:
    """Publish a stream of readings, resuming from the checkpoint on restart."""
    return run.commit_each(as_messages(readings, routes), broker, broker.publish)
