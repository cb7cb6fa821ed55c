"""Streaming jobs that run windowed aggregations over the recorded topics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewise.schemas import FULL_TOPIC
from axlewise.sources.files import work_folder
from axlewise.sources.replay import Replay
from axlewise.sources.sinks import Output, read_output
from axlewise.sources.topics import recorded_topics
from axlewise.streaming.consumers import (
    CONSUMERS,
    Consumer,
    start_window_output,
    reading_counts,
)
from axlewise.streaming.runs import StreamRun
from axlewise.streaming.window_totals import SlidingAverages


def stream_car_averages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute mean engine temperature, battery voltage and tire pressures per closed 10-second window."""
    return _run_until_caught_up(CONSUMERS["car"], spark, data_dir, folder)


def stream_engine_averages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute mean engine temperature and battery voltage per closed 10-second window of the engine topic."""
    return _run_until_caught_up(CONSUMERS["engine"], spark, data_dir, folder)


def stream_speeding_count(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count speeding readings per 10-second window in complete output mode."""
    return _run_until_caught_up(CONSUMERS["general"], spark, data_dir, folder)


def stream_fault_averages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute mean speed, fuel level and tire pressures during engine faults per closed 10-second window."""
    return _run_until_caught_up(CONSUMERS["diagnostics"], spark, data_dir, folder)


def stream_long_averages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute engine, battery and tire averages per 10-minute window with an 11-minute watermark delay."""
    return _run_until_caught_up(CONSUMERS["long"], spark, data_dir, folder)


def stream_fleet_dashboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Combine fleet statistics from three topics into one row per window closed by the slowest topic's watermark."""
    return _run_until_caught_up(CONSUMERS["dashboard"], spark, data_dir, folder)


def tumbling_window(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count readings on the full topic per closed 10-second tumbling window."""
    return _run_until_caught_up(
        Consumer(reading_counts, (FULL_TOPIC,)), spark, data_dir, folder
    )


def output_modes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the speeding count in append and complete modes to show which windows append has not yet emitted."""
    work_dir = work_folder(spark, folder)
    append_counts, complete_counts = (
        _run_until_caught_up(
            replace(CONSUMERS["general"], mode=mode),
            spark,
            data_dir,
            (work_dir / mode).path,
        ).select(F.lit(mode).alias("mode"), "*")
        for mode in ("append", "complete")
    )
    return append_counts.unionByName(complete_counts)


def event_watermark(
    spark: SparkSession, data_dir: str, deliveries: int = 6
) -> DataFrame:
    """Replay a topic in arrival order and count readings per window, using a watermark to drop late data."""
    work_dir = work_folder(spark)
    replay = Replay(
        recorded_topics(spark, data_dir).read("aggregation_car"), deliveries
    )
    output = Output((work_dir / "windows").path)
    run = StreamRun(work_dir / "checkpoint", every="0 seconds")
    query = start_window_output(reading_counts(replay.stream()), output, run)
    try:
        while replay.deliver_next():
            query.processAllAvailable()
    finally:
        query.stop()
    return read_output(spark, output)


def stream_sliding_averages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update engine and battery metrics over one-minute windows sliding every 10 seconds as messages arrive."""
    work_dir = work_folder(spark, folder)
    averages = SlidingAverages(work_dir / "windows")
    messages = recorded_topics(spark, data_dir).subscribe("aggregation_engine")
    averages.follow(messages, StreamRun(work_dir / "checkpoint")).awaitTermination()
    return averages.read()


def _run_until_caught_up(
    consumer: Consumer, spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    """Run ``consumer`` until it has processed all recorded messages, and return its full output."""
    work_dir = work_folder(spark, folder)
    output = Output((work_dir / "windows").path)
    consumer.start(
        recorded_topics(spark, data_dir), output, StreamRun(work_dir / "checkpoint")
    ).awaitTermination()
    return read_output(spark, output)
