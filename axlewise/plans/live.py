"""Streaming jobs that ingest or monitor full readings by replaying the recorded topics."""

from pyspark.sql import DataFrame, SparkSession

from axlewise.operators.batteries import low_voltage_thresholds, filter_low_voltage
from axlewise.schemas import FULL_TOPIC
from axlewise.sources.datasets import load_readings, stream_parquet, table_path
from axlewise.sources.files import work_folder
from axlewise.sources.sinks import Output, start_output_stream, read_output
from axlewise.sources.tables import Table
from axlewise.sources.topics import FolderTopics, recorded_topics
from axlewise.streaming.chatty_vehicles import HeavyHitterVehicles
from axlewise.streaming.fault_alerts import FaultAlerts
from axlewise.streaming.ingest import ingest_in_runs
from axlewise.streaming.repeats import DEDUP_RETENTION, start_deduplication
from axlewise.streaming.runs import StreamRun
from axlewise.streaming.speeding_then_fault import SpeedingThenFault
from axlewise.streaming.system import TelemetrySystem
from axlewise.streaming.trip_sessions import start_trip_sessions
from axlewise.streaming.upserts import VehicleState


def telemetry_end_to_end(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the full pipeline, from raw readings through topics and windowed consumers to the table summary."""
    work_dir = work_folder(spark, folder)
    system = TelemetrySystem(FolderTopics(work_dir / "topics"), work_dir)
    system.run(stream_parquet(spark, table_path(data_dir, "sensor_readings")))
    return system.summary()


def stream_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None, runs: int = 2
) -> DataFrame:
    """Ingest each well-formed message as a numbered row, restarting the stream between runs."""
    work_dir = work_folder(spark, folder)
    table = Table(work_dir / "car_telemetry")
    ingest_in_runs(
        recorded_topics(spark, data_dir), table, Table(work_dir / "quarantine"), runs
    )
    return table.read()


def stream_drop_repeats(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    memory: str = DEDUP_RETENTION,
) -> DataFrame:
    """Deduplicate readings that were sent more than once due to producer retries.

    ``memory`` is the deduplication retention period. Readings that lag both the latest reading from an
    earlier batch and the broker timestamp by more than this period are dropped as late data.
    """
    work_dir = work_folder(spark, folder)
    table = Table(work_dir / "readings")
    run = StreamRun(work_dir / "checkpoint")
    start_deduplication(
        _subscribe_full_topic(spark, data_dir), table, run, memory
    ).awaitTermination()
    return table.read()


def stream_vehicle_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest reading per vehicle, seeded from the stored table and upserted from the stream."""
    work_dir = work_folder(spark, folder)
    state = VehicleState(work_dir / "vehicles")
    state.seed(load_readings(spark, data_dir))
    state.follow(
        _subscribe_full_topic(spark, data_dir), StreamRun(work_dir / "checkpoint")
    ).awaitTermination()
    return state.read()


def stream_trip_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize readings with a five-minute inactivity gap and return a summary of each completed trip."""
    work_dir = work_folder(spark, folder)
    output = Output((work_dir / "trips").path)
    start_trip_sessions(
        _subscribe_full_topic(spark, data_dir),
        output,
        StreamRun(work_dir / "checkpoint"),
    ).awaitTermination()
    return read_output(spark, output)


def stream_fault_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit an alert when a vehicle reports three consecutive faults, and another when it recovers."""
    work_dir = work_folder(spark, folder)
    alerts = FaultAlerts(work_dir)
    alerts.follow(
        _subscribe_full_topic(spark, data_dir), StreamRun(work_dir / "checkpoint")
    ).awaitTermination()
    return alerts.read()


def stream_speeding_then_fault(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return faults that occur within one minute after a speeding event for the same vehicle."""
    work_dir = work_folder(spark, folder)
    matches = SpeedingThenFault(work_dir)
    matches.follow(
        _subscribe_full_topic(spark, data_dir), StreamRun(work_dir / "checkpoint")
    ).awaitTermination()
    return matches.read()


def stream_battery_deviation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return streamed readings with a voltage below the vehicle's historical 5th percentile."""
    work_dir = work_folder(spark, folder)
    thresholds = Table(work_dir / "limits")
    output = Output((work_dir / "flagged").path)
    if not thresholds.exists():
        thresholds.replace(low_voltage_thresholds(load_readings(spark, data_dir)))
    low_voltage_df = filter_low_voltage(
        _subscribe_full_topic(spark, data_dir), thresholds.read()
    )
    start_output_stream(
        low_voltage_df, output, StreamRun(work_dir / "checkpoint")
    ).awaitTermination()
    return read_output(spark, output)


def approx_chatty_vehicles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Find vehicles that send more than 0.2% of all messages, using a fixed-size heavy-hitters sketch."""
    work_dir = work_folder(spark, folder)
    heavy_hitters = HeavyHitterVehicles(work_dir / "summary")
    heavy_hitters.follow(
        _subscribe_full_topic(spark, data_dir), StreamRun(work_dir / "checkpoint")
    ).awaitTermination()
    return heavy_hitters.read()


def _subscribe_full_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return recorded_topics(spark, data_dir).subscribe(FULL_TOPIC)
