"""Jobs that compute exact and approximate fleet statistics from the stored table."""

from pyspark.sql import DataFrame, SparkSession

from axlewise.functions.measures import DEFAULT_THRESHOLDS, Thresholds
from axlewise.operators import estimates, reports
from axlewise.sources.datasets import load_readings
from axlewise.sources.files import work_folder
from axlewise.sources.sinks import Output, write_output, store
from axlewise.sources.tables import Table


def fleet_report(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    output: Output | None = None,
) -> DataFrame:
    """Aggregate the whole table into one row with the speeding count and the fault, tire and engine averages."""
    report = reports.fleet_report(load_readings(spark, data_dir), thresholds)
    if output:
        write_output(report, output)
    return report


def chunked_report(
    spark: SparkSession,
    data_dir: str,
    size: int = reports.CHUNK_SIZE,
    output: Output | None = None,
) -> DataFrame:
    """Compute fleet statistics for each chunk of consecutive IDs."""
    report = reports.chunked_report(load_readings(spark, data_dir), size)
    if output:
        write_output(report, output)
    return report


def chunk_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored readings and the chunks needed to hold them."""
    return reports.chunk_count(load_readings(spark, data_dir))


def speeding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the speeding readings."""
    return reports.speeding_count(load_readings(spark, data_dir))


def fault_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed, fuel level and tire pressures over readings with an engine fault."""
    return reports.fault_averages(load_readings(spark, data_dir))


def tire_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pressure of each tire."""
    return reports.tire_averages(load_readings(spark, data_dir))


def engine_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean engine temperature and battery voltage."""
    return reports.engine_averages(load_readings(spark, data_dir))


def windowed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet statistics per 10-second window, to backfill data the stream consumers missed."""
    return reports.windowed_report(load_readings(spark, data_dir))


def vehicle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet statistics per vehicle."""
    return reports.vehicle_report(load_readings(spark, data_dir))


def result_sink(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the vehicle report to CSV and read it back."""
    return store(
        vehicle_report(spark, data_dir),
        work_folder(spark, folder) / "vehicle_report",
        "csv",
    )


def report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet statistics and exact vehicle counts by hour, by day and overall."""
    return reports.report_rollup(load_readings(spark, data_dir))


def top_speeding_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten licenses per day by number of speeding readings."""
    return reports.top_speeding_drivers(load_readings(spark, data_dir))


def sampled_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet statistics from a reproducible 10% random sample of the readings."""
    return estimates.sampled_fleet_report(load_readings(spark, data_dir))


def approx_active_vehicles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store hourly sketches and use them to estimate distinct vehicles by hour, by day and overall."""
    sketches = Table(work_folder(spark, folder) / "hourly_sketches")
    sketches.replace(estimates.hourly_vehicle_sketches(load_readings(spark, data_dir)))
    return estimates.active_vehicles(sketches.read())
