"""Jobs that extract timing metrics from the logs of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from axlewise.operators import run_logs
from axlewise.sources.datasets import load
from axlewise.sources.files import work_folder
from axlewise.sources.tables import Table


def parse_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timing lines of all logs into typed columns."""
    return run_logs.parse_run_log(load(spark, data_dir, "run_log"))


def throughput_summary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the mean seconds per chunk and the mean rows per second over all logs."""
    summary = Table(work_folder(spark, folder) / "throughput")
    summary.replace(run_logs.throughput_summary(load(spark, data_dir, "run_log")))
    return summary.read()


def run_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total duration, warm-up time and effective throughput of each run."""
    return run_logs.run_timings(load(spark, data_dir, "run_log"))
