"""Jobs that compute sensor statistics and detect anomalies in the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from axlewise.operators import devices, estimates, sensors
from axlewise.sources.datasets import load_readings


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's correlation with the other sensors and with engine faults."""
    return sensors.sensor_correlations(load_readings(spark, data_dir))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sensor's daily distribution drift against the rest of its history."""
    return sensors.sensor_drift(load_readings(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's percentiles for healthy and for faulty engines, to set alert thresholds."""
    return estimates.sensor_quantiles(load_readings(spark, data_dir))


def tire_pressure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly pressure trend of each tire to detect slow leaks."""
    return sensors.tire_pressure_trends(load_readings(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect engine temperature spikes relative to each vehicle's trailing 10-minute window."""
    return sensors.temperature_spikes(load_readings(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that reported no values for an entire trip."""
    return devices.find_sensor_outages(load_readings(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that a vehicle could not have reached from its previous position."""
    return devices.find_position_jumps(load_readings(spark, data_dir))


def clock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose timestamp is more than a month away from those of neighboring stored rows."""
    return devices.find_clock_errors(load_readings(spark, data_dir))
