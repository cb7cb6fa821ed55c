"""Jobs that analyze each vehicle's trips, drivers and faults from the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from axlewise.operators import components, faults, trips, utilization
from axlewise.sources.datasets import load_readings


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trip's time span, distance, speeding and faults."""
    return trips.trip_summaries(load_readings(spark, data_dir))


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive speeding readings into episodes, each with its time span and maximum speed."""
    return trips.speeding_episodes(load_readings(spark, data_dir))


def driver_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily driving minutes per license, and the minutes that overlap across vehicles."""
    return trips.driver_hours(load_readings(spark, data_dir))


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driving time and the peak number of concurrently active vehicles per hour."""
    return utilization.fleet_utilization(load_readings(spark, data_dir))


def fuel_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distance, fuel consumption and refuelling per vehicle."""
    return trips.fuel_economy(load_readings(spark, data_dir))


def odometer_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings where the odometer decreased, and report whether it recovered."""
    return trips.odometer_rollbacks(load_readings(spark, data_dir))


def owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's driver history as validity intervals (SCD Type 2)."""
    return trips.owner_history(load_readings(spark, data_dir))


def resample_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's readings to one-minute intervals, forward-filling gaps under five minutes."""
    return trips.resample_minutes(load_readings(spark, data_dir))


def driver_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of vehicles linked by shared licenses."""
    return components.driver_vehicle_groups(load_readings(spark, data_dir))


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive faulty readings into episodes with onset and recovery times."""
    return faults.fault_episodes(load_readings(spark, data_dir))


def time_to_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve: the fraction of engines still healthy after each duration in minutes."""
    return faults.time_to_fault(load_readings(spark, data_dir))


def pre_fault_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the vehicle's operating conditions in the five minutes before each fault onset."""
    return faults.pre_fault_conditions(load_readings(spark, data_dir))
