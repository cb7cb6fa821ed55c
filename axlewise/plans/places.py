"""Geospatial jobs that analyze vehicle routes and engine fault locations."""

from pyspark.sql import DataFrame, SparkSession

from axlewise.operators import maps, proximity, routes, tracks
from axlewise.sources.datasets import load_readings


def map_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, speeding and faults by 0.01-degree grid cell."""
    return maps.map_cell_report(load_readings(spark, data_dir))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and mean duration per origin-destination pair of 0.1-degree districts."""
    return maps.trip_flows(load_readings(spark, data_dir))


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vehicle, find the three most similar vehicles by overlap of visited grid cells."""
    return routes.similar_routes(load_readings(spark, data_dir))


def fault_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with many engine faults into zones."""
    return maps.fault_zones(load_readings(spark, data_dir))


def nearby_fault_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fault onsets within 500 meters of another vehicle's fault onset."""
    return proximity.nearby_fault_onsets(load_readings(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the points needed to preserve its shape."""
    return tracks.simplify_tracks(load_readings(spark, data_dir))
