"""Spatial aggregations on a 0.01-degree grid: traffic, origin-destination flows and engine fault zones."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from axlewise.functions.geo import grid_cell, has_valid_position
from axlewise.functions.measures import activity_counts
from axlewise.functions.numbers import floor_div
from axlewise.functions.times import MINUTE, seconds_between
from axlewise.operators.components import MAX_TASK_EDGES, with_component_totals
from axlewise.operators.sequences import vehicle_timelines
from axlewise.operators.trips import with_trip_start
from axlewise.sources.files import materialize

# Cell ids are row-major. The row width exceeds the 36,001 cells per row, so neighbor offsets never wrap around.
_ROW_WIDTH = 40_000
# East, north-west, north and north-east. The other four directions are covered by symmetry.
_FORWARD_NEIGHBORS = (1, _ROW_WIDTH - 1, _ROW_WIDTH, _ROW_WIDTH + 1)


def map_cell_report(readings: DataFrame) -> DataFrame:
    """Aggregate traffic, speeding and faults per grid cell for readings with a valid position."""
    reading_count, *event_counts = activity_counts()
    return _group_by_cell(readings).agg(
        reading_count,
        F.count_distinct("vehicle_id").alias("vehicles"),
        *event_counts,
        F.avg("speed").alias("avg_speed"),
    )


def trip_flows(readings: DataFrame, cells_per_district: int = 10) -> DataFrame:
    """Count trips by origin and destination district, where a district is a square of grid cells.

    Trips are built from readings with a valid position. Single-reading trips are excluded.
    """
    district = F.array(
        *[
            floor_div(grid_cell(F.col(name)), cells_per_district)
            for name in ("latitude", "longitude")
        ]
    )
    sort_key = F.struct("timestamp", "id")
    trips = (
        with_trip_start(vehicle_timelines(readings.where(has_valid_position())))
        .withColumn("district", district.cast("array<int>"))
        .groupBy("vehicle_id", "started_at")
        .agg(
            F.min_by("district", sort_key).alias("from"),
            F.max_by("district", sort_key).alias("to"),
            F.max("timestamp").alias("ended_at"),
        )
        .where(F.col("ended_at") > F.col("started_at"))
    )
    keys = [
        F.col(end)[i].alias(f"{end}_{axis}")
        for end in ("from", "to")
        for i, axis in enumerate(("lat", "lon"))
    ]
    return trips.groupBy(*keys).agg(
        F.count("*").alias("trips"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.avg(seconds_between("started_at", "ended_at") / MINUTE).alias("avg_minutes"),
    )


def fault_zones(
    readings: DataFrame,
    min_faults: int = 3,
    min_fault_rate: float = 0.25,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Return each fault hotspot cell with its zone, a connected component of adjacent hotspot cells.

    A zone is identified by its southernmost cell, with ties broken by the westernmost.
    """
    fault_count = F.col("fault_readings")
    hotspots = materialize(
        _group_by_cell(readings)
        .agg(*activity_counts())
        .where(
            (fault_count >= min_faults)
            & (fault_count >= F.col("readings") * min_fault_rate)
        )
        .select("cell_lat", "cell_lon", fault_count, _cell_id().alias("node"))
    )
    neighbors = F.array(*[F.col("node") + offset for offset in _FORWARD_NEIGHBORS])
    edges = hotspots.select(
        F.col("node").alias("source"), F.explode(neighbors).alias("target")
    )
    min_cell = F.min(F.struct("cell_lat", "cell_lon"))
    return with_component_totals(
        hotspots,
        edges.join(hotspots.select(F.col("node").alias("target")), "target", "semi"),
        min_cell.cell_lat.alias("zone_lat"),
        min_cell.cell_lon.alias("zone_lon"),
        F.count("*").alias("zone_cells"),
        F.sum(fault_count).alias("zone_fault_readings"),
        max_task_edges=max_task_edges,
    )


def _group_by_cell(readings: DataFrame) -> GroupedData:
    cell_keys = grid_cell(F.col("latitude")).alias("cell_lat"), grid_cell(
        F.col("longitude")
    ).alias("cell_lon")
    return readings.where(has_valid_position()).groupBy(*cell_keys)


def _cell_id() -> Column:
    return F.col("cell_lat") * _ROW_WIDTH + F.col("cell_lon")
