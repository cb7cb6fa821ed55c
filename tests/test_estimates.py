"""Tests for the error bounds of approximate aggregations and the determinism of synthetic telemetry."""

import math
import re
from bisect import bisect_left, bisect_right
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from axlewise.functions.measures import fleet_average_inputs
from axlewise.operators import estimates
from axlewise.plans import reports, sensors, sql
from axlewise.session import using_settings
from axlewise.sources.datasets import load_readings
from axlewise.sources.synthetic import synth_telemetry
from tests.helpers import (
    query_duckdb,
    make_reading,
    make_readings_df,
    collect_sorted_tuples,
)


def test_approx_vehicle_counts_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rollup_query = sql.load_statement("report_rollup").replace(
        "car_telemetry", sql.load_statement("attributed")
    )
    exact = {row[:2]: row[2:5] for row in query_duckdb(data_dir, rollup_query)}
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            reports.approx_active_vehicles(spark, data_dir)
        )
    }
    assert estimated.keys() == exact.keys()
    for period, (reading_count, *vehicle_counts) in exact.items():
        assert estimated[period][0] == reading_count
        assert estimated[period][1:] == pytest.approx(vehicle_counts, rel=0.05, abs=2)


def test_sketch_size_is_bounded_and_empty_id_is_counted(spark):
    fleet_df = synth_telemetry(spark, 200_000, per_second=10**6).withColumn(
        "vehicle_id", F.col("id").cast("string")
    )
    sketches_df = estimates.hourly_vehicle_sketches(
        fleet_df.union(make_readings_df(spark, [make_reading(vehicle_id="")]))
    )
    assert sketches_df.agg(F.max(F.length("vehicles"))).first()[0] < 20_000
    hourly_df = estimates.active_vehicles(sketches_df).where(F.col("grain") == "hour")
    assert collect_sorted_tuples(hourly_df, "vehicles") == [
        (1,),
        (pytest.approx(200_000, rel=0.05),),
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    query = f"""SELECT sensor, engine_status, list(value ORDER BY value) FROM {sql.load_statement("sensor_values")}
                WHERE {sql.load_statement("known_status")} GROUP BY ALL"""
    groups = {
        (sensor, status): values
        for sensor, status, values in query_duckdb(data_dir, query)
    }
    rows = collect_sorted_tuples(sensors.approx_sensor_quantiles(spark, data_dir))
    assert len(rows) == 5 * len(groups)
    for sensor, status, percentile, count, estimate in rows:
        values = groups[sensor, status]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 1 + count / 1000
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_sampled_report_is_within_tolerance_and_independent_of_partitioning(
    spark, data_dir
):
    readings = load_readings(spark, data_dir)
    sampled = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(reports.sampled_fleet_report(spark, data_dir))
    }
    repartitioned = collect_sorted_tuples(
        estimates.sampled_fleet_report(readings.repartition(5)), "measure", "sampled"
    )
    assert dict(repartitioned) == {
        measure: sample_size for measure, (_, sample_size) in sampled.items()
    }

    ((speeding_count,),) = query_duckdb(data_dir, sql.load_statement("speeding_count"))
    assert abs(
        sampled.pop("speed_fuel_count")[0] - speeding_count
    ) <= 30 + 15 * math.sqrt(speeding_count)
    population = readings.withColumns(fleet_average_inputs()).toArrow()
    assert len(sampled) == 12
    for measure, (estimate, sample_size) in sampled.items():
        values = population[measure].drop_null().to_pylist()
        assert abs(estimate - fmean(values)) <= 20 * pstdev(values) / math.sqrt(
            len(values)
        )
        assert sample_size == pytest.approx(len(values) / 10, rel=0.2)


def test_synthetic_telemetry_depends_on_seed_not_parallelism(spark):
    baseline = collect_sorted_tuples(synth_telemetry(spark, 50, seed=1))
    with using_settings(spark, {"spark.sql.leafNodeDefaultParallelism": 3}):
        assert collect_sorted_tuples(synth_telemetry(spark, 50, seed=1)) == baseline
    assert collect_sorted_tuples(synth_telemetry(spark, 50, seed=2)) != baseline
