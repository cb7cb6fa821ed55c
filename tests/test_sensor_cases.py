"""Tests for the map, sensor and device jobs on small, hand-computed edge cases."""

import math
import random
from datetime import date

import pytest

from axlewise.operators import devices, maps, sensors
from axlewise.operators.routes import similar_routes
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_reading,
    make_readings_df,
    collect_sorted_tuples,
)

SECONDS_PER_DAY = 86400


def reading_at_location(latitude, longitude, second=0, **fields):
    return make_reading(second, latitude=latitude, longitude=longitude, **fields)


def test_map_cell_report_floors_coordinates_and_counts_distinct_vehicles(spark):
    readings = [
        reading_at_location("0.29", "-0.001", speed=110.0),
        reading_at_location("0.2999", "-0.01", speed=None, engine_status="NOT OK"),
        reading_at_location("0.29", "-0.001", speed=10.0, vehicle_id=None),
        reading_at_location("90", "180", speed=None),
        reading_at_location("90.01", "0"),
        reading_at_location(" 1", "0"),
    ]
    report = maps.map_cell_report(make_readings_df(spark, readings))
    assert collect_sorted_tuples(report) == [
        (29, -1, 3, 1, 1, 1, 60.0),
        (9000, 18000, 1, 1, 0, 0, None),
    ]


def test_trip_flows_group_by_origin_and_destination_district(spark):
    first_trip = [
        reading_at_location("0.09", "-0.01", 0),
        reading_at_location("5", "5", 30),
        reading_at_location("0.1", "0", 60),
    ]
    later_trips = [
        reading_at_location("0", "-0.1", 361),
        reading_at_location("0.19", "0.09", 541),
        reading_at_location("7", "7", 842),
    ]
    assert collect_sorted_tuples(
        maps.trip_flows(make_readings_df(spark, first_trip + later_trips))
    ) == [(0, -1, 1, 0, 2, 1, 2.0)]


def test_fault_zones_connect_diagonally_but_not_across_low_fault_cells_or_antimeridian(
    spark,
):
    # (latitude, longitude) -> (faulty reading count, healthy reading count).
    cells = {
        ("0", "0"): (3, 9),
        ("0.01", "-0.01"): (4, 0),
        ("0", "0.01"): (3, 10),
        ("0", "0.02"): (3, 0),
        ("0", "0.03"): (2, 0),
    }
    cells |= {("1", "180"): (3, 0), ("1.01", "-180"): (3, 0)}
    readings = [
        reading_at_location(*position, engine_status=status)
        for position, (num_faulty, num_healthy) in cells.items()
        for status in ["NOT OK"] * num_faulty + ["OK"] * num_healthy
    ]
    assert collect_sorted_tuples(
        maps.fault_zones(make_readings_df(spark, readings))
    ) == [
        (0, 0, 3, 0, 0, 2, 7),
        (0, 2, 3, 0, 2, 1, 3),
        (1, -1, 4, 0, 0, 2, 7),
        (100, 18000, 3, 100, 18000, 1, 3),
        (101, -18000, 3, 101, -18000, 1, 3),
    ]


@pytest.mark.parametrize("block_cells", [10_000, 40])
def test_similar_routes_match_brute_force(spark, block_cells):
    rng = random.Random(12)
    routes = {
        str(i): set(rng.choices(range(90, 115), k=rng.randint(1, 8))) for i in range(60)
    }
    routes |= {f"depot {i}": {100} for i in range(30)} | {
        "alone": {5000},
        "é": {7},
        "🚗": {7},
        "￿": {7},
    }
    readings = [
        reading_at_location(f"{cell / 100:.2f}", "3", vehicle_id=vehicle)
        for vehicle, cells in routes.items()
        for cell in cells
    ]
    expected = []
    for vehicle, vehicle_cells in routes.items():
        ranked = sorted(
            (
                -len(vehicle_cells & cells) / len(vehicle_cells | cells),
                other,
                len(vehicle_cells & cells),
            )
            for other, cells in routes.items()
        )
        matches = [
            (other, num_shared, -score)
            for score, other, num_shared in ranked
            if num_shared and other != vehicle
        ]
        expected += [
            (vehicle, rank, *match) for rank, match in enumerate(matches[:3], 1)
        ]
    assert collect_sorted_tuples(
        similar_routes(make_readings_df(spark, readings * 2), block_cells=block_cells)
    ) == sorted(expected)


def test_correlations_use_pairwise_complete_rows(spark):
    values = [
        (1.0, 1.0, "OK"),
        (2.0, 3.0, "NOT OK"),
        (3.0, 2.0, "?"),
        (None, 9.0, None),
    ]
    readings = [
        make_reading(speed=speed, fuel_level=fuel, engine_status=status)
        for speed, fuel, status in values
    ]
    correlations = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            sensors.sensor_correlations(make_readings_df(spark, readings))
        )
    }
    assert len(correlations) == 36
    assert correlations["fuel_level", "speed"] == (3, pytest.approx(0.5))
    assert correlations["fault", "speed"] == (2, pytest.approx(1))
    assert correlations["front_left", "speed"] == (3, None)


def test_drift_is_ks_statistic_between_each_day_and_other_days(spark):
    speeds_by_second = {
        0: [1.0, 2.0, 2.0, 9.0],
        SECONDS_PER_DAY: [2.0, 3.0],
        None: [1.0],
    }
    readings = [
        make_reading(second, speed=speed, fuel_level=None if second else 5.0)
        for second, speeds in speeds_by_second.items()
        for speed in speeds
    ]
    drift = [
        row
        for row in collect_sorted_tuples(
            sensors.sensor_drift(make_readings_df(spark, readings))
        )
        if row[0] in ("speed", "fuel_level")
    ]
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    assert drift == [
        ("speed", monday, 4, 2, 0.25),
        ("speed", tuesday, 2, 4, 0.25),
        ("fuel_level", monday, 4, 0, None),
    ]


def test_tire_pressure_trends_are_weekly_and_exclude_implausible_values(spark):
    pressures = {
        -1: 30,
        0: 35,
        SECONDS_PER_DAY: 36,
        2 * SECONDS_PER_DAY: None,
        5 * SECONDS_PER_DAY: 25,
    }
    trends = sensors.tire_pressure_trends(
        make_readings_df(
            spark,
            [make_reading(second, front_left=p) for second, p in pressures.items()],
        )
    )
    assert_same_rows(
        collect_sorted_tuples(
            trends.where("tire = 'front_left'"),
            "week_start",
            "readings",
            "avg_pressure",
            "slope_per_day",
        ),
        [(date(2024, 2, 26), 1, 30.0, None), (date(2024, 3, 4), 2, 30.0, -2.0)],
    )


def test_spike_requires_ten_readings_in_600_seconds_and_ignores_outlier_outside_window(
    spark,
):
    baseline = [
        make_reading(1000 + second, engine_temperature=79.0 + 2 * (second % 2))
        for second in range(10)
    ]
    candidates = [
        make_reading(second, engine_temperature=temperature)
        for second, temperature in ((1600, 83.25), (1600, 83.0), (1611, 99.0))
    ]
    spikes = sensors.temperature_spikes(
        make_readings_df(
            spark, [make_reading(999, engine_temperature=3e38), *baseline, *candidates]
        )
    )
    assert_same_rows(
        collect_sorted_tuples(spikes),
        [(12, "0001", timestamp_at(1600), 83.25, 10, 80.0, math.sqrt(10 / 9))],
    )


def test_outage_must_span_entire_trip_of_at_least_five_readings(spark):
    long_trip = [
        make_reading(second, speed=None, fuel_level=None if second else 9.0)
        for second in range(5)
    ]
    short_trip = [make_reading(305 + second, speed=None) for second in range(4)]
    assert collect_sorted_tuples(
        devices.find_sensor_outages(make_readings_df(spark, long_trip + short_trip))
    ) == [("0001", timestamp_at(0), timestamp_at(4), 5, "speed")]


def test_detects_position_jump_when_distance_exceeds_limit_for_elapsed_time(spark):
    # The limit for a one-minute interval is 6 km. 0.05 degrees is 5.56 km, and 0.06 degrees is 6.67 km.
    readings = [
        reading_at_location("0", "0", 0),
        reading_at_location("0.05", "0", 60),
        reading_at_location("x", "0", 61),
        reading_at_location("0.11", "0", 120),
    ]
    expected = [(4, "0001", timestamp_at(120), 2, 60.0, 0.06 * 6371 * math.pi / 180)]
    assert_same_rows(
        collect_sorted_tuples(
            devices.find_position_jumps(make_readings_df(spark, readings))
        ),
        expected,
    )


def test_detects_clock_error_more_than_thirty_days_from_neighboring_readings(spark):
    readings = [
        make_reading(second)
        for second in (0, 0, 0, 30 * SECONDS_PER_DAY, -31 * SECONDS_PER_DAY, None)
    ] + [make_reading(-99 * SECONDS_PER_DAY, id=1000)]
    assert collect_sorted_tuples(
        devices.find_clock_errors(make_readings_df(spark, readings))
    ) == [(5, "0001", timestamp_at(-31 * SECONDS_PER_DAY), timestamp_at(0), -31.0)]
