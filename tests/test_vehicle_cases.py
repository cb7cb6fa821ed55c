"""Edge case tests for the per-vehicle jobs, using small inputs and hand-computed expected results."""

import math
from datetime import date
from decimal import Decimal

from axlewise.operators import components, faults, reports, trips
from axlewise.operators.utilization import fleet_utilization
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_reading,
    make_readings_df,
    collect_sorted_tuples,
)

DAY, HOUR = 86400, 3600
KM_PER_DEGREE = 6371 * math.pi / 180


def fault_reading(second, **fields):
    return make_reading(second, engine_status="NOT OK", **fields)


def test_trip_splits_only_when_gap_exceeds_300_seconds(spark):
    readings = [
        make_reading(0, latitude="10", speed=100.0),
        fault_reading(300, latitude="n/a", speed=None),
        make_reading(600, latitude="11", speed=120.0),
        make_reading(901, latitude="50", speed=None),
        make_reading(None),
        make_reading(5, vehicle_id=None),
    ]
    expected = [
        ("0001", timestamp_at(0), timestamp_at(600), 3, 1, 1, 110.0, KM_PER_DEGREE),
        ("0001", timestamp_at(901), timestamp_at(901), 1, 0, 0, None, 0.0),
    ]
    assert_same_rows(
        collect_sorted_tuples(trips.trip_summaries(make_readings_df(spark, readings))),
        expected,
    )


def test_speeding_episode_ends_on_non_speeding_reading_or_gap_but_not_null_speed(spark):
    speeds = {0: 101.0, 10: None, 300: 130.0, 601: 102.0, 602: 100.0, 603: 103.0}
    episodes_df = trips.speeding_episodes(
        make_readings_df(
            spark,
            [make_reading(second, speed=speed) for second, speed in speeds.items()],
        )
    )
    assert collect_sorted_tuples(episodes_df) == [
        (1, "0001", timestamp_at(0), timestamp_at(300), 2, 130.0),
        (4, "0001", timestamp_at(601), timestamp_at(601), 1, 102.0),
        (6, "0001", timestamp_at(603), timestamp_at(603), 1, 103.0),
    ]


def test_driver_minute_in_two_vehicles_is_counted_once_and_reported_as_overlap(spark):
    readings = [
        make_reading(0),
        make_reading(59, vehicle_id="2"),
        make_reading(60),
        make_reading(61),
        make_reading(DAY),
    ]
    hours_df = trips.driver_hours(
        make_readings_df(
            spark, [*readings, make_reading(200, driving_license_number="")]
        )
    )
    assert collect_sorted_tuples(hours_df) == [
        ("00000001", date(2024, 3, 4), timestamp_at(0), timestamp_at(60), 2, 1),
        ("00000001", date(2024, 3, 5), timestamp_at(DAY), timestamp_at(DAY), 1, 0),
    ]


def test_utilization_reports_active_seconds_and_earliest_peak_per_hour(spark):
    seconds_by_vehicle = {
        "a": [HOUR - 1, HOUR + 299, HOUR + 600],
        "b": [HOUR + 7, HOUR + 7.5, HOUR + 600],
        "c": [3 * HOUR - 1],
    }
    readings = [
        make_reading(second, vehicle_id=vehicle_id)
        for vehicle_id, seconds in seconds_by_vehicle.items()
        for second in seconds
    ]
    assert collect_sorted_tuples(
        fleet_utilization(
            make_readings_df(
                spark, [*readings, make_reading(None), make_reading(9, vehicle_id=None)]
            )
        )
    ) == [
        (timestamp_at(0), 1, 1, timestamp_at(HOUR - 1)),
        (timestamp_at(HOUR), 303, 2, timestamp_at(HOUR + 7)),
        (timestamp_at(2 * HOUR), 1, 1, timestamp_at(3 * HOUR - 1)),
    ]


def test_fuel_increase_of_5_is_not_a_refuel_and_odometer_jump_of_21_is_excluded(spark):
    samples = [
        (100, 20.1),
        (120, 12.1),
        (120, 17.1),
        (125, 22.2),
        (146, 10.0),
        (150, 99.0),
        (None, 9.0),
        (145, 9.0),
    ]
    readings = [
        make_reading(second, odometer=km, fuel_level=fuel)
        for second, (km, fuel) in enumerate(samples)
    ]
    assert collect_sorted_tuples(
        trips.fuel_economy(
            make_readings_df(spark, [*readings, make_reading(vehicle_id="2")])
        )
    ) == [
        ("0001", 1, Decimal("5.1"), 20, Decimal("3.0"), 15.0),
        ("2", 0, 0, 0, 0, None),
    ]


def test_rollback_recovers_only_when_odometer_reaches_previous_value(spark):
    readings = [
        make_reading(0, odometer=km) for km in (10, 10, 4, None, 10, 3, 9, -(2**31))
    ]
    rollbacks_df = trips.odometer_rollbacks(make_readings_df(spark, readings))
    assert collect_sorted_tuples(
        rollbacks_df, "id", "previous_id", "fall", "recovered"
    ) == [
        (3, 2, 6, True),
        (6, 5, 7, False),
        (8, 7, 2**31 + 9, None),
    ]


def test_owner_history_starts_period_on_license_change_but_not_name_change(spark):
    drivers = [
        (0, "1", "Ana"),
        (1, "1", "Anna"),
        (2, "1", ""),
        (3, None, "x"),
        (4, "2", None),
        (4, "1", "Ana"),
    ]
    readings = [
        make_reading(second, driving_license_number=license_number, owner_name=name)
        for second, license_number, name in drivers
    ]
    assert set(
        collect_sorted_tuples(trips.owner_history(make_readings_df(spark, readings)))
    ) == {
        ("0001", 1, "1", "Anna", timestamp_at(0), timestamp_at(4), 3),
        ("0001", 2, "2", None, timestamp_at(4), timestamp_at(4), 1),
        ("0001", 3, "1", "Ana", timestamp_at(4), None, 1),
    }


def test_resampling_forward_fills_for_299_seconds_but_not_300(spark):
    resampled_df = trips.resample_minutes(
        make_readings_df(
            spark,
            [make_reading(0, speed=70.0), make_reading(1, speed=None, fuel_level=9.0)],
        )
    )
    assert collect_sorted_tuples(
        resampled_df, "minute_at", "age_seconds", "speed", "fuel_level"
    ) == [
        (timestamp_at(0), 0, 70.0, 30.0),
        *[
            (timestamp_at(second), second - 1, 70.0, 9.0)
            for second in (60, 120, 180, 240)
        ],
        (timestamp_at(300), 299, None, 9.0),
    ]


def test_vehicle_groups_are_transitive_and_ignore_empty_licenses_and_id_collisions(
    spark,
):
    edges = [
        ("9", "x"),
        ("10", "x"),
        ("10", "y"),
        ("11", "y"),
        ("x", ""),
        ("12", ""),
        ("12", None),
        ("", "y"),
    ]
    readings = [
        make_reading(vehicle_id=vehicle_id, driving_license_number=license_number)
        for vehicle_id, license_number in edges
    ]
    assert collect_sorted_tuples(
        components.driver_vehicle_groups(make_readings_df(spark, readings))
    ) == [
        ("10", "10", 3, 2),
        ("11", "10", 3, 2),
        ("12", "12", 1, 0),
        ("9", "10", 3, 2),
        ("x", "x", 1, 0),
    ]


def test_fault_episode_ends_only_on_healthy_reading(spark):
    readings = [
        fault_reading(0, engine_temperature=99.0, battery_voltage=None),
        make_reading(1, engine_status="ok"),
        fault_reading(DAY, battery_voltage=7.0),
        make_reading(DAY),
        fault_reading(DAY, engine_temperature=None),
    ]
    assert collect_sorted_tuples(
        faults.fault_episodes(make_readings_df(spark, readings))
    ) == [
        (
            1,
            "0001",
            timestamp_at(0),
            timestamp_at(DAY),
            timestamp_at(DAY),
            2,
            99.0,
            7.0,
        ),
        (5, "0001", timestamp_at(DAY), timestamp_at(DAY), None, 1, None, 13.0),
    ]


def test_censored_intervals_count_as_at_risk_without_reducing_survival(spark):
    end_readings = [
        fault_reading(59),
        make_reading(60),
        fault_reading(119),
        make_reading(120),
        fault_reading(180),
    ]
    readings = [
        row | {"vehicle_id": str(i)}
        for i, end_reading in enumerate(end_readings)
        for row in (make_reading(0), end_reading)
    ]
    expected = [
        (0, 5, 1, 0, 0.8),
        (1, 4, 1, 1, 0.6),
        (2, 2, 0, 1, 0.6),
        (3, 1, 1, 0, 0.0),
    ]
    assert_same_rows(
        collect_sorted_tuples(faults.time_to_fault(make_readings_df(spark, readings))),
        expected,
    )


def test_pre_fault_window_includes_start_and_excludes_onset_second(spark):
    speeds = {-201: 139.0, -200: 110.0, 99: 30.0, 50: None, 100: 139.0}
    readings = [
        *(make_reading(second, speed=speed) for second, speed in speeds.items()),
        fault_reading(100),
        make_reading(900),
        fault_reading(1201),
    ]
    conditions_df = faults.pre_fault_conditions(make_readings_df(spark, readings))
    assert collect_sorted_tuples(
        conditions_df, "id", "readings", "speeding_readings", "avg_speed"
    ) == [(6, 3, 1, 70.0), (8, 0, 0, None)]


def test_top_speeding_drivers_breaks_ties_by_ascending_license(spark):
    readings = [
        make_reading(speed=101.0, driving_license_number=str(license_number))
        for license_number in range(1, 12)
    ]
    readings += [
        make_reading(speed=120.0, driving_license_number="9", vehicle_id=None),
        make_reading(speed=120.0, fuel_level=15.0),
    ]
    ranking = collect_sorted_tuples(
        reports.top_speeding_drivers(make_readings_df(spark, readings))
    )
    assert [row[2] for row in ranking] == [
        "9",
        "1",
        "10",
        "11",
        "2",
        "3",
        "4",
        "5",
        "6",
        "7",
    ]
    assert ranking[0] == (date(2024, 3, 4), 1, "9", 2, 120.0, 1)
