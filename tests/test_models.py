"""Tests for ML models, validated on held-out data or against a NumPy reference implementation."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from axlewise.functions.times import utc_date
from axlewise.models.anomalies import HealthyProfile
from axlewise.models.battery_life import battery_life_forecast, daily_baseline_voltages
from axlewise.models.battery_plan import battery_replacement_plan
from axlewise.models.classifier import LogisticModel
from axlewise.models.driving_styles import driving_style_clusters
from axlewise.models.fault_model import score_faults, train_fault_model
from axlewise.models.fault_risk import build_daily_features
from axlewise.models.fuel_use import fuel_use_model
from axlewise.operators.sampling import hash_sample
from axlewise.plans import learning, sql
from axlewise.schemas import SENSORS
from axlewise.sources.datasets import load, load_readings
from axlewise.sources.tables import Table
from tests.helpers import (
    query_duckdb,
    collect_dicts,
    make_reading,
    make_readings_df,
    collect_sorted_tuples,
)

SECONDS_PER_DAY = 86400


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def area_under_roc(label_score_pairs):
    labels, scores = map(np.array, zip(*label_score_pairs))
    assert ((scores >= 0) & (scores <= 1)).all()
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_fault_classifier_is_accurate_on_latest_20_percent(spark, data_dir, folder):
    scored = collect_sorted_tuples(
        learning.fault_classifier(spark, data_dir, folder.path)
    )
    query = f"SELECT timestamp, id FROM car_telemetry WHERE timestamp IS NOT NULL AND {sql.load_statement('known_status')}"
    labelled = sorted(query_duckdb(data_dir, query))
    cutoff = labelled[math.ceil(len(labelled) * 4 / 5) - 1][0]
    assert [row[0] for row in scored] == sorted(
        reading_id for timestamp, reading_id in labelled if timestamp > cutoff
    )
    auc = area_under_roc(row[1:] for row in scored)
    assert auc >= 0.85
    assert Table(folder / "quality").read().first().area_under_roc == pytest.approx(
        auc, abs=1e-3
    )
    rescored = score_faults(
        load_readings(spark, data_dir), LogisticModel.load(folder / "model")
    )
    assert dict(collect_sorted_tuples(rescored, "id", "probability")).items() >= {
        (row[0], row[2]) for row in scored
    }


def test_fault_model_trained_on_single_class_scores_null_and_extreme_readings(spark):
    model = train_fault_model(make_readings_df(spark, [make_reading()] * 30))
    edge_cases = make_readings_df(
        spark,
        [
            make_reading(**dict.fromkeys(SENSORS)),
            make_reading(speed=3e38, front_left=-(2**31)),
            make_reading(),
        ],
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_faults(edge_cases, model), "id", "probability"
        )
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[2] < 0.5


def test_hash_sample_is_independent_of_partitioning(spark):
    samples = [
        collect_sorted_tuples(
            hash_sample(spark.range(0, 50_000, numPartitions=num_partitions), "id", 100)
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(set(samples[0])) == 100
    assert hash_sample(spark.range(5), "id", 100).count() == 5


def test_stream_scoring_is_accurate_and_idempotent(spark, data_dir, folder):
    learning.stream_fault_scoring(spark, data_dir, folder.path)
    scored = learning.stream_fault_scoring(spark, data_dir, folder.path)
    messages_sql = sql.load_statement("messages")
    query = f"SELECT partition_no, offset_no FROM {messages_sql} WHERE topic = 'database' AND NOT malformed"
    assert collect_sorted_tuples(scored, "partition_no", "offset_no") == sorted(
        query_duckdb(data_dir, query)
    )
    predictions = collect_sorted_tuples(scored, "engine_status", "probability")
    assert (
        area_under_roc(
            (status == "NOT OK", score)
            for status, score in predictions
            if status in ("OK", "NOT OK")
        )
        >= 0.85
    )


def test_next_day_fault_risk_predicts_fault_days(spark, large_dir):
    risks = collect_sorted_tuples(
        learning.next_day_fault_risk(spark, large_dir),
        "event_date",
        "fault_day",
        "risk",
    )
    assert len({row[0] for row in risks}) == 2
    assert area_under_roc(row[1:] for row in risks) >= 0.7


def test_daily_features_require_previous_day_and_do_not_leak_target_day(spark):
    history = [make_reading(0), make_reading(2 * SECONDS_PER_DAY)]
    healthy_rows, faulty_rows = (
        collect_dicts(
            build_daily_features(
                make_readings_df(
                    spark,
                    [*history, *[make_reading(3 * SECONDS_PER_DAY)] * 3, last_reading],
                )
            )
        )
        for last_reading in (
            make_reading(3 * SECONDS_PER_DAY),
            make_reading(
                3 * SECONDS_PER_DAY, engine_status="NOT OK", engine_temperature=105.0
            ),
        )
    )
    assert [(row["event_date"], row["fault_day"]) for row in healthy_rows] == [
        (date(2024, 3, 7), False)
    ]
    assert faulty_rows == [healthy_rows[0] | {"fault_day": True}]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_driving_style_clusters_are_compact_converged_and_ordered_by_speed(
    spark, data_root, scale
):
    result = np.array(
        [
            row[1:]
            for row in collect_sorted_tuples(
                learning.driving_style_clusters(spark, str(data_root / scale))
            )
        ]
    )
    points = (result[:, :3] - result[:, :3].mean(0)) / result[:, :3].std(0)
    labels = result[:, 3].astype(int)
    centroids = np.array(
        [points[labels == cluster_id].mean(0) for cluster_id in range(4)]
    )
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 4


def test_cluster_count_does_not_exceed_distinct_feature_vectors(spark):
    speeds = {"a": 120.0, "b": 30.0, "c": 30.0}
    readings = [
        make_reading(vehicle_id=vehicle, speed=speed)
        for vehicle, speed in speeds.items()
    ] * 20
    styles = driving_style_clusters(
        make_readings_df(spark, [*readings, make_reading(vehicle_id="rare")])
    )
    assert collect_sorted_tuples(styles, "vehicle_id", "cluster") == [
        ("a", 1),
        ("b", 0),
        ("c", 0),
    ]


def test_four_distinct_vehicles_form_four_clusters_even_when_two_are_similar(spark):
    readings = [
        make_reading(vehicle_id=str(speed), speed=speed)
        for speed in (120.0, 33.0, 30.1, 30.0)
    ] * 20
    styles = driving_style_clusters(make_readings_df(spark, readings))
    assert collect_sorted_tuples(styles, "cluster", "vehicle_id") == list(
        enumerate(["30.0", "30.1", "33.0", "120.0"])
    )


def test_anomaly_scores_are_mahalanobis_distances(spark, data_dir):
    readings = pd.read_parquet(f"{data_dir}/car_telemetry.parquet").sort_values("id")
    vectors = readings[list(SENSORS)].astype(float)
    healthy = vectors[readings.engine_status == "OK"].dropna()
    deviations = (vectors - healthy.mean()).to_numpy()
    expected = np.sqrt((deviations @ np.linalg.inv(healthy.cov()) * deviations).sum(1))
    scores = (
        learning.sensor_anomaly_scores(spark, data_dir)
        .toPandas()
        .sort_values("id")
        .score
    )
    np.testing.assert_allclose(scores, expected, rtol=1e-9)


@pytest.mark.parametrize(
    "rear_right", [lambda row: 30, lambda row: row["rear_left"] + row["front_left"]]
)
def test_anomaly_scores_are_null_with_constant_or_collinear_sensor(spark, rear_right):
    rng = random.Random(2)
    rows = [
        make_reading(**{sensor: rng.randint(20, 40) for sensor in SENSORS})
        for _ in range(50)
    ]
    readings = make_readings_df(
        spark, [row | {"rear_right": rear_right(row)} for row in rows]
    )
    assert set(
        collect_sorted_tuples(HealthyProfile.fit(readings).score(readings), "score")
    ) == {(None,)}


def test_fuel_use_estimate_is_null_when_speed_is_constant(spark):
    readings = make_readings_df(
        spark,
        [make_reading(step * step, fuel_level=40 - step / 10) for step in range(20)],
    )
    assert set(
        collect_sorted_tuples(fuel_use_model(readings), "fuel_per_100", "steps_used")
    ) == {(None, 19)}


def test_battery_forecast_predicts_replacement_date_for_degrading_battery(spark):
    rng = random.Random(8)
    # Vehicle ID -> (initial voltage, voltage change per day, days of history).
    batteries = {
        "fading": (13.5, -0.1, 8),
        "steady": (13.5, 0, 8),
        "worn": (11.2, 0, 8),
        "new": (14, -1, 2),
    }
    readings = [make_reading(vehicle_id="mute", battery_voltage=None)]
    for vehicle, (initial_voltage, daily_change, num_days) in batteries.items():
        for day in range(num_days):
            for second in range(60):
                measured = rng.gauss(
                    initial_voltage + daily_change * day, 0.02
                ) - rng.choice([0, 0, 0, 3, 13])
                readings.append(
                    make_reading(
                        day * SECONDS_PER_DAY + second,
                        vehicle_id=vehicle,
                        battery_voltage=measured,
                    )
                )
    outliers = [
        make_reading(3 * SECONDS_PER_DAY, vehicle_id=vehicle, battery_voltage=9.0)
        for vehicle in ("fading", "steady")
    ]
    readings += outliers * 600
    forecast = {
        row["vehicle_id"]: row
        for row in collect_dicts(
            battery_life_forecast(make_readings_df(spark, readings))
        )
    }
    assert {vehicle: row["outlook"] for vehicle, row in forecast.items()} == {
        "fading": "fading",
        "steady": "steady",
        "worn": "worn_out",
        "new": "doubtful",
        "mute": "unknown",
    }
    assert abs((forecast["fading"]["replace_by"] - date(2024, 3, 24)).days) <= 1
    assert forecast["steady"]["replace_by"] is None


def test_battery_forecast_uses_full_sparse_history_for_slow_degradation(spark):
    fading_readings = [
        make_reading(day * SECONDS_PER_DAY, battery_voltage=14 - day / 200)
        for day in range(200)
    ] * 5
    sparse_readings = [
        make_reading(
            -day * 30_000 * SECONDS_PER_DAY,
            vehicle_id="2",
            battery_voltage=13.5 + day / 4,
        )
        for day in range(3)
    ]
    fading_forecast, sparse_forecast = sorted(
        collect_dicts(
            battery_life_forecast(
                make_readings_df(spark, fading_readings + sparse_readings)
            )
        ),
        key=lambda row: row["vehicle_id"],
    )
    assert (
        fading_forecast["days_observed"],
        fading_forecast["outlook"],
        fading_forecast["days_left"],
    ) == (200, "fading", pytest.approx(301, abs=1))
    assert (
        sparse_forecast["days_left"] == pytest.approx(240_000, abs=1)
        and sparse_forecast["replace_by"].year == 2681
    )


def test_battery_forecast_beats_baseline_on_held_out_days(spark, large_dir):
    readings = load_readings(spark, large_dir)
    cutoff = readings.agg(utc_date(F.max("timestamp")) - 2).first()[0]
    fading = battery_life_forecast(
        readings.where(utc_date("timestamp") <= cutoff)
    ).where(F.col("outlook") == "fading")
    holdout = (
        daily_baseline_voltages(readings)
        .where(F.col("event_date") > cutoff)
        .withColumnRenamed("voltage", "seen")
    )
    actual_change = F.col("seen") - F.col("voltage")
    predicted_change = F.col("volts_per_day") * F.date_diff("event_date", "last_date")
    metrics = (
        F.count("*"),
        F.median(F.abs(actual_change - predicted_change)),
        F.median(F.abs(actual_change)),
    )
    num_samples, forecast_error, baseline_error = (
        fading.join(holdout, "vehicle_id").agg(*metrics).first()
    )
    assert num_samples >= 10
    assert forecast_error < baseline_error / 3


def test_replacement_plan_beats_baseline_on_held_out_replacements(spark, large_dir):
    checks, replacements = (
        load(spark, large_dir, name)
        for name in ("battery_checks", "battery_replacements")
    )
    cutoff = replacements.agg(F.max("replaced_on") - 365).first()[0]
    is_past = F.col("replaced_on") <= cutoff
    plan = battery_replacement_plan(
        checks.where(utc_date("checked_at") <= cutoff), replacements.where(is_past)
    )
    actual = (
        replacements.where(~is_past)
        .groupBy("vehicle_id")
        .agg(F.min("replaced_on").alias("actual"))
    )
    days_from_cutoff = [
        F.date_diff(name, F.lit(cutoff)).alias(name)
        for name in ("replace_by", "actual")
    ]
    predictions = plan.join(actual, "vehicle_id").select(*days_from_cutoff).toPandas()
    assert predictions.replace_by.notna().mean() > 0.8
    plan_errors = (predictions.replace_by - predictions.actual).abs()
    baseline_errors = (predictions.actual - predictions.actual.median()).abs()
    assert plan_errors.median() < baseline_errors.median() / 2
    assert set(
        collect_sorted_tuples(
            battery_replacement_plan(checks, replacements.limit(0)),
            "wear",
            "replace_by",
        )
    ) == {(None, None)}
