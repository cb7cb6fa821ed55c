"""Jobs that train models on the stored readings and apply them."""

from pyspark.sql import DataFrame, SparkSession

from axlewise.functions.measures import is_fault
from axlewise.models import (
    battery_life,
    battery_plan,
    driving_styles,
    fault_risk,
    fuel_use,
)
from axlewise.models.anomalies import HealthyProfile
from axlewise.models.classifier import LogisticModel, evaluate_classifier
from axlewise.models.fault_model import (
    MAX_TRAINING_ROWS,
    score_faults,
    split_by_time,
    train_fault_model,
)
from axlewise.operators.messages import decode_readings
from axlewise.schemas import FULL_TOPIC, MESSAGE_KEY, SENSORS
from axlewise.sources.datasets import load, load_readings
from axlewise.sources.files import materialize, work_folder
from axlewise.sources.sinks import Output, start_output_stream, read_output
from axlewise.sources.tables import Table
from axlewise.sources.topics import recorded_topics
from axlewise.streaming.runs import StreamRun


def fault_classifier(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a fault classifier on the oldest 80% of the readings and score the rest.

    ``folder`` must be new. The ``model`` and a ``quality`` table of test set metrics are written to it.
    Training uses at most ``max_rows`` readings; the entire test set is scored.
    """
    output_dir = work_folder(spark, folder)
    train_df, test_df = split_by_time(load_readings(spark, data_dir))
    model = train_fault_model(train_df, max_rows)
    model.save(output_dir / "model")
    predictions = materialize(
        score_faults(test_df, model).select(
            "id", is_fault().alias("is_fault"), "probability"
        )
    )
    Table(output_dir / "quality").replace(
        evaluate_classifier(predictions, "is_fault", "probability")
    )
    return predictions


def stream_fault_scoring(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score streaming readings with a fault model, which is trained on the stored table and saved on the first run."""
    output_dir = work_folder(spark, folder)
    model_path = output_dir / "model"
    output = Output((output_dir / "scores").path)
    if not model_path.exists():
        train_fault_model(load_readings(spark, data_dir), max_rows).save(model_path)
    passthrough_cols = ("vehicle_id", "engine_status")
    readings = decode_readings(
        recorded_topics(spark, data_dir).subscribe(FULL_TOPIC),
        [*passthrough_cols, *SENSORS],
    )
    scores = score_faults(readings, LogisticModel.load(model_path)).select(
        *MESSAGE_KEY, *passthrough_cols, "probability"
    )
    start_output_stream(
        scores, output, StreamRun(output_dir / "checkpoint")
    ).awaitTermination()
    return read_output(spark, output)


def next_day_fault_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's risk of a fault-heavy day for the two latest days, based on its earlier days."""
    return fault_risk.next_day_fault_risk(load_readings(spark, data_dir))


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles by speed and speed variability."""
    return driving_styles.driving_style_clusters(load_readings(spark, data_dir))


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading by its distance from the joint sensor distribution of healthy engines."""
    readings = load_readings(spark, data_dir)
    return (
        HealthyProfile.fit(readings)
        .score(readings)
        .select("id", "vehicle_id", "engine_status", "score")
    )


def fuel_use_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fleet-wide fuel use per unit distance as a function of speed, to show the cost of speeding."""
    return fuel_use.fuel_use_model(load_readings(spark, data_dir))


def battery_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate whether each vehicle's battery is degrading and forecast when it will need replacing."""
    return battery_life.battery_life_forecast(load_readings(spark, data_dir))


def battery_replacement_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate when each vehicle's battery is due for replacement from workshop checks and replacement history."""
    tables = (
        load(spark, data_dir, name)
        for name in ("battery_checks", "battery_replacements")
    )
    return battery_plan.battery_replacement_plan(*tables)
