"""Tests for report output on small, hand-checkable inputs and for performance-critical physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from axlewise.functions.measures import Thresholds
from axlewise.operators import reports
from axlewise.operators.filters import filter_id_range, filter_speeding
from axlewise.operators.keyed import lookup_join
from axlewise.operators.messages import decode_events, decode_messages
from axlewise.plans.catalog import discover_jobs
from axlewise.session import using_settings
from axlewise.sources.datasets import load
from tests.helpers import make_reading, make_readings_df, collect_sorted_tuples


def get_physical_plan(df):
    with using_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_reports_handle_empty_input(spark):
    empty_df = make_readings_df(spark, [])
    assert collect_sorted_tuples(reports.fleet_report(empty_df)) == [(0, *[None] * 12)]
    assert collect_sorted_tuples(reports.chunk_count(empty_df)) == [(0, 0)]
    assert collect_sorted_tuples(reports.report_rollup(empty_df)) == [
        ("total", None, 0, 0, 0, 0, *[None] * 12)
    ]


def test_thresholds_are_exclusive(spark):
    readings = make_readings_df(
        spark,
        [
            make_reading(speed=80.3),
            make_reading(speed=80.4),
            make_reading(speed=99.0, fuel_level=20.1),
        ],
    )
    assert collect_sorted_tuples(
        filter_speeding(readings, Thresholds(speed=80.3, fuel=20.1)), "id"
    ) == [(2,)]


def test_chunks_include_all_readings_despite_id_gaps(spark):
    readings = make_readings_df(
        spark,
        [
            make_reading(id=reading_id, speed=101.0)
            for reading_id in (-1, 0, 299, 300, 2**63 - 1)
        ],
    )
    chunks = collect_sorted_tuples(
        reports.chunked_report(readings), "batch_index", "speed_fuel_count"
    )
    assert chunks == [(-1, 1), (0, 2), (1, 1), ((2**63 - 1) // 300, 1)]
    assert collect_sorted_tuples(reports.chunk_count(readings, size=5)) == [(5, 1)]
    assert collect_sorted_tuples(filter_id_range(readings, 0, 300), "id") == [
        (0,),
        (299,),
    ]


@pytest.mark.parametrize(
    "job", ["fleet_report", "chunked_report", "vehicle_report", "windowed_report"]
)
def test_report_plan_has_one_pruned_scan_and_one_shuffle(spark, data_dir, job):
    plan = get_physical_plan(discover_jobs()[job](spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert not re.search("Sort|Python|owner_name", plan)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("flatten_payload", "EqualTo(topic,database)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, job, pushed):
    assert pushed in get_physical_plan(discover_jobs()[job](spark, data_dir))


def test_filtering_on_decoded_fields_does_not_reparse_payloads(spark, data_dir):
    messages = load(spark, data_dir, "topic_messages")
    unfiltered = decode_messages(messages)
    filtered = filter_speeding(decode_events(messages))
    assert (
        get_physical_plan(filtered).count("from_json")
        == get_physical_plan(unfiltered).count("from_json")
        > 0
    )


def test_lookup_join_against_aggregate_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 200_000, numPartitions=8).select(
        "id", (F.col("id") % 3 * (F.col("id") % 999)).alias("key")
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with using_settings(spark, skew_join_settings):
        joined = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
            F.count("count"), F.max("id")
        )
        assert joined.collect()[0][0] == 200_000
    assert "skew=true" in get_physical_plan(joined)
