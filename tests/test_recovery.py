"""Tests for recovery from the effects of executor loss: mid-task failures and lost shuffle files."""

from pathlib import Path

from pyspark.sql import functions as F

from axlewise.operators.components import connected_components
from axlewise.operators.numbering import sort_and_number
from axlewise.sources.tables import Table
from axlewise.sources.topics import FolderTopics
from axlewise.streaming.publisher import publish_readings
from tests.helpers import (
    fail_first_attempt,
    make_reading,
    make_readings_df,
    collect_sorted_tuples,
)


def test_retried_tasks_leave_no_gaps_or_duplicates_in_row_numbers(spark, folder):
    table = Table(folder)
    table.append(
        sort_and_number(
            fail_first_attempt(spark.range(0, 15_000, 3, numPartitions=2)),
            ["id"],
            "row_no",
        )
    )
    assert collect_sorted_tuples(table.read()) == [(i + 1, 3 * i) for i in range(5000)]


def test_retried_tasks_publish_each_message_exactly_once(spark, folder):
    broker = FolderTopics(folder)
    publish_readings(
        fail_first_attempt(make_readings_df(spark, [make_reading()] * 6).coalesce(2)),
        broker,
    )
    partition_offsets = collect_sorted_tuples(
        broker.read("database"), "partition_no", "offset_no"
    )
    assert len(partition_offsets) == len(set(partition_offsets)) == 6


def test_iterative_job_tolerates_lost_shuffle_files(spark):
    chain = spark.range(200).select(
        F.col("id").alias("source"), (F.col("id") + 1).alias("target")
    )
    local_dir = Path(spark.conf.get("spark.local.dir"))
    existing_files = set(local_dir.rglob("shuffle_*"))
    labels = connected_components(chain, max_task_edges=50)
    new_files = set(local_dir.rglob("shuffle_*")) - existing_files
    for file in new_files:
        file.unlink(missing_ok=True)
    assert new_files
    assert collect_sorted_tuples(labels.groupBy("component").count(), "count") == [
        (201,)
    ]
