"""Tests for persistent tables, the archive, SQL tables and the loads that write to them."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from axlewise.loads.daily_report import DailyReport
from axlewise.loads.shop_extracts import ShopTables
from axlewise.operators.reports import fault_averages
from axlewise.operators.shop import key_violations
from axlewise.schemas import SHOP_KEYS, SHOP_PARENTS
from axlewise.sources.archive import DayArchive
from axlewise.sources.files import Location, materialize, temporary_results, work_folder
from axlewise.sources.jdbc import SqlTable, default_database
from axlewise.sources.sinks import Output, write_output, store
from axlewise.sources.tables import KeyedTable, Table
from tests.helpers import payload, make_reading, make_readings_df, collect_sorted_tuples

SECONDS_PER_DAY = 86400


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    assert work_folder(spark).path.startswith(checkpoint_dir)
    assert materialized_df.count() == 3 and {
        checkpoint_dir in file for file in materialized_df.inputFiles()
    } == {True}


def test_materialize_resets_inflated_size_estimate(spark):
    numbers_df = spark.range(10_000)
    materialized_df = materialize(
        numbers_df.join(numbers_df, "id").join(numbers_df, "id")
    )
    assert (
        materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 1_000_000
    )


def test_temporary_results_deletes_only_tracked_results(spark):
    existing_df = materialize(spark.range(1))
    with temporary_results() as tracked_results:
        intermediate_df = materialize(existing_df)
        result_df = materialize(intermediate_df)
        tracked_results.pop()
    files_exist = [
        Path(df.inputFiles()[0].removeprefix("file://")).exists()
        for df in (existing_df, intermediate_df, result_df)
    ]
    assert files_exist == [True, False, True]


def test_failed_write_leaves_rows_and_progress_unchanged(spark, folder):
    table = Table(folder / "table")
    table.append(spark.range(2), step=1)
    with pytest.raises(Exception, match="broken"):
        table.append(
            spark.range(8).where(F.assert_true(F.col("id") < 7, "broken").isNull()),
            step=2,
        )
    assert (collect_sorted_tuples(table.read()), table.progress()) == (
        [(0,), (1,)],
        {"step": 1},
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, folder):
    table = Table(folder / "table")
    table.declare(spark.range(0).schema)
    assert table.read().count() == 0
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(0,)], [(5,)])


def test_compaction_merges_files_and_preserves_rows_and_progress(spark, folder):
    table = Table(folder / "table")
    for step in range(2):
        table.append(spark.range(step, step + 1), step=step)
    table.compact()
    assert (
        collect_sorted_tuples(table.read()),
        table.progress(),
        len(table.read().inputFiles()),
    ) == ([(0,), (1,)], {"step": 1}, 1)


def test_upserts_keep_highest_version_per_key_across_compaction(spark, folder):
    table = KeyedTable(folder / "table", ["key"], ["version"], compact_after=2)
    for rows in (
        [(1, 2, "b"), (None, 1, "x")],
        [(1, 1, "a"), (2, 1, "c")],
        [(2, 2, None)],
        [(None, 2, "y"), (2, 1, "c")],
    ):
        table.upsert(spark.createDataFrame(rows, "key int, version int, value string"))
    assert set(collect_sorted_tuples(table.read())) == {
        (1, 2, "b"),
        (2, 2, None),
        (None, 2, "y"),
    }
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_small_upserts_never_rewrite_a_large_table(spark, folder):
    table = KeyedTable(folder / "table", ["id"], ["version"], compact_after=2)
    table.upsert(spark.range(100_000).withColumn("version", F.lit(0)))
    base_files = set(table.read().inputFiles())
    for version in range(1, 7):
        table.upsert(
            spark.range(version, version + 2).withColumn("version", F.lit(version))
        )
    files = set(table.read().inputFiles())
    assert base_files <= files and len({Path(file).parent for file in files}) <= 3
    assert collect_sorted_tuples(table.read(among=spark.range(0, 9, 2))) == [
        (0, 0),
        (2, 2),
        (4, 4),
        (6, 6),
        (8, 0),
    ]


def test_open_table_with_5000_commits_avoids_repeated_file_listing(
    spark, folder, monkeypatch
):
    writer = Table(folder / "table", compact_after=2)
    reader = Table(folder / "table")
    Table(folder / "table").append(spark.range(1))
    first_commit_file = (
        Path(writer.location.path) / "commit=0000000000" / "_commit.json"
    )
    for commit_number in range(1, 5000):
        commit_file = (
            first_commit_file.parent.with_name(f"commit={commit_number:010d}")
            / first_commit_file.name
        )
        commit_file.parent.mkdir()
        commit_file.write_text(
            json.dumps(
                json.loads(first_commit_file.read_text()) | {"number": commit_number}
            )
        )
    assert writer.exists() and reader.exists()

    monkeypatch.delattr(Location, "_glob")
    for step in range(1, 5):
        writer.append(spark.range(step, step + 1), step=step)
    assert (collect_sorted_tuples(reader.read()), reader.progress()) == (
        [(step,) for step in range(5)],
        {"step": 4},
    )
    assert len({Path(file).parent for file in reader.read().inputFiles()}) <= 2


def test_extract_load_enforces_primary_and_foreign_keys(spark, folder):
    columns = {
        name: [key, SHOP_KEYS.get(SHOP_PARENTS.get(name), "phone")]
        for name, key in SHOP_KEYS.items()
    }
    rows_by_table = {
        "shop_customers": [(1, None), (1, None), (2, 5), (2, 6), (None, 7), (None, 8)],
        "shop_transactions": [(10, 1), (11, 2), (12, 3), (13, None)],
        "shop_refunds": [(20, 11), (21, 13)],
        "shop_items": [(30, 12), (30, 12)],
    }
    tables = ShopTables(folder / "first")
    tables.load(
        {
            name: spark.createDataFrame(rows, "a long, b long").toDF(*columns[name])
            for name, rows in rows_by_table.items()
        }
    )
    assert {row[1]: row[2:] for row in collect_sorted_tuples(tables.inventory())} == {
        None: ("null_key", 2, 2),
        1: ("loaded", 1, 2),
        2: ("key_conflict", 2, 2),
        **dict.fromkeys((10, 13, 21), ("loaded", 1, 1)),
        **dict.fromkeys((11, 20), ("parent_rejected", 1, 1)),
        12: ("orphan", 1, 1),
        30: ("parent_rejected", 1, 2),
    }
    assert collect_sorted_tuples(tables.quarantine("shop_items").read()) == [
        (30, 12, 2, "parent_rejected")
    ]
    assert key_violations(
        {name: tables.table(name).read() for name in rows_by_table}
    ).isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv", "orc"])
def test_results_round_trip_in_every_file_format(spark, folder, file_format):
    null_marker_rows = [
        make_reading(None, owner_name=name) for name in (None, r"\N", r"\\N", r"\N ")
    ]
    readings_df = make_readings_df(
        spark,
        [make_reading(owner_name=' a,"b"\\\nü ', engine_status=""), *null_marker_rows],
    )
    assert collect_sorted_tuples(
        store(readings_df, folder / "result", file_format)
    ) == collect_sorted_tuples(readings_df)


def test_write_output_fails_if_directory_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write_output(spark.range(1), Output(folder.path))


def test_overwriting_date_partition_leaves_other_partitions_unchanged(spark, folder):
    archive = DayArchive(folder / "archive")
    archive.write(
        make_readings_df(
            spark,
            [
                make_reading(-1),
                make_reading(0),
                make_reading(SECONDS_PER_DAY - 1),
                make_reading(None),
            ],
        )
    )
    other_partition_files = sorted(archive.read(date(2024, 3, 3), None).inputFiles())
    archive.write(make_readings_df(spark, [make_reading(5, id=9)]))
    assert (
        sorted(archive.read(date(2024, 3, 3), None).inputFiles())
        == other_partition_files
    )
    assert dict(collect_sorted_tuples(archive.read(), "id", "event_date")) == {
        1: date(2024, 3, 3),
        4: None,
        9: date(2024, 3, 4),
    }


def test_sql_table_round_trips_edge_case_values_with_partitioned_reads(spark):
    names = ["", None, " padded ", "é" * 5000, "🚗'\""]
    ids = [-5, 0, 7, 10**6, 10**15]
    readings_df = make_readings_df(
        spark,
        [
            make_reading(id=reading_id, owner_name=name, speed=100.1)
            for reading_id, name in zip(ids, names)
        ],
    )
    table = SqlTable(spark, default_database(spark), "readings")
    table.create(readings_df)
    assert table.read().dtypes == readings_df.dtypes
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(readings_df)
    assert table.read().rdd.getNumPartitions() == table.database.connections
    assert fault_averages(table.read()).first().avg_speed is None
    indexes_sql = "SYS.SYSCONGLOMERATES JOIN SYS.SYSTABLES USING (TABLEID) WHERE ISINDEX AND TABLENAME = 'READINGS'"
    assert table._first_row(f"SELECT COUNT(*) FROM {indexes_sql}") == ["1"]


def test_task_retry_does_not_duplicate_rows_in_sql_table(spark, monkeypatch):
    original_write, attempts = SqlTable._write, []

    def write_duplicate_on_first_attempt(self, df, name, mode):
        original_write(self, df if attempts else df.union(df.limit(1)), name, mode)
        attempts.append(name)

    monkeypatch.setattr(SqlTable, "_write", write_duplicate_on_first_attempt)
    table = SqlTable(spark, default_database(spark), "numbers")
    table.create(spark.range(3))
    assert (collect_sorted_tuples(table.read()), len(attempts)) == (
        [(0,), (1,), (2,)],
        2,
    )


def test_daily_report_includes_late_readings_and_is_idempotent(spark, folder):
    initial_rows = [
        make_reading(0, engine_temperature=50.0),
        make_reading(SECONDS_PER_DAY),
    ]
    updated_df = make_readings_df(
        spark, [*initial_rows, make_reading(1, engine_temperature=70.0)]
    )
    for readings_df in (make_readings_df(spark, initial_rows), updated_df, updated_df):
        DailyReport(folder).update(readings_df)
    report_rows = collect_sorted_tuples(
        DailyReport(folder).read(), "event_date", "readings", "avg_engine_temperature"
    )
    assert report_rows == [(date(2024, 3, 4), 2, 60.0), (date(2024, 3, 5), 1, 80.0)]
