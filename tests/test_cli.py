"""End-to-end CLI tests, from generating readings to writing reports."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from axlewise.cli import main
from axlewise.operators.reports import chunked_report
from axlewise.sources.sinks import Output, read_output
from axlewise.sources.tables import Table
from tests.helpers import assert_same_rows, collect_sorted_tuples


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command_line: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
    )


def test_pipeline_runs_from_generator_through_topics_to_reports(
    spark, command, tmp_path
):
    command("synth --rows 90 --output @raw")
    command("publish --source @raw --topics @topics --checkpoint @publishing --once")
    command(
        "ingest --topics @topics --table @table --quarantine @bad --checkpoint @ingesting --once"
    )
    command("report --table @table --chunk-size 1000 --output @report --format json")
    command(
        "consume engine --topic aggregation_car --topics @topics --start earliest --once"
        " --option maxBytesPerTrigger=100000000 --output @windows --checkpoint @consuming"
    )
    command(
        "consume dashboard --topics @topics --start earliest --once --output @board --format csv --checkpoint @c"
    )
    command("distinct --topics @topics --table @distinct --checkpoint @sifting --once")

    expected_df = chunked_report(spark.read.parquet(str(tmp_path / "raw")), 1000)
    assert_same_rows(
        collect_sorted_tuples(
            read_output(spark, Output(str(tmp_path / "report"), "json"))
        ),
        collect_sorted_tuples(expected_df),
    )
    assert read_output(spark, Output(str(tmp_path / "windows"))).count() == 3
    dashboard_df = read_output(spark, Output(str(tmp_path / "board"), "csv"))
    assert (dashboard_df.count(), len(dashboard_df.columns)) == (3, 15)
    assert read_output(spark, Output(str(tmp_path / "distinct"))).count() == 90


def test_system_stops_all_queries_when_one_stops(spark, command, folder, capsys):
    command("synth --rows 90 --output @raw")
    table = Table(folder / "system" / "car_telemetry")
    deadline = time.monotonic() + 300
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            command, "system --source @raw --topics @topics --folder @system --show 50"
        )
        while not future.done() and time.monotonic() < deadline:
            if table.progress().get("last_id") == 90 and len(spark.streams.active) == 5:
                break
            time.sleep(0.2)
        for query in spark.streams.active[:1]:
            query.processAllAvailable()
            query.stop()
        future.result(timeout=120)
    assert spark.streams.active == []
    assert table.read().count() == 90
    assert "speed_fuel_count" in capsys.readouterr().out


def test_throughput_ignores_previous_summary_in_log_directory(command, tmp_path):
    (tmp_path / "logs" / "first").mkdir(parents=True)
    lines = [
        "batch # 0, time: 2.5 s",
        "job.py: 0.1sbatch # 1, time: 0.5 s",
        "full DB , time: 9 s",
    ]
    (tmp_path / "logs" / "first" / "run.txt").write_text("\n".join(lines))
    for name in ("second", "third"):
        command(f"throughput --logs @logs/*/*.txt --output @logs/{name} --format text")
        (part_file,) = (tmp_path / "logs" / name).glob("part-*")
        assert (
            part_file.read_text()
            == "Average time taken per batch: 1.5 s\nAverage entries per second: 360.0\n"
        )


def test_runs_job_by_name(command, data_dir, capsys):
    command(f"job chunk_count --data {data_dir}")
    assert "total_batches" in capsys.readouterr().out


def test_database_ids_flag_requires_database(command):
    with pytest.raises(SystemExit):
        command(
            "ingest --topics @topics --table @table --quarantine @bad --checkpoint @ingesting --database-ids"
        )


def test_durable_consumer_requires_checkpoint(command):
    with pytest.raises(SystemExit):
        command("consume car --topics @topics --output @windows")
