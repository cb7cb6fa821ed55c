"""The command line: ``python -m axlewise <command> ...``."""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from axlewise.functions.measures import DEFAULT_THRESHOLDS, Thresholds
from axlewise.operators import reports, run_logs
from axlewise.plans.catalog import discover_jobs
from axlewise.schemas import DEFAULT_ROUTES, FULL_TOPIC, TOPIC_FIELDS
from axlewise.session import build_session
from axlewise.sources.datasets import stream_parquet
from axlewise.sources.files import Location, work_folder
from axlewise.sources.jdbc import Database, SqlIngestLog, SqlTable
from axlewise.sources.sinks import Output, write_output
from axlewise.sources.synthetic import synth_telemetry
from axlewise.sources.tables import Table
from axlewise.sources.topics import StartPosition, open_broker, open_topics
from axlewise.streaming.consumers import CONSUMERS, Windows
from axlewise.streaming.ingest import start_ingest
from axlewise.streaming.publisher import start_publisher
from axlewise.streaming.repeats import DEDUP_RETENTION, start_deduplication
from axlewise.streaming.runs import StreamRun
from axlewise.streaming.system import TelemetrySystem

# Holds JDBC properties such as the login as a JSON object, which keeps them out of the process list.
JDBC_PROPERTIES_VARIABLE = "AXLEWISE_JDBC_PROPERTIES"


def synth(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a table of readings for load tests."""
    write_output(synth_telemetry(spark, args.rows, args.seed), _output(args))


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish raw readings to their topics."""
    routes = dict(args.route) if args.route else DEFAULT_ROUTES
    readings = stream_parquet(spark, args.source)
    broker = open_broker(spark, args.topics, **dict(args.option))
    start_publisher(
        readings, broker, _build_stream_run(spark, args), routes
    ).awaitTermination()


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the full topic in a Parquet or SQL table."""
    messages = open_topics(spark, args.topics, **dict(args.option)).subscribe(
        FULL_TOPIC
    )
    quarantine = Table(Location(spark, args.quarantine))
    table = (
        SqlIngestLog(_table(spark, args)) if args.database_ids else _table(spark, args)
    )
    start_ingest(
        messages, table, quarantine, _build_stream_run(spark, args)
    ).awaitTermination()


def distinct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store each reading of the full topic once, although senders retry."""
    messages = open_topics(spark, args.topics, **dict(args.option)).subscribe(
        FULL_TOPIC
    )
    start_deduplication(
        messages,
        Table(Location(spark, args.table)),
        _build_stream_run(spark, args),
        args.memory,
    ).awaitTermination()


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the window consumers."""
    usual = CONSUMERS[args.consumer]
    windows = Windows(
        args.window or usual.windows.size, args.delay or usual.windows.delay
    )
    consumer = replace(
        usual,
        topics=args.topic or usual.topics,
        windows=windows,
        mode=args.mode or usual.mode,
    )
    source = open_topics(spark, args.topics, **dict(args.option))
    consumer.start(
        source, _output(args), _build_stream_run(spark, args), args.start
    ).awaitTermination()


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the fleet statistics over a stored table, whole or in chunks of ids."""
    readings = _load_readings(spark, args)
    thresholds = Thresholds(args.speed, args.fuel, args.fault_status)
    if args.chunk_size is None:
        write_output(reports.fleet_report(readings, thresholds), _output(args))
    else:
        write_output(
            reports.chunked_report(readings, args.chunk_size, thresholds), _output(args)
        )


def system(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the publisher, the ingest and three consumers together, and sum up when they end."""
    whole = TelemetrySystem(
        open_broker(spark, args.topics, **dict(args.option)),
        Location(spark, args.folder),
    )
    whole.run(stream_parquet(spark, args.source), None if args.once else args.every)
    write_output(whole.summary(), _output(args))


def throughput(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sum up the chunk timings in text logs."""
    summary = run_logs.throughput_summary(
        spark.read.text(args.logs).toDF("line_text"), args.chunk_size
    )
    write_output(
        run_logs.summary_lines(summary) if args.format == "text" else summary,
        _output(args),
    )


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs over a data folder."""
    folder = {"folder": args.folder} if args.folder else {}
    write_output(discover_jobs()[args.name](spark, args.data, **folder), _output(args))


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. It leaves the chosen one's function in ``command``."""
    parser = argparse.ArgumentParser(
        prog="axlewise", description="Vehicle telemetry analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(
        function: Callable, *option_groups: Callable, **settings
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            function.__name__, help=function.__doc__, **settings
        )
        options.set_defaults(command=function)
        for add_group in option_groups:
            add_group(options)
        return options

    options = command(synth, _output_options)
    options.add_argument("--rows", type=int, required=True)
    options.add_argument("--seed", type=int, default=0)

    options = command(publish, _stream_options)
    options.add_argument(
        "--source", required=True, help="Parquet file or folder of raw readings"
    )
    options.add_argument(
        "--route", type=_route, action="append", metavar="TOPIC[=FIELD,...]"
    )
    options.add_argument("--checkpoint", required=True)

    options = command(ingest, _stream_options, _table_options)
    options.add_argument(
        "--quarantine", required=True, help="folder for malformed payloads"
    )
    options.add_argument(
        "--database-ids",
        action="store_true",
        help="feed an existing SQL table that numbers its rows",
    )
    options.add_argument("--checkpoint", required=True)

    options = command(distinct, _stream_options)
    options.add_argument("--table", required=True, help="folder of the Parquet table")
    options.add_argument(
        "--memory",
        default=DEDUP_RETENTION,
        help="how far behind the newest a reading is accepted",
    )
    options.add_argument("--checkpoint", required=True)

    options = command(consume, _stream_options, _output_options)
    options.add_argument("consumer", choices=CONSUMERS)
    options.add_argument(
        "--start", type=_start, default="latest", help="earliest, latest or an ISO time"
    )
    options.add_argument(
        "--topic", action="append", help="read this topic in place of the usual one"
    )
    options.add_argument("--window", help="length of a window, such as '10 seconds'")
    options.add_argument("--delay", help="how long a window waits for late readings")
    options.add_argument("--mode", choices=["append", "complete"])
    options.add_argument(
        "--checkpoint", help="where to resume from; required with --output"
    )

    options = command(report, _table_options, _output_options)
    options.add_argument("--chunk-size", type=int, nargs="?", const=reports.CHUNK_SIZE)
    options.add_argument("--speed", type=float, default=DEFAULT_THRESHOLDS.speed)
    options.add_argument("--fuel", type=float, default=DEFAULT_THRESHOLDS.fuel)
    options.add_argument("--fault-status", default=DEFAULT_THRESHOLDS.fault_status)

    options = command(system, _stream_options, _output_options)
    options.add_argument(
        "--source", required=True, help="Parquet file or folder of raw readings"
    )
    options.add_argument(
        "--folder", required=True, help="where all tables and checkpoints are kept"
    )

    options = command(throughput, _output_options)
    options.add_argument("--logs", required=True, help="text file, folder or glob")
    options.add_argument("--chunk-size", type=int, default=reports.CHUNK_SIZE)

    listing = "\n".join(
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in discover_jobs().items()
    )
    options = command(
        job,
        _output_options,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    options.add_argument("name", choices=discover_jobs(), metavar="NAME")
    options.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    options.add_argument("--folder", help="where a job that writes tables keeps them")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command is consume and args.output and not args.checkpoint:
        parser.error(
            "consume needs --checkpoint to write each window to --output exactly once"
        )
    if args.command is ingest and args.database_ids and not args.jdbc_url:
        parser.error("--database-ids needs --jdbc-url")
    if (
        args.command is job
        and args.folder
        and "folder" not in inspect.signature(discover_jobs()[args.name]).parameters
    ):
        parser.error(f"{args.name} keeps no tables, so it takes no --folder")
    args.command(build_session(f"axlewise-{args.command.__name__}"), args)


def _output_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--output", help="folder to write to, in place of the console")
    options.add_argument(
        "--format", default=Output.format, help="parquet, json, csv, orc or text"
    )
    options.add_argument(
        "--show", type=int, default=Output.rows, help="rows to print on the console"
    )


def _stream_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--topics",
        required=True,
        help="kafka://host:port, a topic folder or a recording",
    )
    options.add_argument(
        "--option",
        type=lambda text: text.split("=", 1),
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark's Kafka or file source, such as maxOffsetsPerTrigger or maxBytesPerTrigger",
    )
    options.add_argument(
        "--every", default="1 second", help="time between micro-batches"
    )
    options.add_argument("--once", action="store_true", help="end after catching up")


def _table_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--table", required=True, help="Parquet path, or a table name with --jdbc-url"
    )
    options.add_argument(
        "--jdbc-url", help=f"its login is read as JSON from {JDBC_PROPERTIES_VARIABLE}"
    )
    options.add_argument("--connections", type=int, default=Database.connections)


def _route(text: str) -> tuple[str, Sequence[str]]:
    topic, _, fields = text.partition("=")
    if not fields and topic not in TOPIC_FIELDS:
        raise argparse.ArgumentTypeError(
            f"the new topic {topic} needs a list of fields"
        )
    return topic, fields.split(",") if fields else TOPIC_FIELDS[topic]


def _start(text: str) -> StartPosition:
    if text in ("earliest", "latest"):
        return text
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _output(args: argparse.Namespace) -> Output:
    return Output(args.output, args.format, args.show)


def _build_stream_run(spark: SparkSession, args: argparse.Namespace) -> StreamRun:
    return StreamRun(
        work_folder(spark, args.checkpoint), None if args.once else args.every
    )


def _table(spark: SparkSession, args: argparse.Namespace) -> Table | SqlTable:
    if not args.jdbc_url:
        return Table(Location(spark, args.table))
    properties = json.loads(os.environ.get(JDBC_PROPERTIES_VARIABLE, "{}"))
    return SqlTable(
        spark, Database(args.jdbc_url, properties, args.connections), args.table
    )


def _load_readings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The table that the ingest has written, or any other Parquet data."""
    table = _table(spark, args)
    return (
        table.read()
        if args.jdbc_url or table.exists()
        else spark.read.parquet(args.table)
    )
