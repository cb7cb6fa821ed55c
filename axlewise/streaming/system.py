"""Orchestrate the full pipeline: publisher, ingest, three windowed consumers and the batch report."""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewise.operators.reports import fleet_report
from axlewise.schemas import FULL_TOPIC
from axlewise.sources.files import Location
from axlewise.sources.sinks import Output, read_output
from axlewise.sources.tables import Table
from axlewise.sources.topics import Broker
from axlewise.streaming.consumers import CONSUMERS
from axlewise.streaming.ingest import start_ingest
from axlewise.streaming.publisher import start_publisher
from axlewise.streaming.runs import StreamRun

# Maps each consumer that the system runs to its headline metric and that metric's output column.
_HEADLINE_METRICS = {
    "general": ("speed_fuel_count", "count"),
    "diagnostics": ("avg_speed", "avg_speed"),
    "car": ("avg_engine_temperature", "avg_engine_temperature"),
}


@dataclass(frozen=True)
class TelemetrySystem:
    """The end-to-end pipeline. Outputs and checkpoints are stored in ``folder``, so reruns resume without duplicates."""

    broker: Broker
    folder: Location

    @property
    def table(self) -> Table:
        """The table of ingested readings."""
        return Table(self.folder / "car_telemetry")

    def run(self, readings: DataFrame, trigger_interval: str | None = None) -> None:
        """Process the available raw ``readings`` or, with ``trigger_interval``, run until a query stops or fails.

        All queries are stopped before this returns or raises.
        """
        run = StreamRun(self.folder / "checkpoints", trigger_interval)
        queries: list[StreamingQuery] = []
        with ExitStack() as stack:

            def register_query(query: StreamingQuery) -> None:
                stack.callback(query.stop)
                queries.append(query)

            register_query(start_publisher(readings, self.broker, run.of("publisher")))
            if trigger_interval is None:
                # Finish publishing first: the other queries read only the messages available when they start.
                queries[0].awaitTermination()
            quarantine = Table(self.folder / "quarantine")
            register_query(
                start_ingest(
                    self.broker.subscribe(FULL_TOPIC),
                    self.table,
                    quarantine,
                    run.of("ingest"),
                )
            )
            for name in _HEADLINE_METRICS:
                register_query(
                    CONSUMERS[name].start(self.broker, self._output(name), run.of(name))
                )

            should_stop = any if trigger_interval else all
            while not should_stop([query.awaitTermination(1) for query in queries]):
                pass

    def summary(self) -> DataFrame:
        """Return each consumer's headline metric per window, plus the same three metrics over the full table."""
        report = fleet_report(self.table.read())
        metric_columns = [
            F.col(metric).cast("double").alias(metric)
            for metric, _ in _HEADLINE_METRICS.values()
        ]
        summaries = [
            report.unpivot([], metric_columns, "measure", "value").withColumn(
                "job", F.lit("table")
            )
        ]
        for name, (metric, column) in _HEADLINE_METRICS.items():
            windows = read_output(self.folder.spark, self._output(name))
            summary_columns = {
                "job": F.lit(name),
                "measure": F.lit(metric),
                "value": F.col(column).cast("double"),
            }
            summaries.append(windows.withColumns(summary_columns))
        combined = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            summaries,
        )
        return combined.select("job", "window_start", "measure", "value")

    def _output(self, consumer: str) -> Output:
        return Output((self.folder / "windows" / consumer).path)
