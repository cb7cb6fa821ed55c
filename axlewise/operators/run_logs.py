"""Parse and summarize the timings in job logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.operators.reports import CHUNK_SIZE
from axlewise.operators.sequences import Sequences, running_sum

# Patterns for the three timing line formats. The first two also match after a line that is missing its newline.
_SECONDS = r"((?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
_PADDING = r"\p{IsWhite_Space}*+"
_CHUNK_LINE = rf"batch # ([0-9]{{1,18}}), time: {_SECONDS} s{_PADDING}\z"
_FULL_TABLE_LINE = rf"full DB , time: {_SECONDS} s{_PADDING}\z"
_SCRIPT_LINE = rf"\A{_PADDING}([A-Za-z0-9_]++\.py): {_SECONDS} ?s{_PADDING}\z"


def parse_run_log(lines: DataFrame) -> DataFrame:
    """Parse each timing line into a typed row of kind ``chunk``, ``full_table`` or ``script``."""

    def build_timing(
        kind: str,
        seconds: Column,
        index: Column | None = None,
        script: Column | None = None,
    ) -> Column:
        fields = F.struct(
            F.lit(kind).alias("kind"),
            F.lit(index).cast("long").alias("batch_index"),
            F.lit(script).cast("string").alias("script"),
            seconds.cast("double").alias("seconds"),
        )
        return F.array(fields)

    text = F.col("line_text")
    timing = (
        F.when(
            text.rlike(_CHUNK_LINE),
            build_timing(
                "chunk",
                _extract_group(_CHUNK_LINE, 2),
                index=_extract_group(_CHUNK_LINE, 1),
            ),
        )
        .when(
            text.rlike(_FULL_TABLE_LINE),
            build_timing("full_table", _extract_group(_FULL_TABLE_LINE, 1)),
        )
        .when(
            text.rlike(_SCRIPT_LINE),
            build_timing(
                "script",
                _extract_group(_SCRIPT_LINE, 2),
                script=_extract_group(_SCRIPT_LINE, 1),
            ),
        )
    )
    return lines.select("*", F.inline(timing)).drop("line_text")


def chunk_timings(lines: DataFrame) -> DataFrame:
    """Filter to chunk lines and extract their ``batch_index`` and ``seconds``."""
    fields = {
        "batch_index": _extract_group(_CHUNK_LINE, 1).try_cast("long"),
        "seconds": _extract_group(_CHUNK_LINE, 2).try_cast("double"),
    }
    return (
        lines.where(F.col("line_text").rlike(_CHUNK_LINE))
        .withColumns(fields)
        .drop("line_text")
    )


def throughput_summary(lines: DataFrame, rows_per_chunk: int = CHUNK_SIZE) -> DataFrame:
    """Return one row with the mean duration and mean rate per chunk. The rate excludes zero-second chunks."""
    return chunk_timings(lines).agg(
        F.count("*").alias("batches"),
        F.round(F.avg("seconds"), 4).alias("avg_seconds"),
        F.round(F.avg(F.try_divide(F.lit(rows_per_chunk), "seconds")), 2).alias(
            "avg_rows_per_second"
        ),
    )


def summary_lines(summary: DataFrame) -> DataFrame:
    """Format a `throughput_summary` as two log lines. Neither parses as a timing, so they are safe to log."""
    lines = F.array(
        F.format_string("Average time taken per batch: %s s", "avg_seconds"),
        F.format_string("Average entries per second: %s", "avg_rows_per_second"),
    )
    return summary.select(F.explode(lines).alias("line_text"))


def run_timings(lines: DataFrame, rows_per_chunk: int = CHUNK_SIZE) -> DataFrame:
    """Compute total time, warm-up time and overall throughput per run. Each new file or chunk 0 starts a run."""
    chunks = Sequences.of(chunk_timings(lines), ["log_file"], ["line_no"])
    is_restart = F.col("batch_index") == 0
    numbered = chunks.scan(
        run_no=running_sum(is_restart.cast("int")), place_in_file=running_sum(F.lit(1))
    )
    is_first = is_restart | (F.col("place_in_file") == 1)
    runs = numbered.rows.groupBy("log_file", "run_no").agg(
        F.min("line_no").alias("first_line_no"),
        F.count("*").alias("batches"),
        F.sum("seconds").alias("total_seconds"),
        F.min_by("seconds", "line_no").alias("first_seconds"),
        F.avg(F.when(~is_first, F.col("seconds"))).alias("warm_seconds"),
        F.try_divide(F.count("*") * rows_per_chunk, F.sum("seconds")).alias(
            "rows_per_second"
        ),
    )
    return runs.drop("run_no")


def _extract_group(pattern: str, group: int) -> Column:
    return F.regexp_extract("line_text", pattern, group)
