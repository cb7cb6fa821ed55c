"""Console and file sinks for batch and streaming results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from axlewise.sources.files import Location
from axlewise.sources.tables import Table
from axlewise.streaming.runs import StreamRun

_SCHEMA_FILE = "_schema.json"
_PART_COLUMN = "emitted_part"
# Preserve strings exactly in CSV and distinguish nulls from empty strings. Other formats ignore these options.
_TEXT_OPTIONS = {
    "header": True,
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# In CSV, strings that match the null marker or an escaped form of it are escaped with an extra backslash.
_ESCAPE = (r"\A(?=\\+N\z)", r"\\")
_UNESCAPE = (r"\A\\(?=\\+N\z)", "")


@dataclass(frozen=True)
class Output:
    """An output directory and file ``format``. Without a ``path``, up to ``rows`` rows are printed to the console."""

    path: str | None = None
    format: str = "parquet"
    rows: int = 20


def write_output(df: DataFrame, output: Output) -> None:
    """Print ``df`` or write it to a new directory. If the directory exists, fail without modifying it."""
    if output.path is None:
        df.show(output.rows, truncate=False)
    else:
        _replace_in_csv_strings(df, output, *_ESCAPE).write.save(
            output.path, output.format, **_TEXT_OPTIONS
        )
        write_output_schema(df, output)


def write_output_part(df: DataFrame, output: Output, part_name: str) -> None:
    """Print ``df`` or atomically add it as a partition of a declared output, unless that partition already exists."""
    if output.path is None:
        write_output(df, output)
    elif not (
        part_dir := Location(df.sparkSession, output.path)
        / f"{_PART_COLUMN}={part_name}"
    ).exists():
        staging_dir = part_dir.staging()
        write_output(df, Output(staging_dir.path, output.format))
        staging_dir.publish_as(part_dir)


def start_output_stream(
    df: DataFrame, output: Output, run: StreamRun, mode: str = "append"
) -> StreamingQuery:
    """Start a streaming query that writes ``df`` to ``output``.

    In ``append`` mode each row is written once, when it is final. In ``complete`` mode every micro-batch produces
    the full result, so file output is stored as a `Table` whose latest commit is the current result.
    """
    if output.path is None:
        return run.start(
            df.writeStream.format("console").options(
                numRows=output.rows, truncate=False
            ),
            mode,
        )
    if mode != "complete":
        write_output_schema(df, output)
        writer = _replace_in_csv_strings(df, output, *_ESCAPE).writeStream.format(
            output.format
        )
        return run.start(writer.options(path=output.path, **_TEXT_OPTIONS), mode)
    if output.format != "parquet":
        raise ValueError("A complete result can only be stored as Parquet.")
    table = Table(Location(df.sparkSession, output.path))
    table.declare(df.schema)
    return run.commit_each(df, table, table.replace, mode)


def read_output(spark: SparkSession, output: Output) -> DataFrame:
    """Read the rows written to the ``output`` directory so far, using their original schema."""
    output_dir = Location(spark, output.path)
    if not (output_dir / _SCHEMA_FILE).exists():
        return Table(output_dir).read()
    schema = StructType.fromJson((output_dir / _SCHEMA_FILE).read_json())
    df = spark.read.load(
        output.path,
        output.format,
        schema,
        multiLine=output.format == "csv",
        **_TEXT_OPTIONS,
    )
    return _replace_in_csv_strings(df.drop(_PART_COLUMN), output, *_UNESCAPE)


def store(
    df: DataFrame, output_dir: Location, file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` to a new directory and read it back."""
    output = Output(output_dir.path, file_format)
    write_output(df, output)
    return read_output(df.sparkSession, output)


def write_output_schema(df: DataFrame, output: Output) -> None:
    """Write the schema file if missing. Text formats are untyped, and a stream may not have written any data yet."""
    if (
        output.path is not None
        and not (
            schema_file := Location(df.sparkSession, output.path) / _SCHEMA_FILE
        ).exists()
    ):
        schema_file.write_json(df.schema.jsonValue())


def _replace_in_csv_strings(
    df: DataFrame, output: Output, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and output.format == "csv"
    ]
    return df.withColumns(
        {
            name: F.regexp_replace(f"`{name}`", pattern, replacement)
            for name in string_columns
        }
    )
