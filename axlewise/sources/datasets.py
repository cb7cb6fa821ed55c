"""Readers for tables in a data directory, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in the data directory."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the telemetry table."""
    return load(spark, data_dir, "car_telemetry")


def stream_parquet(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a Parquet file or directory as a stream, starting with existing data and then picking up new files."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(spark.read.parquet(path).schema).options(**options)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    )
