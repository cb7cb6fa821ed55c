"""SparkSession setup. The library works with any session; these settings only improve performance."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in its own session, so isolation would make it recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
SINGLE_MACHINE_SETTINGS = {
    # On a local disk, the default manager spawns several processes for every file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop's local file system already keeps a checksum of every file.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# Config keys for the initial number of shuffle partitions, in order of precedence.
PARTITION_SETTINGS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.shuffle.partitions",
)


def build_session(
    app_name: str = "axlewise", settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Return the active session, or create one with the recommended settings overridden by ``settings``."""
    with suppress(PySparkRuntimeError):
        return SparkSession.active()
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    if is_single_machine(spark):
        for key, value in SINGLE_MACHINE_SETTINGS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, defaulting to one per core in local mode."""
    for key in PARTITION_SETTINGS:
        if configured := spark.conf.get(key, None):
            return int(configured)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_single_machine(spark)
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply ``settings`` to the session within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
