"""Helpers for Spark's configured file system, and shared storage for intermediate results."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from axlewise.session import is_single_machine

_temporary_folders: ContextVar[list["Location"]] = ContextVar("temporary_folders")


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the Hadoop FileSystem API. ``location / name`` returns a child."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._open()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def matches(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a glob, in ascending order."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> "Location | None":
        """Return the lexicographically last glob match under this directory, or ``None`` if nothing matches."""
        statuses = self._glob(pattern)
        return (
            Location(self.spark, statuses[len(statuses) - 1].getPath().toString())
            if statuses
            else None
        )

    def read_json(self) -> dict:
        """Read and parse this JSON file. Intended for small files only."""
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Write ``content`` as JSON, creating parent directories as needed. Fails if the file already exists."""
        fs, path = self._open()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def staging(self) -> "Location":
        """Return a unique sibling path for staging writes, hidden from Spark's readers."""
        _, path = self._open()
        return (
            Location(self.spark, path.getParent().toString() or ".")
            / f"_staging-{uuid.uuid4().hex}"
        )

    def publish_as(self, target: "Location") -> None:
        """Atomically rename this fully written directory to ``target``. Fails if the target already exists."""
        fs, path = self._open()
        _, destination = target._open()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise FileExistsError(
                f"Could not publish {target.path}. Is another job writing there?"
            )

    def _glob(self, pattern: str):
        fs, path = (self / pattern)._open()
        return fs.globStatus(path) or []

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    if path := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return Location(spark, path)
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="axlewise-"))
    return Location(spark, sc.getCheckpointDir())


def work_folder(spark: SparkSession, path: str | None = None) -> Location:
    """Return the working directory at ``path``, defaulting to a unique location under the shared directory."""
    return (
        Location(spark, path)
        if path
        else shared_folder(spark) / f"job-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss.

    Writing Parquet gives the optimizer accurate size statistics. A ``checkpoint`` would inherit its plan's size
    estimate, which compounds across the joins of an iterative job until planning takes longer than execution.
    """
    temp_dir = work_folder(rows.sparkSession)
    rows.write.parquet(temp_dir.path)
    register_temporary_folder(temp_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(temp_dir.path)


def register_temporary_folder(temp_dir: Location) -> None:
    """Register a directory created by `materialize` with the innermost `temporary_results` block, if any."""
    _temporary_folders.get([]).append(temp_dir)


@contextmanager
def temporary_results() -> Iterator[list[Location]]:
    """Yield a list of the directories `materialize` creates in this context, and delete those still listed on exit."""
    temp_dirs: list[Location] = []
    token = _temporary_folders.set(temp_dirs)
    try:
        yield temp_dirs
    finally:
        _temporary_folders.reset(token)
        for fs, path in map(Location._open, temp_dirs):
            fs.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
