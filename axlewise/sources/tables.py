"""Durable Parquet tables that support exactly-once writes.

A table is a directory of numbered commits. Each commit is written to a staging directory together with the
writer's progress metadata and then renamed into place, so data and progress are always consistent. Nothing is
overwritten or deleted. Each table supports one writer at a time and, like Spark's streaming checkpoints,
requires a file system with atomic renames.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from axlewise.operators.keyed import latest_per_key
from axlewise.sources.datasets import empty_dataframe
from axlewise.sources.files import Location

COMMIT_GLOB = "commit=*"
_COMMIT_METADATA_FILE = "_commit.json"


@dataclass(frozen=True)
class _Commit:
    """Commit metadata. ``live`` lists the number and size in bytes of each commit in the snapshot, oldest first."""

    number: int = -1
    live: list[tuple[int, int]] = field(default_factory=list)
    schema: dict | None = None
    progress: dict = field(default_factory=dict)


class Table:
    """A Parquet table with atomic append and replace operations.

    Once ``compact_after`` recent commits of similar size accumulate, the next append compacts them into its own
    commit. A commit much larger than all later ones combined is skipped, so small changes never rewrite a large table.
    """

    # Compacting larger commits would not improve read performance.
    _max_folded_bytes: float = 2**30

    def __init__(
        self,
        location: Location,
        partition_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.location = location
        self.partition_by = partition_by
        self.compact_after = compact_after
        self._last_seen: _Commit | None = None

    def exists(self) -> bool:
        """Return whether the table has been declared or written to."""
        return self._head().schema is not None

    def progress(self) -> dict:
        """Return the latest committed value of each progress key."""
        return self._head().progress

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not change the returned DataFrame."""
        return self._scan(self._head().live)

    def declare(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that it can be read before any data arrives."""
        if not self.exists():
            self._publish(self._staging(), _Commit(number=0, schema=schema.jsonValue()))

    def append(self, rows: DataFrame, **progress: object) -> None:
        """Atomically append ``rows`` and record ``progress``."""
        head = self._head()
        compact_from = self._first_to_fold([size for _, size in head.live])
        if head.live[compact_from:]:
            rows = self._folded(self._scan(head.live[compact_from:]).unionByName(rows))
        self._commit(head, head.live[:compact_from], rows, progress)

    def replace(self, rows: DataFrame, **progress: object) -> None:
        """Replace the table's contents with ``rows``. Earlier commits stay on disk but are no longer read."""
        self._commit(self._head(), [], rows, progress)

    def compact(self) -> None:
        """Compact all live commits into one. Must not run while another job is writing."""
        self.replace(self._folded(self._scan(self._head().live)))

    def _folded(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", *self.partition_by)

    def _first_to_fold(self, commit_sizes: list[int]) -> int:
        compact_from, newer_bytes = len(commit_sizes), 0
        for index, size in reversed(list(enumerate(commit_sizes))):
            if size > self._max_folded_bytes:
                break
            if (
                len(commit_sizes) - index >= self.compact_after
                and size <= 2 * newer_bytes
            ):
                compact_from = index
            newer_bytes += size
        return compact_from

    def _scan(self, commits: list[tuple[int, int]]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.location.path}.")
        spark = self.location.spark
        schema = StructType.fromJson(self._head().schema)
        if not commits:
            return empty_dataframe(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(
            *[self._folder(commit_number).path for commit_number, _ in commits]
        ).drop("commit")

    def _commit(
        self,
        head: _Commit,
        retained_commits: list[tuple[int, int]],
        rows: DataFrame,
        progress: dict,
    ) -> None:
        staging_dir = self._staging()
        commit_number = head.number + 1
        rows.write.partitionBy(*self.partition_by).parquet(staging_dir.path)
        live_commits = [*retained_commits, (commit_number, staging_dir.size())]
        self._publish(
            staging_dir,
            _Commit(
                commit_number,
                live_commits,
                rows.schema.jsonValue(),
                head.progress | progress,
            ),
        )

    def _publish(self, staging_dir: Location, commit: _Commit) -> None:
        (staging_dir / _COMMIT_METADATA_FILE).write_json(asdict(commit))
        staging_dir.publish_as(self._folder(commit.number))

    def _head(self) -> _Commit:
        """Return the latest commit. The directory is listed once; later calls only probe the next commit numbers."""
        head = self._last_seen
        if head is None:
            latest_dir = self.location.last_match(COMMIT_GLOB)
            head = (
                _Commit(**(latest_dir / _COMMIT_METADATA_FILE).read_json())
                if latest_dir
                else _Commit()
            )
        commit_number = head.number
        while self._folder(commit_number + 1).exists():
            commit_number += 1
        if commit_number > head.number:
            head = _Commit(
                **(self._folder(commit_number) / _COMMIT_METADATA_FILE).read_json()
            )
        self._last_seen = head
        return head

    def _folder(self, commit_number: int) -> Location:
        return self.location / f"commit={commit_number:010d}"

    def _staging(self) -> Location:
        return self._folder(0).staging()


class KeyedTable(Table):
    """A table deduplicated by key, keeping the upserted row that ranks highest by ``precedence``.

    Upserts are idempotent and order-independent. An upsert writes only its own rows, which are merged on read.
    Compaction drops superseded rows.
    """

    _max_folded_bytes = inf

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        precedence: Sequence[Column | str],
        compact_after: int = 16,
    ):
        super().__init__(location, compact_after=compact_after)
        self.keys, self.precedence = keys, precedence

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the highest-precedence row per key. If ``among`` is given, filter to its keys before merging."""
        live_commits = self._head().live
        df = self._scan(live_commits)
        if among is not None:
            join_key = F.struct(*self.keys)
            df = df.join(
                among.select(join_key.alias("_wanted")).distinct(),
                join_key == F.col("_wanted"),
                "left_semi",
            )
        return self._folded(df) if len(live_commits) > 1 else df

    def upsert(self, rows: DataFrame, **progress: object) -> None:
        """Insert new keys, replace existing rows of lower precedence, and record ``progress``."""
        self.append(self._folded(rows), **progress)

    def _folded(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.precedence)
