"""Parallel JDBC reads and writes for SQL database tables."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from axlewise.schemas import MESSAGE_KEY
from axlewise.session import is_single_machine
from axlewise.sources.datasets import empty_dataframe

URL_SETTING = "spark.axlewise.jdbc.url"
_TRANSFER_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC settings: the URL, connection properties and maximum number of concurrent connections."""

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


def default_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.axlewise.jdbc.url``.

    If it is unset, a single-machine session falls back to a new in-memory Derby database in its own JVM. That
    database is not visible to other processes, so it cannot be used on a cluster.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(url)
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that every executor can reach."
        )
    # Disable predicate pushdown: Spark stores strings in Derby as CLOBs, which Derby cannot compare.
    return Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        {"pushDownPredicate": "false"},
    )


class SqlTable:
    """The JDBC counterpart of the Parquet `Table`. Reads are partitioned by the integer column ``key``.

    Spark commits each task separately, so losing an executor can cause partial or duplicate writes. Rows are
    therefore written to a staging table, validated by row count, and then published atomically.
    """

    def __init__(
        self, spark: SparkSession, database: Database, name: str, key: str = "id"
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.key = key
        self._notes = f"{name}_progress"
        self._options = _TRANSFER_OPTIONS | database.properties
        self._jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            database.url
        )

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        with self._transaction() as connection:
            return self._jdbc.JdbcUtils.tableExists(connection, self._settings())

    def columns(self) -> list[str]:
        """Return the column names with the casing used by the database."""
        return self.spark.read.jdbc(
            self.database.url, self.name, properties=self._options
        ).columns

    def key_range(self) -> tuple[int | None, int | None]:
        """Return the minimum and maximum key, or ``(None, None)`` if the table is empty."""
        key = self._listed([self.key])
        # Query MIN and MAX separately so that each is a single index lookup.
        min_key, max_key = (
            self._first_row(f"SELECT {agg}({key}) FROM {self.name}")[0]
            for agg in ("MIN", "MAX")
        )
        return (None, None) if min_key is None else (int(min_key), int(max_key))

    def read(self) -> DataFrame:
        """Read all rows using the database's column types, with one key range per connection."""
        # The first and last partitions are open-ended, so the bounds only balance the load and filter nothing.
        bounds = [bound or 0 for bound in self.key_range()]
        return self.spark.read.jdbc(
            self.database.url,
            self.name,
            self.key,
            *bounds,
            self.database.connections,
            properties=self._options,
        )

    def create(self, rows: DataFrame) -> None:
        """Atomically create the table from ``rows``, with an index on its key. The table must not already exist."""
        staging_table = self._stage(rows)
        rename_sql = self._dialect.renameTable(staging_table, self.name)
        if self.database.url.startswith("jdbc:derby:"):
            rename_sql = f"RENAME TABLE {staging_table} TO {self.name}"
        try:
            self._index(staging_table)
            self.execute(rename_sql)
        except Exception:
            self.execute(f"DROP TABLE {staging_table}")
            raise

    def declare(self, schema: StructType) -> None:
        """Create the table and its progress table if they do not exist."""
        if not self.exists():
            self.create(empty_dataframe(self.spark, schema))
        self._write(
            empty_dataframe(self.spark, StructType().add("note", "string")),
            self._notes,
            "ignore",
        )

    def progress(self) -> dict:
        """Return the latest value of each progress key recorded by `append`."""
        row = self._first_row(f"SELECT {self._quoted('note')} FROM {self._notes}")
        return json.loads(row[0]) if row else {}

    def append(self, rows: DataFrame, **progress: object) -> None:
        """Append ``rows`` to the declared table and record ``progress`` in a single transaction."""
        saved_progress = self.progress() if progress else {}
        progress_sql = f"UPDATE {self._notes} SET {self._quoted('note')} = ?"
        if not saved_progress:
            progress_sql = f"INSERT INTO {self._notes} VALUES (?)"
        staging_table = self._stage(rows)
        try:
            insert_statements = self._inserts(staging_table, rows.columns)
            with self._transaction() as connection:
                for insert_sql in insert_statements:
                    connection.createStatement().execute(insert_sql)
                if progress:
                    progress_statement = connection.prepareStatement(progress_sql)
                    progress_statement.setString(
                        1, json.dumps(saved_progress | progress)
                    )
                    progress_statement.execute()
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def execute(self, statement: str) -> None:
        """Execute a SQL statement in the table's database."""
        with self._transaction() as connection:
            connection.createStatement().execute(statement)

    def _inserts(self, staging_table: str, columns: Sequence[str]) -> list[str]:
        select_list = ", ".join(map(self._quoted, columns))
        return [
            f"INSERT INTO {self.name} ({self._listed(columns)}) SELECT {select_list} FROM {staging_table}"
        ]

    def _index(self, table: str) -> None:
        """Index the key column to avoid a full table scan for each partition of a parallel read."""
        self.execute(
            f"CREATE INDEX key_{uuid.uuid4().hex[:12]} ON {table} ({self._quoted(self.key)})"
        )

    def _listed(self, columns: Sequence[str]) -> str:
        """Format ``columns`` as a quoted SQL column list, matching the casing used by the database."""
        names_by_lowercase = {name.lower(): name for name in self.columns()}
        return ", ".join(
            self._quoted(names_by_lowercase.get(name.lower(), name)) for name in columns
        )

    def _stage(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new staging table and return its name. Retry if task retries wrote duplicates."""
        expected_count = rows.count()
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
            self._write(rows, staging_table, "error")
            (written_count,) = self._first_row(f"SELECT COUNT(*) FROM {staging_table}")
            if int(written_count) == expected_count:
                return staging_table
            self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Retried tasks repeated rows in all {_STAGING_ATTEMPTS} attempts to write {self.name}."
        )

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        options = self._options | {"numPartitions": str(self.database.connections)}
        rows.write.jdbc(self.database.url, table, mode, options)

    def _quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def _first_row(self, query: str) -> list[str | None] | None:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return (
                [result_set.getString(index) for index in column_indexes]
                if result_set.next()
                else None
            )

    def _settings(self):
        options = self._options | {"url": self.database.url, "dbtable": self.name}
        return self._jdbc.JdbcOptionsInWrite(
            self.spark._jvm.PythonUtils.toScalaMap(options)
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        """Open a transaction using Spark's connection factory, so that it finds the same JDBC driver jars."""
        connection = self._dialect.createConnectionFactory(self._settings()).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


class SqlIngestLog(SqlTable):
    """A log of the messages ingested into ``target``, an existing table that generates its own IDs.

    Each append inserts a message's partition and offset into the log, and its remaining columns into ``target``,
    in a single transaction. The target's schema and existing rows are never modified.
    """

    def __init__(self, target: SqlTable):
        super().__init__(
            target.spark, target.database, f"{target.name}_receipts", key="offset_no"
        )
        self.target = target

    def declare(self, schema: StructType) -> None:
        if not self.target.exists():
            raise LookupError(f"The database has no table {self.target.name} to feed.")
        super().declare(StructType([schema[name] for name in MESSAGE_KEY]))

    def _inserts(self, staging_table: str, columns: Sequence[str]) -> list[str]:
        data_columns = [name for name in columns if name not in MESSAGE_KEY]
        return [
            *super()._inserts(staging_table, MESSAGE_KEY),
            *self.target._inserts(staging_table, data_columns),
        ]
