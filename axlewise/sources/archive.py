"""An archive of readings partitioned by UTC date."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from axlewise.functions.times import utc_date
from axlewise.sources.datasets import empty_dataframe
from axlewise.sources.files import Location

_REVISION_PATTERN = re.compile(r"/(event_date=[^/]+)/revision=(\d+)$")
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DayArchive:
    """Readings stored as ``event_date=<day>/revision=<n>``, with a separate partition for null timestamps.

    Rewriting a partition adds a revision, and readers use the latest revision of each. Overwrites are therefore
    atomic per partition, leave other partitions untouched, and retain the previous revision for rollback.
    """

    def __init__(self, location: Location):
        self.location = location
        self._schema = location / "_schema.json"

    def write(self, readings: DataFrame) -> None:
        """Overwrite each date partition present in ``readings`` by publishing a new revision."""
        dated_readings = readings.withColumn("event_date", utc_date("timestamp"))
        staging = self._schema.staging()
        # Rebalancing coalesces a small partition into one file and still splits a large one across many tasks.
        dated_readings.hint("rebalance", "event_date").write.partitionBy(
            "event_date"
        ).parquet(staging.path)
        if not self._schema.exists():
            self._schema.write_json(dated_readings.schema.jsonValue())
        revisions = self._current_revisions()
        for path in staging.matches("event_date=*"):
            partition = path.rpartition("/")[2]
            (staging / partition).publish_as(
                self.location
                / partition
                / f"revision={revisions.get(partition, 0) + 1}"
            )

    def read(self, *days: date | None) -> DataFrame:
        """Return the readings for ``days`` (all days by default), including the ``event_date`` column."""
        spark = self.location.spark
        schema = StructType.fromJson(self._schema.read_json())
        requested_partitions = {
            f"event_date={day or _NULL_DATE_PARTITION}" for day in days
        }
        paths = [
            (self.location / partition / f"revision={revision}").path
            for partition, revision in self._current_revisions().items()
            if partition in requested_partitions or not days
        ]
        if not paths:
            return empty_dataframe(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*paths).select(*schema.names)

    def _current_revisions(self) -> dict[str, int]:
        pairs = (
            _REVISION_PATTERN.search(path).groups()
            for path in self.location.matches("event_date=*/revision=*")
        )
        return dict(sorted((partition, int(revision)) for partition, revision in pairs))
