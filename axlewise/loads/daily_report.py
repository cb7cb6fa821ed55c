"""A persisted daily fleet report, updated incrementally from new readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewise.functions.measures import fleet_totals, measures_from_totals
from axlewise.functions.times import utc_date
from axlewise.sources.files import Location, materialize
from axlewise.sources.tables import KeyedTable


class DailyReport:
    """Daily aggregates stored as sums and counts, so late readings can be merged without rereading history.

    The high-water mark (the highest processed id) is committed together with the updated days.
    """

    def __init__(self, location: Location):
        # A day's reading count only increases, so the version with the highest count is the latest.
        self._days = KeyedTable(location, ["event_date"], ["readings"])

    def update(self, readings: DataFrame) -> None:
        """Merge ``readings`` with ids above the high-water mark into the report."""
        last_id = self._days.progress().get("last_id")
        if last_id is not None:
            readings = readings.where(F.col("id") > last_id)
        by_day = readings.groupBy(utc_date("timestamp").alias("event_date"))
        increments = materialize(by_day.agg(F.max("id").alias("id"), *fleet_totals()))
        totals = increments.drop("id")
        self._days.declare(totals.schema)
        max_id = increments.agg(F.max("id")).first()[0]
        if max_id is None:
            return
        merged = (
            increments.unionByName(self._days.read(), allowMissingColumns=True)
            .groupBy("event_date")
            .agg(
                F.count("id").alias("changes"),
                *[F.sum(name).alias(name) for name in totals.columns[1:]]
            )
        )
        self._days.upsert(
            merged.where(F.col("changes") > 0).drop("changes"), last_id=max_id
        )

    def read(self) -> DataFrame:
        """Return the four fleet statistics for each stored day."""
        by_day = self._days.read().groupBy("event_date")
        return by_day.agg(F.sum("readings").alias("readings"), *measures_from_totals())
