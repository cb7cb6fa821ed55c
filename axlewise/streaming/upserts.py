"""Tables maintained by streaming upserts: each vehicle's latest reading, and the shop's refunds.

Row precedence depends only on row content, so the result is unaffected by arrival order, micro-batch boundaries
and replays.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewise.functions.measures import has_vehicle_and_timestamp
from axlewise.operators.messages import decode_readings
from axlewise.operators.refund_documents import (
    DOCUMENT_ORDER,
    TABLE_COLUMNS,
    with_typed_ids_and_dates,
)
from axlewise.operators.shop import deduplicate_and_drop_conflicts
from axlewise.operators.strict_json import decode_json, flatten_payload
from axlewise.schemas import (
    MESSAGE_KEY,
    READING_FIELDS,
    REFUND_DOCUMENT_SCHEMA,
    struct_of,
)
from axlewise.sources.files import Location, cached
from axlewise.sources.tables import KeyedTable
from axlewise.streaming.runs import StreamRun, has_committed_batch


class VehicleState:
    """Maintains the latest reading for each vehicle.

    Timestamp ties are broken by preferring the topic over the stored table, then the highest ID or message position.
    """

    def __init__(self, location: Location):
        self._table = KeyedTable(
            location,
            ["vehicle_id"],
            ["timestamp", F.col("origin") == "topic", "position"],
        )

    def seed(self, stored_readings: DataFrame) -> None:
        """Initialize the state from the stored readings, unless it is already seeded."""
        if not self._table.progress().get("seeded"):
            self._table.upsert(
                self._candidates(stored_readings, "table", "id"), seeded=True
            )

    def follow(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start upserting messages from the full topic."""
        updates = self._candidates(decode_readings(messages), "topic", *MESSAGE_KEY)
        self._table.declare(updates.schema)
        return run.commit_each(updates, self._table, self._table.upsert)

    def read(self) -> DataFrame:
        """Return one reading per vehicle, with its ``origin``."""
        return self._table.read().drop("position")

    @staticmethod
    def _candidates(
        readings: DataFrame, origin: str, *position_columns: str
    ) -> DataFrame:
        source_columns = F.lit(origin).alias("origin"), F.array(*position_columns).cast(
            "array<long>"
        ).alias("position")
        return readings.where(has_vehicle_and_timestamp()).select(
            *READING_FIELDS, *source_columns
        )


class RefundLedger:
    """Maintains the refunds table. The latest document received for a refund overwrites the entire row."""

    def __init__(self, location: Location):
        self._refunds = KeyedTable(location / "refunds", ["refund_id"], DOCUMENT_ORDER)
        self.quarantine = KeyedTable(
            location / "quarantine", ["document_no"], ["received_at"]
        )

    def seed(self, refunds: DataFrame) -> None:
        """Initialize the table from a snapshot, unless it is already seeded. Any document supersedes these rows."""
        if not self._refunds.progress().get("seeded"):
            null_metadata = {
                "received_at": F.lit(None).cast("timestamp"),
                "document_no": F.lit(None).cast("long"),
            }
            self._refunds.upsert(
                deduplicate_and_drop_conflicts(refunds, "refund_id").withColumns(
                    null_metadata
                ),
                seeded=True,
            )

    def follow(self, documents: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start upserting documents, quarantining those that are malformed or have no ``refund_id``."""
        columns = TABLE_COLUMNS["refunds"]
        schema = struct_of(
            **{name: REFUND_DOCUMENT_SCHEMA[name].dataType for name in columns}
        )
        decoded = flatten_payload(
            decode_json(documents, schema, "body"), *DOCUMENT_ORDER, "body", "malformed"
        )
        updates = with_typed_ids_and_dates(decoded)

        def split_by_table(df: DataFrame) -> dict[KeyedTable, DataFrame]:
            is_valid = F.col("refund_id").isNotNull()
            return {
                self._refunds: df.where(is_valid).select(*columns, *DOCUMENT_ORDER),
                self.quarantine: df.where(~is_valid).select(
                    *DOCUMENT_ORDER, "body", "malformed"
                ),
            }

        def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
            with cached(batch_df):
                for table, df in split_by_table(batch_df).items():
                    if not has_committed_batch(table, batch_id):
                        table.upsert(df, delivery=batch_id)

        for table, df in split_by_table(updates).items():
            table.declare(df.schema)
        return run.for_each(updates, upsert_batch)

    def read(self) -> DataFrame:
        """Return one row per refund, with the ``document_no`` that last updated it."""
        return self._refunds.read().drop("received_at")
