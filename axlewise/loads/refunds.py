"""Load refund documents into the four shop tables."""

from pyspark.sql import DataFrame

from axlewise.operators.refund_documents import (
    decode_documents,
    normalize_refunds,
    rejected_documents,
)
from axlewise.sources.files import Location, cached
from axlewise.sources.tables import Table


def load_refund_tables(documents: DataFrame, folder: Location) -> dict[str, Table]:
    """Parse ``documents`` once and overwrite the four shop tables and the ``quarantine`` table in ``folder``."""
    tables = {}
    with cached(decode_documents(documents)) as decoded:
        Table(folder / "quarantine").replace(rejected_documents(decoded))
        for name, df in normalize_refunds(decoded).items():
            tables[name] = Table(folder / name)
            tables[name].replace(df)
    return tables
