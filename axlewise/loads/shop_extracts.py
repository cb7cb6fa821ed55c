"""Load the shop's file extracts into tables, enforcing primary and foreign key constraints."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewise.operators.keyed import lookup_join
from axlewise.schemas import SHOP_KEYS, SHOP_PARENTS
from axlewise.sources.files import Location, materialize
from axlewise.sources.tables import Table

LOADED = "loaded"


@dataclass(frozen=True)
class ShopTables:
    """The four shop tables in ``folder``, each with a quarantine table and a table of duplicate counts."""

    folder: Location

    def table(self, name: str) -> Table:
        """Return the table of an extract's loaded rows, which has the same columns as the extract."""
        return Table(self.folder / name)

    def quarantine(self, name: str) -> Table:
        """Return the table of an extract's rejected rows, each with its ``outcome`` and ``input_rows`` count."""
        return Table(self.folder / "quarantine" / name)

    def load(self, extracts: Mapping[str, DataFrame]) -> None:
        """Overwrite the tables, deduplicating identical rows and cascading rejections to child rows."""
        validated: dict[str, DataFrame] = {}
        for name, key in SHOP_KEYS.items():
            validated[name] = materialize(
                _with_outcomes(extracts[name], name, validated)
            )
            loaded = validated[name].where(F.col("outcome") == LOADED)
            self.table(name).replace(loaded.select(*extracts[name].columns))
            self._repeats(name).replace(
                loaded.where(F.col("input_rows") > 1).select(key, "input_rows")
            )
            self.quarantine(name).replace(
                validated[name].where(F.col("outcome") != LOADED)
            )

    def inventory(self) -> DataFrame:
        """Return written and input row counts by table, key and outcome."""

        def read_row_counts(name: str, key: str) -> list[DataFrame]:
            id_cols = (F.lit(name), key)
            loaded = F.lit(LOADED)
            one = F.lit(1)
            return [
                self.table(name).read().select(*id_cols, loaded, one, one),
                self._repeats(name)
                .read()
                .select(*id_cols, loaded, F.lit(0), F.col("input_rows") - 1),
                self.quarantine(name)
                .read()
                .select(*id_cols, "outcome", one, "input_rows"),
            ]

        row_counts = reduce(
            DataFrame.union,
            [
                df
                for name, key in SHOP_KEYS.items()
                for df in read_row_counts(name, key)
            ],
        )
        return (
            row_counts.toDF(
                "table_name", "row_id", "outcome", "distinct_rows", "input_rows"
            )
            .groupBy("table_name", "row_id", "outcome")
            .agg(
                *[
                    F.sum(count_col).alias(count_col)
                    for count_col in ("distinct_rows", "input_rows")
                ]
            )
        )

    def _repeats(self, name: str) -> Table:
        return Table(self.folder / "repeats" / name)


def _with_outcomes(
    extract: DataFrame, name: str, validated: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate an extract and add ``input_rows`` and ``outcome``, checking foreign keys against ``validated``."""
    key = SHOP_KEYS[name]
    df = extract.groupBy(*extract.columns).agg(F.count("*").alias("input_rows"))
    conflicts = (
        df.groupBy(key)
        .agg(F.count("input_rows").alias("versions"))
        .where(F.col("versions") > 1)
    )
    df = lookup_join(df, conflicts, [key], "left")
    outcome = F.when(F.col(key).isNull(), "null_key").when(
        F.col("versions") > 1, "key_conflict"
    )
    if parent := SHOP_PARENTS.get(name):
        foreign_key = SHOP_KEYS[parent]
        parents = (
            validated[parent]
            .groupBy(foreign_key)
            .agg(F.bool_and(F.col("outcome") == LOADED).alias("parent_loaded"))
        )
        df = lookup_join(df, parents, [foreign_key], "left")
        outcome = (
            outcome.when(F.col(foreign_key).isNull(), LOADED)
            .when(F.col("parent_loaded").isNull(), "orphan")
            .when(~F.col("parent_loaded"), "parent_rejected")
        )
    return df.select(
        *extract.columns, "input_rows", outcome.otherwise(LOADED).alias("outcome")
    )
