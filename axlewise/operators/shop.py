"""Data quality checks, reports and JSON export for shop tables whose key constraints are not enforced."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.functions.times import format_utc, utc_date
from axlewise.operators.keyed import lookup_join
from axlewise.operators.messages import encode_json
from axlewise.schemas import REFUND_DOCUMENT_SCHEMA, SHOP_KEYS, SHOP_PARENTS

_TOTAL_TYPE = "decimal(38,2)"


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report null keys, duplicate keys and orphaned foreign keys, each with its row count."""

    def label_violations(counts: DataFrame, table: str, violation: Column) -> DataFrame:
        return counts.select(
            F.lit(table).alias("table_name"), violation.alias("violation"), "*"
        )

    def count_values(table: str, column: str) -> DataFrame:
        return (
            tables[table]
            .groupBy(F.col(column).alias("key_value"))
            .agg(F.count("*").alias("row_count"))
        )

    violations = []
    is_null = F.col("key_value").isNull()
    for table, key in SHOP_KEYS.items():
        invalid_keys = count_values(table, key).where(
            is_null | (F.col("row_count") > 1)
        )
        violations.append(
            label_violations(
                invalid_keys,
                table,
                F.when(is_null, "null_key").otherwise("duplicate_key"),
            )
        )
    for child, parent in SHOP_PARENTS.items():
        key = SHOP_KEYS[parent]
        orphans = (
            count_values(child, key)
            .where(~is_null)
            .join(count_values(parent, key), "key_value", "anti")
        )
        violations.append(label_violations(orphans, child, F.lit("orphan")))
    return reduce(DataFrame.unionByName, violations)


def deduplicate_and_drop_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, deduplicating identical rows and dropping keys that are null or have conflicting rows."""
    values = F.struct(*[name for name in df.columns if name != key])
    min_max = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(values).alias("least"), F.max(values).alias("greatest"))
    )
    return min_max.where(F.col("least") == F.col("greatest")).select(key, "least.*")


def transaction_amount_audit(
    transactions: DataFrame, refunds: DataFrame, items: DataFrame
) -> DataFrame:
    """Return transactions whose order total differs from their item total or is less than their refunded total."""
    item_totals = items.groupBy("transaction_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("priced")
    )
    return (
        transactions.where(F.col("order_total").isNotNull())
        .join(item_totals, "transaction_id", "left")
        .join(_refund_totals(refunds), "transaction_id", "left")
        .select(
            "transaction_id",
            "order_total",
            _total_or_zero(F.col("priced")).alias("items_total"),
            _total_or_zero(F.col("paid_back")).alias("refunded_total"),
        )
        .withColumn("total_differs", F.col("order_total") != F.col("items_total"))
        .withColumn("over_refunded", F.col("refunded_total") > F.col("order_total"))
        .where(F.col("total_differs") | F.col("over_refunded"))
    )


def monthly_refund_rates(transactions: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute refund rates by month and payment method, attributing each refund to the month of the sale."""
    return (
        transactions.join(_refund_totals(refunds), "transaction_id", "left")
        .groupBy(
            F.trunc(utc_date("transaction_date"), "month").alias("month_start"),
            "payment_method",
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.count("refunds").alias("refunded_count"),
            _total_or_zero(F.sum("order_total")).alias("sold"),
            _total_or_zero(F.sum("paid_back")).alias("refunded"),
        )
        .withColumn(
            "refund_rate",
            F.try_divide(
                F.col("refunded").cast("double"), F.col("sold").cast("double")
            ),
        )
    )


def encode_refunds(
    customers: DataFrame, transactions: DataFrame, refunds: DataFrame, items: DataFrame
) -> DataFrame:
    """Encode each refund as a JSON ``document`` with its transaction, customer and items sorted by id.

    A document lists all items of its transaction, so they must fit in a single value. Items of transactions
    without a refund are never collected.
    """

    def cast_to_string(name: str) -> Column:
        return F.col(name).cast("string").alias(name)

    def with_string_id(item: Column) -> Column:
        return item.withField("item_id", item.item_id.cast("string"))

    item_lists = (
        lookup_join(
            items.dropna(subset="transaction_id"),
            refunds.select("transaction_id").distinct(),
            ["transaction_id"],
        )
        .groupBy("transaction_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("item_id", "item_name", "quantity", "unit_price")
                )
            ).alias("items")
        )
    )
    enriched = lookup_join(refunds, transactions, ["transaction_id"], "left")
    enriched = lookup_join(enriched, customers, ["customer_id"], "left")
    enriched = lookup_join(enriched, item_lists, ["transaction_id"], "left")
    document = encode_json(
        cast_to_string("customer_id"),
        cast_to_string("refund_id"),
        cast_to_string("transaction_id"),
        "reason",
        "amount_refunded",
        format_utc("refund_date").alias("refund_date"),
        F.struct("name", "email", "phone", "address").alias("customer_details"),
        F.struct(
            "payment_method",
            format_utc("transaction_date").alias("transaction_date"),
            "order_total",
            F.coalesce(F.transform("items", with_string_id), F.array()).alias(
                "order_items"
            ),
        ).alias("transaction_details"),
    )
    return enriched.select(document.alias("document"))


def index_documents(documents: DataFrame) -> DataFrame:
    """Extract the ids and amounts from each exported ``document`` for reconciliation with the source tables."""

    def add_item(total: Column, item: Column) -> Column:
        return (total + F.coalesce(item.quantity * item.unit_price, F.lit(0))).cast(
            _TOTAL_TYPE
        )

    items = F.col("transaction_details.order_items")
    return documents.select(
        "document", F.inline(F.array(F.from_json("document", REFUND_DOCUMENT_SCHEMA)))
    ).select(
        *[
            F.col(name).cast("long")
            for name in ("refund_id", "transaction_id", "customer_id")
        ],
        "customer_details.name",
        "amount_refunded",
        "transaction_details.order_total",
        F.size(items).cast("long").alias("item_count"),
        F.aggregate(items, F.lit(0).cast(_TOTAL_TYPE), add_item).alias("items_total"),
        "document",
    )


def _refund_totals(refunds: DataFrame) -> DataFrame:
    return refunds.groupBy("transaction_id").agg(
        F.count("*").alias("refunds"), F.sum("amount_refunded").alias("paid_back")
    )


def _total_or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(_TOTAL_TYPE)
