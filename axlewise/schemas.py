"""Schemas for readings, topic messages and refund documents."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


READING_SCHEMA = struct_of(
    vehicle_id=StringType(),
    timestamp=TimestampType(),
    latitude=StringType(),
    longitude=StringType(),
    speed=FloatType(),
    fuel_level=FloatType(),
    engine_temperature=FloatType(),
    odometer=IntegerType(),
    engine_status=StringType(),
    battery_voltage=FloatType(),
    front_left=IntegerType(),
    front_right=IntegerType(),
    rear_left=IntegerType(),
    rear_right=IntegerType(),
    owner_name=StringType(),
    driving_license_number=StringType(),
)
READING_FIELDS = tuple(READING_SCHEMA.names)
TIRES = ("front_left", "front_right", "rear_left", "rear_right")
SENSORS = ("speed", "fuel_level", "engine_temperature", "battery_voltage", *TIRES)

# The two recognized values of engine_status.
HEALTHY = "OK"
FAULTY = "NOT OK"

# The (min, max) range of values that a working sensor reports.
PLAUSIBLE_RANGES = {
    "speed": (10, 140),
    "fuel_level": (5, 45),
    "engine_temperature": (40, 105),
    "odometer": (0, 99999),
    "battery_voltage": (6, 14.4),
    **dict.fromkeys(TIRES, (25, 35)),
}

# The reading fields included in each topic's payload.
TOPIC_FIELDS = {
    "database": READING_FIELDS,
    "aggregation_car": ("timestamp", "engine_temperature", "battery_voltage", *TIRES),
    "aggregation_general": ("timestamp", "speed", "fuel_level", "odometer"),
    "diagnostics": ("timestamp", "speed", "fuel_level", "engine_status", *TIRES),
    "aggregation_engine": ("timestamp", "engine_temperature", "battery_voltage"),
}
FULL_TOPIC = "database"
NARROW_TOPICS = ("aggregation_car", "aggregation_general", "diagnostics")
DEFAULT_ROUTES = {topic: TOPIC_FIELDS[topic] for topic in (FULL_TOPIC, *NARROW_TOPICS)}

MESSAGE_SCHEMA = struct_of(
    topic=StringType(),
    partition_no=LongType(),
    offset_no=LongType(),
    arrived_at=TimestampType(),
    payload=BinaryType(),
)
# Composite key that identifies a message within its topic.
MESSAGE_KEY = ("partition_no", "offset_no")

MONEY_TYPE = DecimalType(10, 2)
REFUND_DOCUMENT_SCHEMA = struct_of(
    customer_id=StringType(),
    refund_id=StringType(),
    transaction_id=StringType(),
    reason=StringType(),
    amount_refunded=MONEY_TYPE,
    refund_date=StringType(),
    customer_details=struct_of(
        name=StringType(), email=StringType(), phone=StringType(), address=StringType()
    ),
    transaction_details=struct_of(
        payment_method=StringType(),
        transaction_date=StringType(),
        order_total=MONEY_TYPE,
        order_items=ArrayType(
            struct_of(
                item_id=StringType(),
                item_name=StringType(),
                quantity=IntegerType(),
                unit_price=MONEY_TYPE,
            )
        ),
    ),
)

# The shop tables' primary keys, and the parent table that each child table references by foreign key.
SHOP_KEYS = {
    "shop_customers": "customer_id",
    "shop_transactions": "transaction_id",
    "shop_refunds": "refund_id",
    "shop_items": "item_id",
}
SHOP_PARENTS = {
    "shop_transactions": "shop_customers",
    "shop_refunds": "shop_transactions",
    "shop_items": "shop_transactions",
}


def reading_schema(fields: Iterable[str]) -> StructType:
    """Return the reading schema restricted to ``fields``."""
    return StructType([READING_SCHEMA[name] for name in fields])
