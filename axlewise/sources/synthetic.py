"""Generate synthetic telemetry of any size for load tests."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from axlewise.functions.numbers import floor_div, hash_bucket
from axlewise.schemas import FAULTY, HEALTHY, PLAUSIBLE_RANGES, READING_SCHEMA

DEFAULT_START = datetime(2024, 1, 1, tzinfo=UTC)
# Syllables used to generate owner names.
_SYLLABLES = (
    "ba",
    "dor",
    "el",
    "fen",
    "ga",
    "hil",
    "ka",
    "lum",
    "mi",
    "nor",
    "os",
    "ri",
    "sa",
    "tev",
    "ul",
    "vo",
)


def synth_telemetry(
    spark: SparkSession,
    num_rows: int,
    seed: int = 0,
    start: datetime = DEFAULT_START,
    per_second: int = 2,
) -> DataFrame:
    """Generate ``num_rows`` readings with IDs from 1 and independent fields, uniform over their plausible ranges.

    Random values are hashes of the seed, field name and ID, so the output is deterministic on any cluster.
    """

    def random_int(name: str, low: int, high: int) -> Column:
        return hash_bucket(high - low + 1, F.lit(f"{seed}/{name}"), "id") + low

    def random_choice(name: str, choices: tuple[str, ...]) -> Column:
        return F.get(
            F.lit(list(choices)), random_int(name, 0, len(choices) - 1).cast("int")
        )

    def random_digits(name: str, length: int) -> Column:
        return F.lpad(random_int(name, 0, 10**length - 1).cast("string"), length, "0")

    def random_coordinate(name: str, limit: int) -> Column:
        return random_int(name, -limit * 10**6, limit * 10**6).cast(
            "decimal(9,0)"
        ) * F.expr("0.000001BD")

    def random_sensor_value(name: str, low: float, high: float) -> Column:
        if READING_SCHEMA[name].dataType == FloatType():
            return random_int(name, round(low * 10), round(high * 10)) / 10
        return random_int(name, low, high)

    def random_word(name: str, length: int) -> Column:
        capitalized = tuple(syllable.capitalize() for syllable in _SYLLABLES)
        return F.concat(
            *[
                random_choice(f"{name}{i}", _SYLLABLES if i else capitalized)
                for i in range(length)
            ]
        )

    column_exprs = {
        "vehicle_id": random_digits("vehicle_id", 4),
        "timestamp": F.timestamp_seconds(
            floor_div(F.col("id") - 1, per_second) + int(start.timestamp())
        ),
        "latitude": random_coordinate("latitude", 90),
        "longitude": random_coordinate("longitude", 180),
        "engine_status": random_choice("engine_status", (HEALTHY, FAULTY)),
        "owner_name": F.concat_ws(
            " ", random_word("given_name", 2), random_word("family_name", 3)
        ),
        "driving_license_number": random_digits("driving_license_number", 8),
        **{
            name: random_sensor_value(name, *bounds)
            for name, bounds in PLAUSIBLE_RANGES.items()
        },
    }
    columns = [
        column_exprs[field.name].cast(field.dataType).alias(field.name)
        for field in READING_SCHEMA
    ]
    return spark.range(1, num_rows + 1).select("id", *columns)
