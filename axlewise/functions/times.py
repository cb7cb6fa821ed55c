"""Event-time expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from axlewise.functions.numbers import floor_div

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Timestamps are serialized as yyyy-MM-dd HH:mm:ss strings.
_WIRE_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null for other formats and invalid times."""
    return F.when(
        text.rlike(_WIRE_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``."""
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), F.expr(_EPOCH)).cast(
        "string"
    )


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of ``seconds``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def duration_micros(duration: str) -> Column:
    """Convert a duration such as ``10 seconds`` to microseconds."""
    epoch = F.expr(_EPOCH)
    return F.timestamp_diff(
        "MICROSECOND", epoch, epoch + F.lit(duration).cast("interval")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(timestamp), DAY).cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return F.trunc(utc_date(timestamp), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS
