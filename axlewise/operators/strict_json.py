"""Strict JSON decoding on the JVM.

Plain ``from_json`` is too permissive for untrusted input: it ignores text after the object, reads ``"1.5"``
as a decimal, cannot distinguish a malformed message from an invalid field, and keeps the earlier value of a duplicate
key if the later one has the wrong type. Here a payload is *malformed* unless it is exactly one UTF-8 JSON object,
duplicate keys resolve to the last value, and a type mismatch nulls only the affected field.
"""

import re
import secrets
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from axlewise.functions.times import parse_utc

# Sentinel field inserted before a payload's last brace. The parser reaches it only if that brace closes the
# top-level object. Its name is randomized per process so that senders cannot forge it.
_END_MARKER_FIELD = StructField(f"_{secrets.token_hex(8)}", BooleanType())
_CORRUPT_RECORD_FIELD = StructField(f"{_END_MARKER_FIELD.name}_error", StringType())
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}
_WHITE_SPACE = " \t\r\n"
_EMPTY_OBJECT = r"\A[ \t\r\n]*\{[ \t\r\n]*\}\z"
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# Types for which Spark's parser reports every type mismatch.
_CHECKED_BY_PARSER = (StringType, TimestampType, FloatType, IntegerType)


def decode_json(
    df: DataFrame, schema: StructType, source: str = "payload"
) -> DataFrame:
    """Parse the string or binary column ``source``, adding a ``malformed`` flag and a ``decoded`` struct."""
    raw = F.col(source).cast("string")
    trimmed = F.when(raw.endswith("}"), raw).otherwise(
        F.btrim(raw, F.lit(_WHITE_SPACE))
    )
    with_text = df.withColumn(
        "_text",
        F.when(F.is_valid_utf8(raw), _quote_numbers_in_string_fields(trimmed, schema)),
    )
    with_marker = with_text.withColumn("_marked", _with_end_marker(F.col("_text")))
    is_flat = all(isinstance(field.dataType, _CHECKED_BY_PARSER) for field in schema)
    parsed = (
        _parse_flat(with_marker, schema)
        if is_flat
        else _parse_nested(with_marker, schema)
    )

    is_malformed = ~F.coalesce(F.col("_clean") | _is_well_formed(), F.lit(False))
    result = F.struct(
        "malformed", F.when(~F.col("malformed"), F.col("_fields")).alias("decoded")
    )
    # The generator blocks predicate pushdown. Each filter pushed below a projection would parse the payload again.
    return parsed.withColumn("malformed", is_malformed).select(
        *df.columns, F.inline(F.array(result))
    )


def flatten_payload(
    df: DataFrame, *keep_columns: str, column: str = "decoded"
) -> DataFrame:
    """Select ``keep_columns``, followed by the fields of the struct ``column`` as top-level columns."""
    return df.select(*keep_columns, f"{column}.*")


def _quote_numbers_in_string_fields(text: Column, schema: StructType) -> Column:
    """Quote numbers in string fields. Otherwise Spark's parser would rewrite ``0.0001`` as ``1.0E-4``."""
    fields = list(_all_fields(schema))
    string_field_names = {field.name for field in fields} - {
        field.name for field in fields if field.dataType != StringType()
    }
    if not string_field_names:
        return text
    name_pattern = "|".join(map(re.escape, sorted(string_field_names)))
    whitespace = f"[{_WHITE_SPACE}]*+"
    return F.regexp_replace(
        text, f'"({name_pattern})"{whitespace}:{whitespace}({_NUMBER})', '"$1":"$2"'
    )


def _all_fields(data_type: DataType) -> Iterator[StructField]:
    if isinstance(data_type, ArrayType):
        yield from _all_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field
            yield from _all_fields(field.dataType)


def _with_end_marker(text: Column) -> Column:
    raw_bytes = text.cast("binary")
    without_closing_brace = F.substring(raw_bytes, 1, F.length(raw_bytes) - 1).cast(
        "string"
    )
    return F.when(
        text.endswith("}"),
        F.concat(without_closing_brace, F.lit(f',"{_END_MARKER_FIELD.name}":true}}')),
    )


def _parse_marked(fields: list[StructField]) -> Column:
    return F.from_json(
        "_marked",
        StructType([*fields, _END_MARKER_FIELD, _CORRUPT_RECORD_FIELD]),
        _OPTIONS,
    )


def _parsed_without_errors(parsed: Column) -> Column:
    return (
        parsed[_END_MARKER_FIELD.name].isNotNull()
        & parsed[_CORRUPT_RECORD_FIELD.name].isNull()
    )


def _is_well_formed() -> Column:
    """Check JSON syntax. With no fields to convert, only a syntax error stops the parser before the end marker."""
    return _parse_marked([])[_END_MARKER_FIELD.name] | F.col("_text").rlike(
        _EMPTY_OBJECT
    )


def _parse_flat(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse directly into the target types, falling back to `_permissive_type` only for rows with errors."""
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    string_fields = [
        StructField(field.name, StringType())
        for field in schema
        if field not in numeric_fields
    ]
    direct = F.col("_direct")
    permissive = F.col("_loose")
    is_error_free = F.col("_clean")

    def decode_field(field: StructField) -> Column:
        if field not in numeric_fields:
            return _cast_or_null(direct[field.name], field.dataType)
        fallback = _cast_or_null(permissive[field.name], field.dataType)
        return F.when(
            is_error_free, _in_range(direct[field.name], field.dataType)
        ).otherwise(fallback)

    return (
        df.withColumn("_direct", _parse_marked(string_fields + numeric_fields))
        .withColumn("_clean", _parsed_without_errors(direct))
        .withColumn(
            "_loose",
            F.when(
                ~is_error_free,
                _parse_marked(_permissive_type(StructType(numeric_fields)).fields),
            ),
        )
        .withColumn(
            "_fields",
            F.struct(*[decode_field(field).alias(field.name) for field in schema]),
        )
    )


def _parse_nested(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse with `_permissive_type`, rechecking structs and arrays only for rows with errors."""
    permissive = F.col("_loose")
    is_error_free = F.col("_clean")
    return (
        df.withColumn("_loose", _parse_marked(_permissive_type(schema).fields))
        .withColumn("_clean", _parsed_without_errors(permissive))
        .withColumn(
            "_loose",
            F.when(is_error_free, permissive).otherwise(
                _nullify_overridden_fields(permissive, F.col("_text"), schema)
            ),
        )
        .withColumn("_fields", _cast_or_null(permissive, schema))
    )


def _nullify_overridden_fields(
    parsed: Column, text: Column, schema: StructType
) -> Column:
    """Null out structs and arrays that a later duplicate key in ``text`` overrides with a different type."""
    for field in schema:
        if isinstance(field.dataType, StructType | ArrayType):
            last_raw_value = F.from_json(
                text, StructType().add(field.name, StringType()), _OPTIONS
            )[field.name]
            value, opening_bracket = parsed[field.name], "["
            if isinstance(field.dataType, StructType):
                value = _nullify_overridden_fields(
                    value, last_raw_value, field.dataType
                )
                opening_bracket = "{"
            parsed = parsed.withField(
                field.name, F.when(last_raw_value.startswith(opening_bracket), value)
            )
    return parsed


def _permissive_type(data_type: DataType) -> DataType:
    """Relax ``data_type`` to accept any JSON value at each leaf, while tracking which values were numbers."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _permissive_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    return VariantType() if isinstance(data_type, NumericType) else StringType()


def _cast_or_null(value: Column, data_type: DataType) -> Column:
    """Cast a value parsed with `_permissive_type` to ``data_type``, returning null on a type mismatch."""
    if isinstance(data_type, StructType):
        return F.struct(
            *[
                _cast_or_null(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        # Parse elements individually so that an invalid one does not null the whole array.
        elements = F.transform(
            value,
            lambda text: F.from_json(
                text, _permissive_type(data_type.elementType), _OPTIONS
            ),
        )
        return F.transform(
            elements, lambda element: _cast_or_null(element, data_type.elementType)
        )
    if isinstance(data_type, NumericType):
        source_type = F.schema_of_variant(value)
        is_compatible = (
            source_type == "BIGINT"
            if isinstance(data_type, IntegerType)
            else ~source_type.isin("STRING", "BOOLEAN")
        )
        return F.when(
            is_compatible,
            _in_range(
                F.try_variant_get(value, "$", data_type.simpleString()), data_type
            ),
        )
    return parse_utc(value) if isinstance(data_type, TimestampType) else value


def _in_range(number: Column, data_type: DataType) -> Column:
    """Null out floats that overflowed to infinity. Other types already fail to convert on overflow."""
    return (
        F.when(F.abs(number) < float("inf"), number)
        if isinstance(data_type, FloatType)
        else number
    )
