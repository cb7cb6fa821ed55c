"""Strict JSON parsing and JSON Schema validation, as Spark SQL expressions over variants."""

import json
import operator
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each bound keyword to the JSON type it applies to and the comparison that must hold.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    *_BOUNDS,
}
# Possible first characters of a serialized value of each JSON type.
_FIRST_CHARACTERS = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}


def parse_strictly(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value with no duplicate keys."""
    # Spark's parser ignores anything after the first value. The sentinel is only reached if there is no trailing
    # content, and it cannot be forged because a text cannot contain its own digest.
    sentinel = F.sha2(text, 256)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return F.when(
        F.try_variant_get(parsed, "$[1]", "string") == sentinel,
        F.try_variant_get(parsed, "$[0]", "variant"),
    )


def schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Validate a variant against ``schema`` and return an array of ``"<path>: <keyword>"`` violations.

    SQL null has no violations. Raises ``ValueError`` if the schema uses validation keywords outside `KEYWORDS`, so
    that no constraint is silently skipped.
    """
    if unsupported := schema.keys() - KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"The schema at {path} has unsupported keywords: {', '.join(sorted(unsupported))}."
        )
    fields = value.try_cast("map<string, variant>")
    items = value.try_cast("array<variant>")
    operands = {
        "number": value.try_cast("double"),
        "string": F.length(value.cast("string")),
        "array": F.size(items),
    }
    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    additional_fields = F.map_filter(
        fields, lambda name, _value: ~name.isin(list(properties))
    )

    conditions = {
        f"{path}: {keyword}": _has_type(value, json_type)
        & ~compare(operands[json_type], schema[keyword])
        for keyword, (json_type, compare) in _BOUNDS.items()
        if keyword in schema
    }
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        conditions[f"{path}: type"] = ~F.array_max(
            F.array(*[_has_type(value, json_type) for json_type in json_types])
        )
    if "enum" in schema:
        allowed = [
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        ]
        conditions[f"{path}: enum"] = ~F.to_json(value).isin(allowed)
    if "pattern" in schema:
        conditions[f"{path}: pattern"] = _has_type(value, "string") & ~value.cast(
            "string"
        ).rlike(schema["pattern"])
    for name in schema.get("required", ()):
        conditions[f"{path}.{name}: required"] = ~F.map_contains_key(fields, name)
    if additional_schema is False:
        conditions[f"{path}: additionalProperties"] = F.size(additional_fields) > 0

    def validate_elements(values: Column, subschema: Mapping, subpath: str) -> Column:
        return F.coalesce(
            F.flatten(
                F.transform(values, lambda x: schema_violations(x, subschema, subpath))
            ),
            F.array(),
        )

    errors = [
        F.array(
            *[F.when(violated, message) for message, violated in conditions.items()]
        ).cast("array<string>")
    ]
    errors += [
        schema_violations(fields[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    if isinstance(additional_schema, Mapping):
        errors.append(
            validate_elements(
                F.map_values(additional_fields), additional_schema, f"{path}.*"
            )
        )
    if "items" in schema:
        errors.append(validate_elements(items, schema["items"], f"{path}[*]"))
    return F.array_distinct(F.array_compact(F.concat(*errors)))


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.substring(F.to_json(value), 1, 1).isin(*_FIRST_CHARACTERS[json_type])
