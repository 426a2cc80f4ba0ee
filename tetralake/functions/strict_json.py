"""Strict parsing of untrusted JSON, such as model responses, against a schema.

`from_json` alone is too permissive: it ignores trailing text, accepts single quotes and coerces
any value to a string, yet one element of the wrong type nulls the whole array. `parse_json` also
ignores trailing text, and it rejects duplicate keys.

This module parses each nesting level into raw strings, which cannot fail on well-formed input,
and then validates the type of each value. Every JSON string is prefixed with a marker before
parsing so that "12" can still be distinguished from 12.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tetralake.functions.binding import let

_STRING_PREFIX = "s"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(text: Column, schema: StructType | ArrayType) -> Column:
    """Parse `text`, returning null unless it is exactly one strictly valid JSON object or array.

    Missing or mistyped fields and elements become null without affecting the others. Keys are
    case-sensitive, unknown keys are ignored, and duplicate keys resolve to the last value.
    """
    prefixed_json = F.regexp_replace(text, _STRING_PATTERN, f'"{_STRING_PREFIX}$1')
    # Append an unprefixed sentinel. If it parses as the second element, the input was one value.
    if isinstance(schema, StructType):
        opening_pattern, sentinel, sentinel_field = r"\{", '{"end": "end"}', "end"
        raw_type = _raw_type(schema).add("end", StringType())
    else:
        opening_pattern, sentinel, sentinel_field = r"\[", '["end"]', None
        raw_type = _raw_type(schema)
    wrapped_json = F.concat(F.lit("["), prefixed_json, F.lit(f", {sentinel}]"))

    def extract_value(pair: Column) -> Column:
        second = F.get(pair, 1)
        has_sentinel = (
            second[sentinel_field] if sentinel_field else F.get(second, 0)
        ) == "end"
        return F.when(has_sentinel, _cast_container(pair[0], schema))

    parsed = let(
        F.from_json(wrapped_json, ArrayType(raw_type), _STRICT_OPTIONS), extract_value
    )
    return F.when(text.rlike(rf"\A\s*+{opening_pattern}"), parsed)


def json_schema(data_type: DataType) -> dict:
    """Convert a Spark type to JSON Schema, used to specify a model's response format."""
    if isinstance(data_type, StructType):
        properties = {field.name: json_schema(field.dataType) for field in data_type}
        return {
            "type": "object",
            "properties": properties,
            "required": list(properties),
        }
    if isinstance(data_type, ArrayType):
        return {"type": "array", "items": json_schema(data_type.elementType)}
    return {"type": [_scalar_kind(data_type), "null"]}


def _scalar_kind(data_type: DataType) -> str:
    json_types = {
        StringType: "string",
        BooleanType: "boolean",
        IntegralType: "integer",
        FractionalType: "number",
    }
    for spark_type, json_type in json_types.items():
        if isinstance(data_type, spark_type):
            return json_type
    raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}")


def _raw_type(schema: StructType | ArrayType) -> StructType | ArrayType:
    if isinstance(schema, ArrayType):
        return ArrayType(StringType())
    return StructType(
        [StructField(_STRING_PREFIX + name, StringType()) for name in schema.names]
    )


def _cast_container(raw: Column, schema: StructType | ArrayType) -> Column:
    if isinstance(schema, ArrayType):
        return F.transform(
            raw, lambda element: _cast_value(element, schema.elementType)
        )
    values = (
        _cast_value(raw[_STRING_PREFIX + field.name], field.dataType)
        for field in schema
    )
    return F.struct(*(value.alias(name) for value, name in zip(values, schema.names)))


def _cast_value(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType | ArrayType):
        opening_char = "{" if isinstance(data_type, StructType) else "["
        parsed = F.from_json(raw, _raw_type(data_type))
        return F.when(
            raw.startswith(opening_char),
            let(parsed, lambda x: _cast_container(x, data_type)),
        )
    json_type = _scalar_kind(data_type)
    if json_type == "string":
        return F.when(raw.startswith(_STRING_PREFIX), F.substr(raw, F.lit(2)))
    if json_type == "boolean":
        return F.when(raw.isin("true", "false"), raw == "true")
    # `from_json` returns a quoted "Infinity" for numbers that overflow a double.
    return F.btrim(raw, F.lit('"')).try_cast(data_type)
