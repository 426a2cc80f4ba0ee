"""Validate a model's structured reply against the requested schema."""

import json
import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tetralake.functions.binding import let
from tetralake.functions.strict_json import json_schema, parse_strict_json
from tetralake.functions.text import null_to_empty, strip

_CODE_FENCE_PATTERN = r"(?s)\A```(?:json)?(.*)```\z"
_WRAPPER_KEY = "result"
_JSON_TYPES = {
    str: {"string"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    type(None): {"null"},
}


def validate_reply(text: Column, schema: StructType) -> Column:
    """Parse a reply into a struct of its validation `status` and typed `value`.

    Strips code fences and the 'result' wrapper object that models often add. The status is 'ok'
    if every field of `schema` is present with the correct type, 'incomplete' for any other JSON
    object, 'empty' for null or blank text, and 'malformed' otherwise.
    """

    def classify(value: Column) -> Column:
        is_complete = reduce(and_, (value[name].isNotNull() for name in schema.names))
        status = (
            F.when(is_complete, "ok")
            .when(value.isNotNull(), "incomplete")
            .when(stripped_text == "", "empty")
            .otherwise("malformed")
        )
        return F.struct(status.alias("status"), value.alias("value"))

    def unwrap(outer: Column) -> Column:
        return F.coalesce(outer[_WRAPPER_KEY], outer.dropFields(_WRAPPER_KEY))

    def parse(body: Column) -> Column:
        if _WRAPPER_KEY in schema.names:
            return parse_strict_json(body, schema)
        return let(
            parse_strict_json(
                body, StructType([*schema, StructField(_WRAPPER_KEY, schema)])
            ),
            unwrap,
        )

    stripped_text = strip(
        F.regexp_replace(strip(null_to_empty(text)), _CODE_FENCE_PATTERN, "$1")
    )
    return let(let(stripped_text, parse), classify)


def extract_valid_json(reply: str, schema: StructType) -> str | None:
    """Return the reply's JSON without code fences or wrapper, or None if it violates `schema`.

    `schema` may include the wrapper. Used for SQL calls, where it is only known at call time.
    """
    expected_type = (
        schema[_WRAPPER_KEY].dataType if schema.names == [_WRAPPER_KEY] else schema
    )
    try:
        value = json.loads(reply.strip().removeprefix("```json").strip("`"))
    except (ValueError, RecursionError):
        return None
    unwrapped = (
        [value[_WRAPPER_KEY]]
        if isinstance(value, dict) and _WRAPPER_KEY in value
        else []
    )
    valid_values = (
        candidate
        for candidate in (value, *unwrapped)
        if _matches_schema(candidate, json_schema(expected_type))
    )
    return next(map(json.dumps, valid_values), None)


def _matches_schema(value: object, schema: dict) -> bool:
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        is_complete = bool(properties) and properties.keys() <= value.keys()
        return is_complete and all(
            _matches_schema(value[name], field_schema)
            for name, field_schema in properties.items()
        )
    if isinstance(value, list):
        return "items" in schema and all(
            _matches_schema(item, schema["items"]) for item in value
        )
    is_finite = not isinstance(value, float) or math.isfinite(value)
    return is_finite and not _JSON_TYPES[type(value)].isdisjoint(schema["type"])
