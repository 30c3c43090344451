"""Convert between JSON text and typed values.

Values are represented as variants, which distinguish ``1200`` from ``"1200"`` and JSON null from a
missing field.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Maps variant types to JSON types. All unlisted variant types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "nested",
    "OBJECT": "nested",
}


def map_literal(entries: Mapping[str, object], value_type: str = "string") -> Column:
    """Convert a Python mapping to a single map literal."""
    return from_json(lit(json.dumps(dict(entries))), f"map<string,{value_type}>")


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless the whole text is one JSON value of that type.

    Spark's parser stops after the first value and would accept ``{"a":1} junk``. To detect trailing
    content, the text is wrapped in an array with its own hash as a sentinel, which must parse as the
    second element.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    validated = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "string") == sentinel
    )
    return try_variant_get(get(validated, 0), "$[0]", data_type)


def is_valid_json(text: Column | str) -> Column:
    """Return whether the text is exactly one JSON value of any type."""
    return parse_json_strict(text, "variant").isNotNull()


def parse_json_object(text: Column | str) -> Column:
    """Parse a JSON object into a map of its top-level fields, or null for any other text."""
    return parse_json_strict(text, "map<string,variant>")


def json_type(value: Column | str) -> Column:
    """Return the JSON type: ``null``, ``string``, ``number``, ``boolean`` or, for arrays and objects, ``nested``."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(map_literal(_JSON_TYPES)[variant_type], lit("number"))


def stringify_nested(value: Column) -> Column:
    """Serialize an array or object to a compact JSON string with sorted keys."""
    text = value.cast("string")
    return when(substring(text, 1, 1).isin("[", "{"), text.cast("variant")).otherwise(
        value
    )


def value_columns(value: Column) -> list[Column]:
    """Split a value into ``text_value`` and ``number_value``, exactly one of which is populated."""
    is_number = json_type(value) == "number"
    return [
        when(~is_number, value.cast("string")).alias("text_value"),
        when(is_number, value.cast("double")).alias("number_value"),
    ]


def json_values_equal(left: Column, right: Column) -> Column:
    """Return whether two values have the same JSON type and content; false if either is missing.

    Numbers compare by value, so ``12e3`` equals ``12000``. The decimal comparison distinguishes large
    integers that round to the same double.
    """
    left_json = to_json(left)
    right_json = to_json(right)
    doubles_equal = left_json.try_cast("double") == right_json.try_cast("double")
    decimals_equal = left_json.try_cast("decimal(38,9)").eqNullSafe(
        right_json.try_cast("decimal(38,9)")
    )
    return coalesce(
        (left_json == right_json) | (doubles_equal & decimals_equal), lit(False)
    )
