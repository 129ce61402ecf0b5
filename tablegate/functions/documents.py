"""Parsing of JSON documents from external systems, which may be truncated or malformed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

# By default, the parser rejects strings longer than 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_STRING_OPTIONS,
}


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct with the given schema. Return null unless the text is exactly one object.

    A field or array element that doesn't match the schema becomes null without affecting the others.
    """
    # Spark's parsers stop after the first value. Wrapping the text in an array exposes any trailing content.
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    parsed = try_variant_get(try_parse_json(text), "$", schema)
    # Fall back to from_json: JSON allows duplicate keys and strings of any length, but the variant type does not.
    is_object = from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS).isNotNull()
    return when(
        is_single_value,
        coalesce(
            parsed, when(is_object, from_json(text, schema, _STRICT_JSON_OPTIONS))
        ),
    )
