"""Typed accessors for JSON whose fields may be missing, null or of any type.

A document is parsed as a variant and cast to a declared schema in one step. Unlike ``from_json``,
this matches keys case-sensitively and turns a type mismatch into null without affecting sibling
fields. Declare a field as ``STRING`` to accept only JSON strings, or as ``ANY`` to preserve its
type for one of the accessors below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumflow.functions.cases import let, switch
from forumflow.functions.text import coalesce_to_empty, strip

# Every JSON type can be cast to string, but only JSON strings can be cast to binary.
STRING = "binary"
ANY = "variant"

_END_SENTINEL = "end_of_document_5f0c1b7e"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "damaged",
}

# Integers beyond 64 bits become high-precision decimals; lower precisions come from input like 12.0.
_INTEGER_TYPES = r"\A(BIGINT|DECIMAL\((19|[23]\d),0\))\z"

# Maps the prefix of a variant's type name to its JSON type. All other types are numbers.
_JSON_TYPES = {
    "VO": "null",
    "BO": "boolean",
    "ST": "string",
    "AR": "array",
    "OB": "object",
}

# String representations of the values treated as empty, other than null and ''.
_EMPTY_VALUES = r"\A(0|-?0\.0|false|\[\]|\{\})\z"


def _parse_with_sentinel(text: Column | str) -> Column:
    """Parse a string as the first element of a JSON array, followed by a sentinel.

    Spark's parser ignores trailing content after the first value. The sentinel is the second
    element only if the input was exactly one JSON value.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    )


def is_json(text: Column | str) -> Column:
    """Check whether a string is exactly one valid JSON value."""
    return F.try_variant_get(
        _parse_with_sentinel(text), f"$[1].{_END_SENTINEL}", "boolean"
    ).isNotNull()


def parse_document(text: Column | str, fields: str) -> Column:
    """Parse a JSON string into a struct whose ``object`` field holds the declared fields.

    The struct is null for invalid JSON; ``object`` is null for valid JSON that is not an object.
    """
    schema = f"array<struct<{fields}, {_END_SENTINEL} boolean>>"
    return let(
        F.try_variant_get(_parse_with_sentinel(text), "$", schema),
        lambda pair: F.when(
            F.get(pair, 1)[_END_SENTINEL], F.struct(pair[0].alias("object"))
        ),
    )


def parse_large_object(text: Column | str, fields: str) -> Column:
    """Parse the declared fields of a JSON object that may exceed the variant size limit.

    Returns null for any other input. A streaming parser is used, and only fields or elements
    declared as ``ANY`` become variants. Unlike ``parse_document``, a non-array value in a field
    declared as an array makes the whole result null.
    """
    wrapped_json = F.concat(
        F.lit('{"pair":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    schema = f"pair array<struct<{fields}, {_END_SENTINEL} boolean>>, damaged string"
    return let(
        F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS),
        lambda row: F.when(
            row.damaged.isNull() & F.get(row.pair, 1)[_END_SENTINEL], row.pair[0]
        ),
    )


def as_struct(value: Column, fields: str) -> Column:
    """Return the declared fields of a JSON object as a struct, or null for any other value."""
    return F.try_variant_get(value, "$", f"struct<{fields}>")


def raw_string(field: Column) -> Column:
    """Return the value of a field declared as ``STRING``, or '' if missing or not a string."""
    return coalesce_to_empty(field.cast("string"))


def trimmed(field: Column) -> Column:
    return strip(raw_string(field))


def at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, ANY)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other value."""
    return F.try_variant_get(value, "$", STRING).cast("string")


def as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", f"array<{ANY}>")


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other value."""
    return F.when(json_type(value) == "number", F.try_variant_get(value, "$", "double"))


def json_type(value: Column) -> Column:
    """Return the JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 2)
    return let(
        type_prefix,
        lambda key: switch(key, _JSON_TYPES).when(key.isNotNull(), "number"),
    )


def integer_text(value: Column) -> Column:
    """Return a JSON integer as a decimal string, or null for any other value."""
    return F.when(
        F.schema_of_variant(value).rlike(_INTEGER_TYPES), _cast_to_string(value)
    )


def label_text(value: Column) -> Column:
    """Trim strings, format integers as decimal strings, and return '' for anything else."""
    return coalesce_to_empty(strip(as_string(value)), integer_text(value))


def truncated_text(value: Column) -> Column:
    """Trim strings, format numbers and booleans as truncated integers, and return '' otherwise."""
    return coalesce_to_empty(
        strip(as_string(value)),
        F.try_variant_get(value, "$", "bigint").cast("string"),
        F.try_variant_get(value, "$", "decimal(38,0)").cast("string"),
    )


def filled_text(value: Column) -> Column:
    """Cast to string; missing, null, false, zero or empty values give ''. The string '0' is kept."""
    return coalesce_to_empty(
        as_string(value), F.regexp_replace(_cast_to_string(value), _EMPTY_VALUES, "")
    )


def _cast_to_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")
