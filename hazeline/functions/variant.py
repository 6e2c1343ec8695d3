"""Typed accessors for semi-structured JSON stored as VARIANT.

Spark's casts coerce between JSON types, for example ``true`` to 1.0. The ``as_`` functions return
a value only if it has the requested JSON type.

VARIANT decodes strings with the JVM's default charset, which corrupts non-ASCII characters when
that isn't UTF-8. Strings are therefore type-checked via VARIANT but read from the raw JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    length,
    lit,
    schema_of_variant,
    substring,
    substring_index,
    to_json,
    try_variant_get,
    when,
)


def get_field(value: Column, path: str) -> Column:
    """Extract the field at a dotted path: SQL null if missing, JSON null if explicitly null."""
    return try_variant_get(value, f"$.{path}", "variant")


def get_field_text(json_text: Column, path: str) -> Column:
    """Extract the field at a dotted path as text: strings unquoted, other values as JSON."""
    for name in path.split("."):
        json_text = from_json(json_text, f"`{name}` string")[name]
    return json_text


def get_element_texts(json_text: Column) -> Column:
    """Extract JSON array elements as text, in the same format as :func:`get_field_text`."""
    return from_json(json_text, "array<string>")


def quoted(text: Column) -> Column:
    """Encode text as a JSON string literal, or as ``null`` for null input."""
    return strip_brackets(to_json(array(text)))


def strip_brackets(json_text: Column) -> Column:
    """Strip the enclosing brackets or braces from a JSON array or object."""
    return substring(json_text, 2, length(json_text) - 2)


def is_text(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return value.try_cast("struct<>").isNotNull()


def as_list(value: Column) -> Column:
    """Cast a JSON array to ``array<variant>``."""
    return value.try_cast("array<variant>")


def as_text(value: Column, content: Column) -> Column:
    """Return ``content``, e.g. from :func:`get_field_text`, if the value is a JSON string."""
    return when(is_text(value), content)


def as_boolean(value: Column) -> Column:
    """Cast JSON true or false to ``boolean``."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column) -> Column:
    """Cast a JSON number to ``bigint`` if it has no fraction or exponent and fits in 64 bits."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast any JSON number to ``double``."""
    json_type = substring_index(schema_of_variant(value), "(", 1)
    return when(json_type.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double"))


def as_numeric_text(value: Column) -> Column:
    """Return an expected number, quoted or not, as text for parsing; null for JSON null.

    Numbers written with a fractional part keep one, so 12.0 is not parsed as an integer.
    """
    json_type = schema_of_variant(value)
    json_text = to_json(value)
    return (
        when(json_type == "STRING", value.try_cast("string"))
        .when(json_type.like("DECIMAL(%,0)"), concat(json_text, lit(".0")))
        .when(json_type != "VOID", json_text)
    )
