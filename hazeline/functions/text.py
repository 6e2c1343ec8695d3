"""Strict parsing of strings into typed values, and CSV field splitting.

Spark's casts are lenient: they accept ``1d`` as a number and ``2025`` as a timestamp, and interpret
timestamps without an offset in the session time zone. These parsers validate the format first and
return null for invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_INTEGER = r"^\s*[+-]?\d+\s*\z"
_NUMBER = (
    r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*\z"
)

# The most common timestamp format, which Spark can cast directly.
_FULL_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"

# Matches any ISO 8601 calendar timestamp whose date and time have either all separators or none.
# The replacements normalize it to the format above: insert the separators, zero-fill missing time
# components, then append Z if there is no offset.
_ISO_INSTANT = (
    r"^(?=\d{4}-\d\d-\d\d(?:[T ]\d\d(?::\d\d)*+(?!\d)|\z)|\d{8}(?:[T ]\d++(?!:)|\z))"
    r"(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_TO_FULL_INSTANT = {
    _ISO_INSTANT: r"$1-$2-$3T$4:$5:$6.$7\0$8",
    r"(?<=[T:])(?=[:.])": "00",
    r"\.\d+\z": "$0Z",
}

# Contents of a quoted field, where quotes are escaped by doubling.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Decimal notation such as ``12.0`` returns null."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a double from decimal or scientific notation, NaN or infinity."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    normalized = text
    for pattern, replacement in _TO_FULL_INSTANT.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    canonical = when(text.rlike(_FULL_INSTANT), text).when(
        text.rlike(_ISO_INSTANT), normalized
    )
    return canonical.try_cast("timestamp")


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse text as ``bigint``, ``double`` or ``timestamp``; return it unchanged for ``string``."""
    parsers = {
        "bigint": parse_integer,
        "double": parse_number,
        "timestamp": parse_instant,
    }
    return text if sql_type == "string" else parsers[sql_type](text)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes.

    Unlike ``from_csv``, this needs no fixed column count and distinguishes empty fields from
    missing ones, so each file can have its own header.
    """
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD), 1)
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def csv_texts(line: Column) -> Column:
    """Split a CSV line into unquoted field values."""
    unquoted = transform(csv_fields(line), csv_unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def csv_unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by :func:`csv_fields`."""
    content, suffix = (regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2))
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)
