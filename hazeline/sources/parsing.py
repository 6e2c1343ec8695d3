"""Parsing helpers shared by the JSON and CSV readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from hazeline.functions import variant
from hazeline.schemas import Columns, to_ddl

_END_SENTINEL = "hazeline_end_of_document"
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` so downstream filters don't recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It can't push down filters on generator output, so the columns pass through a
    single-row generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns))))


def with_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into the VARIANT column ``name``; null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. Wrapping the text in an array
    that ends with a sentinel element forces it to consume the entire input.
    """
    wrapped_json = concat(lit("["), text, lit(f', "{_END_SENTINEL}"]'))
    elements = col(name)
    is_valid = (size(elements) == 2) & (
        get(elements, 1).try_cast("string") == _END_SENTINEL
    )
    parsed_df = df.withColumn(name, variant.as_list(try_parse_json(wrapped_json)))
    return with_pushdown_barrier(
        parsed_df.withColumn(name, when(is_valid, get(elements, 0))), name
    )


def with_json_object(
    df: DataFrame, name: str, text: Column, fields: Columns
) -> DataFrame:
    """Add the struct ``name`` with ``fields``; null unless ``text`` is exactly one JSON object.

    The text is wrapped with a sentinel as in :func:`with_json`. ``from_json`` can also continue
    past a syntax error, which it reports only in the corrupt record column.
    """
    wrapped_json = concat(
        lit('{"elements": ['), text, lit(f', {{"{_END_SENTINEL}": true}}]}}')
    )
    schema = f"elements array<struct<{to_ddl({**fields, _END_SENTINEL: 'boolean'})}>>, corrupt string"
    options = _STANDARD_JSON | {"columnNameOfCorruptRecord": "corrupt"}
    elements = col(name)["elements"]
    is_well_formed = col(name)["corrupt"].isNull()
    is_valid = is_well_formed & (size(elements) == 2) & get(elements, 1)[_END_SENTINEL]
    parsed_df = df.withColumn(name, from_json(wrapped_json, schema, options))
    return with_pushdown_barrier(
        parsed_df.withColumn(name, when(is_valid, get(elements, 0))), name
    )


def with_results(responses: DataFrame, element_type: str = "variant") -> DataFrame:
    """Add the ``results`` array parsed from each API response ``body``; null if there is none.

    Any part of an element that doesn't match ``element_type`` becomes null.
    """
    parsed_df = with_json(responses, "results", col("body"))
    results = try_variant_get("results", "$.results", f"array<{element_type}>")
    return parsed_df.withColumn("results", results)


def explode_results(
    responses: DataFrame, name: str, element_type: str = "variant"
) -> DataFrame:
    """Explode the array from :func:`with_results` into one row per element, dropping ``body``.

    ``name`` holds the element, ``<name>_text`` its JSON text and ``<name>_no`` its 1-based index.
    """
    json_texts = from_json("body", "results array<string>")["results"]
    elements = arrays_zip(col("results").alias(name), json_texts.alias(f"{name}_text"))
    other_columns = [column for column in responses.columns if column != "body"]
    exploded_df = with_results(responses, element_type).select(
        *other_columns, posexplode_outer(elements)
    )
    numbered_df = exploded_df.select(
        *other_columns, (col("pos") + 1).alias(f"{name}_no"), "col.*"
    )
    return numbered_df.filter(isnotnull(name))
