"""Helpers for building document keys, sampling, and joining findings back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, xxhash64

from hazeline.session import materialize


def document_key(*content_cols: str) -> Column:
    """Build a document key from ``doc_id`` and a hash of ``text`` and any ``content_cols``.

    Keys sort by id, nulls last. Rows with the same id but different content get different keys;
    duplicate rows share a key.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64("text", *content_cols).alias("digest"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    output_col: str,
    join_key: Column,
    how: str = "left",
) -> DataFrame:
    """Join ``findings``, which has one ``finding`` per ``document``, as ``output_col``."""
    key_col = unused_column_name(docs, f"{output_col}_key")
    keyed_findings = findings.select(
        col("document").alias(key_col), col("finding").alias(output_col)
    )
    joined = docs.withColumn(key_col, join_key).join(
        prepare_hash_join_side(keyed_findings), key_col, how
    )
    return joined.drop(key_col)


def prepare_hash_join_side(findings: DataFrame) -> DataFrame:
    """Prepare findings (one per key) for a hash join, so texts are shuffled once and never sorted.

    The findings are materialized first because adaptive query execution can't split a skewed join
    partition directly after an aggregation. Empty findings are broadcast to avoid the shuffle.
    """
    materialized = materialize(findings)
    return materialized.hint("broadcast" if materialized.isEmpty() else "shuffle_hash")


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, based on a hash of ``key_col``.

    Rows are prefiltered so all tasks together emit about twice that many, regardless of task count.
    """
    sample_hash = xxhash64(key_col, lit("sample"))
    fraction = (2 * max_rows + 50) / max(df.count(), 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(max_rows)
    )
