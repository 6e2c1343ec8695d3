"""Quality rules based on text statistics and per-host boilerplate lines.

A single pass over the texts builds a compact profile of each document, with a hash per line. All
counting runs on the profiles, so evaluating a corpus shuffles no text. Joins on a host or on its
lines keep hot-key rows in their current partitions to avoid skew.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)

from hazeline.llm.documents import (
    document_key,
    prepare_hash_join_side,
    unused_column_name,
    join_findings,
)
from hazeline.llm.lines import merge_spans, remove_line_spans
from hazeline.llm.workers import map_texts
from hazeline.operators.lookup import join_lookup
from hazeline.session import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_LINE = pa.struct({"number": pa.int32(), "line_hash": pa.int64(), "words": pa.int32()})
_PROFILE = pa.struct(
    {**dict.fromkeys(STATISTICS, pa.int64()), "lines": pa.list_(_LINE)}
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for evaluating document quality.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated passages. A line is boilerplate if it exceeds
    both per-host thresholds: it appears in more than ``max_line_documents`` of the host's
    documents, and in more than ``max_line_percent`` of them. A document is flagged as ``depleted``
    if boilerplate accounts for more than ``max_removed_percent`` of its words.
    """

    min_words: int = 20
    max_repeat_percent: float = 30
    max_line_documents: int = 10
    max_line_percent: float = 1
    max_removed_percent: float = 50
    host_column: str = "source"


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one result per row of ``docs``, which has ``doc_id``, ``text`` and the host column.

    Words are split on ASCII whitespace. Each result has the ``document`` key, ``doc_id``
    and these columns:

    - ``n_words``, and ``word_chars``, their total length in code points;
    - ``n_symbols``, the number of characters that are in ``SYMBOLS``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line of the text;
    - ``n_repeat_words``, the number of words covered by an 8-gram that repeats within the text;
    - ``boilerplate_lines``, numbered from 0, and ``n_boilerplate_words``;
    - ``base_failed``, ``depleted``, and ``kept``, which is true if neither flag is set.

    Across documents, lines are compared after lowercasing and normalising whitespace. Documents
    with the same host and text count once, so copies are left to the deduplication step and
    duplicate rows get the same result. A null or empty text has no words and fails the base rules.
    Null hosts are grouped as one host, and null ids are preserved. Empty input produces empty
    output.

    Texts of any length are evaluated in full, and a value exactly at a threshold passes. Other
    columns are ignored, regardless of their names.
    """
    profiles = _profile_documents(docs, rules.host_column)
    lines = profiles.select("document", "host", inline("lines"))
    matched_lines = join_lookup(
        lines, _find_boilerplate_lines(profiles, rules), ["host", "line_hash"]
    )
    matches = collect_set(struct("number", "words")).alias("found")
    boilerplate_by_doc = prepare_hash_join_side(
        matched_lines.groupBy("document").agg(matches)
    )

    removed_lines = sort_array(coalesce("found", array()))
    n_words = col("n_words")
    n_removed_words = aggregate(
        removed_lines["words"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    results = profiles.join(boilerplate_by_doc, "document", "left").select(
        "document",
        "document.doc_id",
        *STATISTICS,
        removed_lines["number"].alias("boilerplate_lines"),
        n_removed_words.alias("n_boilerplate_words"),
        ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
        (100 * n_removed_words > rules.max_removed_percent * n_words).alias("depleted"),
    )
    return results.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with boilerplate removed from ``text``.

    All other columns pass through, and duplicate rows are preserved.
    """
    passed = (
        evaluate_quality(docs, rules)
        .filter("kept")
        .select("document", "boilerplate_lines")
    )
    boilerplate_spans = passed.distinct().withColumn(
        "finding", merge_spans(col("boilerplate_lines"), 1)
    )
    spans_col = unused_column_name(docs, "spans")
    valid_docs = join_findings(
        docs, boilerplate_spans, spans_col, document_key(rules.host_column), "inner"
    )
    return valid_docs.withColumn(
        "text", remove_line_spans(col("text"), col(spans_col))
    ).drop(spans_col)


def _profile_documents(docs: DataFrame, host_column: str) -> DataFrame:
    def profile_batch(texts: pa.Array) -> pa.Array:
        return pa.array([_profile_text(text) for text in texts.to_pylist()], _PROFILE)

    profiled = docs.select(
        document_key(host_column).alias("document"),
        # Wrap the host in a struct to make joins on it null-safe.
        struct(col(host_column).alias("name")).alias("host"),
        map_texts(profile_batch, _PROFILE, "text").alias("profile"),
    )
    return materialize(profiled.select("document", "host", "profile.*"))


def _find_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Find the lines that exceed both per-host thresholds, pre-aggregating before the shuffle."""
    hashes = array_distinct("lines.line_hash").alias("hashes")
    distinct_texts = profiles.select("host", "document.digest", hashes).distinct()
    # Append a null sentinel to each text's hashes to count the host's documents in the same pass.
    with_sentinel = array_append("hashes", lit(None))
    lines = distinct_texts.select("host", explode(with_sentinel).alias("line_hash"))
    line_counts = lines.groupBy("host", "line_hash").count()
    line_counts = materialize(
        line_counts.filter(col("count") > rules.max_line_documents)
    )
    host_sizes = line_counts.filter(isnull("line_hash")).selectExpr(
        "host", "count AS host_size"
    )
    candidates = join_lookup(
        line_counts.dropna(subset="line_hash"), host_sizes, ["host"]
    )
    boilerplate = candidates.filter(
        100 * col("count") > rules.max_line_percent * col("host_size")
    )
    return materialize(boilerplate.select("host", "line_hash"))


def _profile_text(text: str) -> tuple:
    # Work on bytes so that split() only splits on ASCII whitespace.
    data = text.encode()
    words, lines, seen_lines = [], [], set()
    for line_number, line in enumerate(data.split(b"\n")):
        if line_words := line.split():
            normalized = b" ".join(line_words).decode().lower().encode()
            lines.append(
                (
                    line_number,
                    xxhash.xxh64_intdigest(normalized) - 2**63,
                    len(line_words),
                )
            )
            seen_lines.add(line)
            words += line_words
    n_whitespace = len(data) - sum(map(len, words))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    n_dup_lines = len(lines) - len(seen_lines)
    return (
        len(words),
        len(text) - n_whitespace,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        lines,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    shifted = [words[shift:] for shift in range(REPEAT_WINDOW)]
    ngram_counts = Counter(zip(*shifted))
    if len(ngram_counts) == len(shifted[-1]):
        return 0
    n_covered = prev_end = 0
    for start, ngram in enumerate(zip(*shifted)):
        if ngram_counts[ngram] > 1:
            n_covered += start + REPEAT_WINDOW - max(start, prev_end)
            prev_end = start + REPEAT_WINDOW
    return n_covered
