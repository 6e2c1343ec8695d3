"""Remove passages that the corpus repeats, by overlapping windows of three lines.

Only built-in functions are used. Nothing is ever joined on a window, which a third of all documents
may share. An aggregate finds each window's first occurrence, reducing a common window to one row
per task before the shuffle, and hands it back to its document. Whatever window a document is not
handed back is a later occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hazeline.llm.documents import document_key, unused_column_name, join_findings
from hazeline.llm.lines import merge_spans, span, remove_line_spans, bind_once

WINDOW_LINES = 3

_WHITE_SPACE = " \t\r\v\f"


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Every row of ``docs``, its ``text`` without the lines that a repeated window covers.

    A window is a run of ``window_lines`` lines that aren't blank, compared without the white space
    at their ends. Its first occurrence, by ``doc_id`` and then position, stays unless another
    repeated window covers it; later ones go, within a document too. Blank lines go if the lines on
    both sides do. ``removed_lines`` is added: the merged spans of line numbers, end excluded.

    A null text stays null, one with too few lines stays as it is, and one that loses every line
    becomes empty. Null ids come after all others. A repeated row is one document, whose result
    each of its copies gets; different texts under one id are ordered by their hash. Other columns
    pass through, and no rows give no rows.

    A text of any length is cleaned whole, in linear time. An input column called ``removed_lines``
    is replaced; no other name can clash.
    """
    firsts = unused_column_name(docs, "firsts")
    marked = join_findings(
        docs, _first_occurrences(docs, window_lines), firsts, document_key()
    )

    def covered_lines(filled: Column) -> Column:
        windows = _slice_at_window_offset(
            transform(filled, lambda _, place: place), 0, window_lines
        )
        later = array_except(windows, coalesce(firsts, array()))
        return transform(
            merge_spans(later, window_lines),
            lambda run: span(filled[run["start"]], filled[run["end"] - 1] + 1),
        )

    numbers = transform(_trimmed_lines(), lambda line, number: when(line != "", number))
    covered = marked.withColumn(
        "removed_lines", bind_once(array_compact(numbers), covered_lines)
    )
    cleaned = remove_line_spans(col("text"), col("removed_lines"))
    return covered.withColumn("text", cleaned).drop(firsts)


def _first_occurrences(docs: DataFrame, window_lines: int) -> DataFrame:
    """For each document, the numbers of its windows that occur nowhere earlier."""

    def windows(hashes: Column) -> Column:
        return arrays_zip(
            *(
                _slice_at_window_offset(hashes, at, window_lines)
                for at in range(window_lines)
            )
        )

    filled = array_remove(_trimmed_lines(), "")
    occurrences = docs.select(
        document_key().alias("document"),
        bind_once(transform(filled, lambda line: xxhash64(line)), windows).alias(
            "windows"
        ),
    ).select("document", posexplode_outer("windows").alias("place", "window"))
    earliest = F.min(struct("document", "place")).alias("first")
    firsts = occurrences.filter(isnotnull("place")).groupBy("window").agg(earliest)
    return (
        firsts.select("first.*")
        .groupBy("document")
        .agg(collect_list("place").alias("finding"))
    )


def _trimmed_lines() -> Column:
    lines = split(coalesce("text", lit("")), "\n")
    return transform(lines, lambda line: btrim(line, lit(_WHITE_SPACE)))


def _slice_at_window_offset(values: Column, shift: int, window_lines: int) -> Column:
    """One element for each window: the one that stands ``shift`` places after its start."""
    return F.slice(
        values, shift + 1, greatest(size(values) - (window_lines - 1), lit(0))
    )
