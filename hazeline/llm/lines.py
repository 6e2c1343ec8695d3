"""Column expressions that remove line spans from a text, in time linear in its length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    flatten,
    get,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark would otherwise re-evaluate it for every array element.
    """
    return transform(array(value), func)[0]


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open range ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent spans of length ``width``, given their ascending ``starts``."""

    def merge(positions: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return coalesce(
                get(positions, index + 1) - get(positions, index) > width, lit(True)
            )

        first_starts = F.filter(positions, lambda _, index: has_gap_after(index - 1))
        last_starts = F.filter(positions, lambda _, index: has_gap_after(index))
        return zip_with(
            first_starts, last_starts, lambda first, last: span(first, last + width)
        )

    return bind_once(starts, merge)


def remove_line_spans(text: Column, spans: Column) -> Column:
    """Remove the lines in ``spans``, which must be zero-based, ascending and non-overlapping."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(lines))
        remaining_slices = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(remaining_slices), "\n")

    return when(
        size(spans) > 0, bind_once(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
