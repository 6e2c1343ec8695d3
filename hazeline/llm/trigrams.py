"""Prefilter regex searches with an inverted trigram index (based on Cox, 2012).

Trigrams are taken from ASCII-lowercased UTF-8 bytes, so one index supports both case-sensitive and
case-insensitive patterns.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Stop enumerating a subpattern's matches once it can match more than this many strings.
_MAX_STRINGS = 64
_MAX_CLASS = 8
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_WIDTHLESS = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    """Logical AND of subqueries. Matches every text if ``parts`` is empty."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of subqueries."""

    parts: frozenset


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that all matching texts satisfy, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(
        _analyse_sequence(
            regex_parser.parse(pattern.pattern, pattern.flags), pattern.flags
        )
    )


def trigrams_in(query: Query) -> set[bytes]:
    """Return the trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.parts))
    )


class TrigramIndex:
    """Inverted index mapping each of ``trigrams`` to a sorted posting list of text indices."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]) -> None:
        self.size = len(texts)
        data = b"".join(
            pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        ) + bytes(3)
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        # Read four bytes at every offset and mask off the fourth.
        codes = np.ndarray(len(data) - 3, "<u4", data, strides=1) & 0xFFFFFF
        code_by_trigram = {
            trigram: int.from_bytes(trigram, "little") for trigram in trigrams
        }
        is_indexed = np.zeros(2**24, bool)
        is_indexed[list(code_by_trigram.values())] = True

        offsets = np.flatnonzero(is_indexed[codes])
        text_indices = np.searchsorted(ends, offsets, "right")
        entries = np.unique(
            (codes[offsets].astype(np.int64) << 32 | text_indices)[
                offsets + 3 <= ends[text_indices]
            ]
        )
        self.postings = {
            trigram: entries[slice(*entries.searchsorted([code << 32, code + 1 << 32]))]
            % 2**32
            for trigram, code in code_by_trigram.items()
        }

    def candidates(self, query: Query) -> np.ndarray:
        """Return the sorted indices of the texts that satisfy the query."""
        if isinstance(query, bytes):
            return self.postings[query]
        if query == MATCH_ALL:
            return np.arange(self.size)
        posting_lists = sorted(map(self.candidates, query.parts), key=len)
        combine = np.intersect1d if isinstance(query, AllOf) else np.union1d
        return functools.reduce(combine, posting_lists)


def _analyse_sequence(nodes: Iterable[tuple], flags: int) -> set[bytes] | Query:
    """Enumerate the strings a node sequence can match, or return a query if there are too many."""
    strings, required = {b""}, []
    for operator, argument in nodes:
        part = _analyse_node(operator, argument, flags)
        if not isinstance(part, set):
            required += [_as_query(strings), part]
            strings = {b""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            required.append(_as_query(strings))
            strings = part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return _all_of([*required, _as_query(strings)]) if required else strings


def _analyse_node(
    operator: int, argument: tuple | int, flags: int
) -> set[bytes] | Query:
    if flags & re.IGNORECASE and flags & re.UNICODE:
        # With Unicode case folding, "k" also matches the Kelvin sign; the index only folds ASCII.
        return MATCH_ALL
    if operator is syntax.LITERAL:
        return {chr(argument).encode(errors="replace").lower()}
    if operator in _WIDTHLESS:
        return {b""}
    if operator is syntax.SUBPATTERN:
        _, added_flags, _, nodes = argument
        return _analyse_sequence(nodes, flags | added_flags)
    if operator is syntax.BRANCH:
        return _merge_alternatives(
            [_analyse_sequence(nodes, flags) for nodes in argument[1]]
        )
    if operator is syntax.IN and len(argument) <= _MAX_CLASS:
        return _merge_alternatives(
            [_analyse_node(*member, flags) for member in argument]
        )
    if operator in _REPEATS:
        min_repeats, max_repeats, nodes = argument
        subpattern = _analyse_sequence(nodes, flags)
        if max_repeats == 1:
            return (
                subpattern if min_repeats else _merge_alternatives([subpattern, {b""}])
            )
        return _as_query(subpattern) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _merge_alternatives(alternatives: list[set[bytes] | Query]) -> set[bytes] | Query:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def _as_query(part: set[bytes] | Query) -> Query:
    if not isinstance(part, set):
        return part
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
