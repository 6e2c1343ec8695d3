"""Find and redact credentials in texts.

The trigram index is partitioned by document: each task indexes the slices of texts that it reads,
so no texts or postings are shuffled and a trigram shared by every document is not a hot key. Each
rule's regex then runs only on the candidates returned by its trigram query.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from hazeline.llm.trigrams import TrigramIndex, build_trigram_query, trigrams_in
from hazeline.llm.workers import map_texts

_Span = tuple[str, int, int]
_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that captures a secret in ``group`` of each leftmost, non-overlapping regex match.

    A match whose secret is shorter than ``min_length`` is dropped, and its text isn't searched
    again. Character classes and ``(?i)`` in ``pattern`` are ASCII-only. With ``whole_match``, the
    span also covers the context matched around the secret, such as the name it is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def compiled(self) -> re.Pattern:
        """The pattern compiled in ASCII mode."""
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each secret that this rule finds in ``text``."""
        for match in self.compiled.finditer(text):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----"
        r"(?:[\sA-Za-z0-9+/=]*+-----END [A-Z ]{0,12}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)authorization: *bearer +([\w.~+/=-]+)", group=1, min_length=16
    ),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)@", group=1),
)

RULES = BASE_RULES + FORMAT_RULES


def with_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column listing the rule matches in each row's ``text``.

    Each secret has a ``kind``, and ``start`` and exclusive ``end`` offsets in code points. Secrets
    are sorted by start, then by rule order, and different kinds may overlap. A null or empty text
    has none. Duplicate rows get the same result, and empty input produces empty output.

    Texts of any length are scanned in full. An existing ``secrets`` column is overwritten; all
    other columns pass through regardless of their names.
    """
    scan = _build_scanner(rules)
    secrets = map_texts(lambda texts: pa.array(scan(texts), _SPANS), _SPANS, "text")
    return docs.withColumn("secrets", secrets)


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each secret in ``text`` with a ``<kind>`` placeholder, keeping every row.

    Overlapping secrets are merged and labelled with the first one's kind. A null text stays null.
    """
    scan = _build_scanner(rules)

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(map(_redact_spans, texts.to_pylist(), scan(texts)), pa.string())

    redacted = map_texts(redact, pa.string(), "text")
    return docs.withColumn("text", when(isnotnull("text"), redacted))


def _build_scanner(
    rules: Sequence[SecretRule],
) -> Callable[[pa.Array], list[list[_Span]]]:
    """Build the trigram queries on the driver and return the scan function that executors run."""
    rule_queries = [(rule, build_trigram_query(rule.compiled)) for rule in rules]
    trigrams = set().union(*(trigrams_in(query) for _, query in rule_queries))

    def scan(texts: pa.Array) -> list[list[_Span]]:
        index = TrigramIndex(texts, trigrams)
        strings = texts.to_pylist()
        spans_by_row: list[list[_Span]] = [[] for _ in strings]
        for rule, query in rule_queries:
            for row in index.candidates(query).tolist():
                spans_by_row[row] += [
                    (rule.kind, *span) for span in rule.spans(strings[row])
                ]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    return scan


def _redact_spans(text: str, spans: Sequence[_Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
