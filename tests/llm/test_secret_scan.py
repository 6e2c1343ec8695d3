"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from hazeline.llm import queries
from hazeline.llm.corpus import DOCUMENTS
from hazeline.llm.secret_scan import RULES, redact_secrets, with_secrets
from hazeline.llm.trigrams import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    TrigramIndex,
    build_trigram_query,
    trigrams_in,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import write_stream_file, collect_dicts, collect_tuples

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

EXAMPLE_SECRETS = {
    "access": "AKIA" + "X" * 16,
    "hex": "0f" * 12,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nXXXX\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 10,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
}


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return TrigramIndex(pa.array(texts), trigrams_in(query)).candidates(query).tolist()


def compute_reference_report(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        (r"AKIA\w+", AllOf(frozenset([b"aki", b"kia"]))),
        (r"(abc|xyz)+\d", AnyOf(frozenset([b"abc", b"xyz"]))),
        (r"\bab[cd]", AnyOf(frozenset([b"abc", b"abd"]))),
        (r"abc.*(xyz)*", b"abc"),
        (r"[0-9a-f]{24,}", MATCH_ALL),
        (r"abc|x", MATCH_ALL),
        (r"(abc)?", MATCH_ALL),
        (r"(?i)key", MATCH_ALL),
    ],
)
def test_query_contains_only_required_trigrams(pattern, query):
    assert build_trigram_query(re.compile(pattern)) == query


def test_trigram_prefilter_has_no_false_negatives_for_random_patterns():
    rng, n_pruned = random.Random(1), 0

    def generate_pattern(depth):
        atoms = [
            *"abcAé.",
            "ab",
            "bca",
            "[ab]",
            "[^a]",
            "[^ab]",
            "[a-c]",
            r"\b",
            "(?!b)",
            r"[\dc]",
        ]
        if depth:
            atoms += [
                f"(?:{generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})"
            ] * 2
            atoms += [
                f"(?:{generate_pattern(depth - 1)}){quantifier}"
                for quantifier in ("?", "*", "+", "{2}", "{0}")
            ]
        return "".join(rng.choices(atoms, k=rng.randint(1, 4)))

    texts = ["".join(rng.choices("abcABé ", k=rng.randrange(15))) for _ in range(400)]
    for _ in range(300):
        regex = re.compile(
            generate_pattern(1), re.ASCII | rng.choice([0, re.IGNORECASE])
        )
        candidate_ids = set(candidates(regex, texts))
        assert {
            i for i, text in enumerate(texts) if regex.search(text)
        } <= candidate_ids, regex
        n_pruned += len(texts) - len(candidate_ids)
    assert n_pruned > 20_000


def test_only_rule_without_literal_requires_full_scan(sample):
    texts = [row["text"] for row in read_sample_rows(sample, "documents")]
    scan_ratios = {
        rule.kind: len(candidates(rule.compiled, texts)) / len(texts) for rule in RULES
    }
    assert scan_ratios.pop("hex") == 1 and max(scan_ratios.values()) < 0.1


def test_report_matches_full_scan(spark, sample, tmp_path):
    tricky = [
        "token=token: abcdefg",
        f'\U0001f32b Api_Key" : \'{"ab" * 12}\' APIKEY=123456 passwd=12345',
        "to\u212aen=abcdefg \u017fecret=abcdefg",
        f"AKIA{'1' * 15} AKIA{'1' * 24} {'a' * 23}",
        "x " * 3_000_000 + "secret: at.the/end",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tricky,
        *(row["text"] for row in read_sample_rows(sample, "documents")),
    ]
    write_stream_file(tmp_path / "documents.parquet", DOCUMENTS, enumerate(texts))
    assert collect_tuples(queries.secret_spans(spark, str(tmp_path))) == [
        compute_reference_report(*row) for row in enumerate(texts)
    ]


def test_assignment_span_starts_at_key_and_requires_min_value_length(spark, tmp_path):
    text = f"é token = '{'0f' * 12}' password=12345"
    write_stream_file(tmp_path / "documents.parquet", DOCUMENTS, enumerate([text]))
    assert collect_tuples(
        queries.secret_spans(spark, str(tmp_path)), "n_assign", "spans"
    ) == [(1, "assign:2:35,hex:11:35")]


def test_detects_each_format_with_duplicate_texts_and_conflicting_columns(spark):
    text = " ".join(
        [
            *EXAMPLE_SECRETS.values(),
            "Authorization: Bearer " + "y" * 16,
            "ftp://me:pw@host",
        ]
    )
    result = with_secrets(with_clashing_columns(documents(spark, [text, text])))
    for row in collect_dicts(result):
        secrets = {
            span["kind"]: text[span["start"] : span["end"]] for span in row["secrets"]
        }
        assert secrets == EXAMPLE_SECRETS | {"bearer": "y" * 16, "url_password": "pw"}
    assert_columns_preserved(result, "secrets")


def test_redaction_merges_overlapping_secrets(spark):
    docs = documents(
        spark, [f"é token=x{'0f' * 12}x, {EXAMPLE_SECRETS['access']}.", None, ""]
    )
    assert collect_tuples(redact_secrets(docs), "text") == [
        (None,),
        ("",),
        ("é token=<assign>, <access>.",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_secrets(documents(spark, [])).toArrow().num_rows == 0
