"""Tests for URL filtering rules. All URLs are synthetic."""

import random
import re

import pytest

from hazeline.llm import queries
from hazeline.llm.corpus import PAGES
from hazeline.llm.url_filter import COPIES_PER_CHUNK, classify_urls, create_rule_table
from tests.llm.support import (
    assert_no_python_execution,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, settings, collect_tuples

RULE_SCHEMA = dict.fromkeys(["verdict", "host", "path"], "string")
OUTPUT_COLUMNS = "page_id", "host", "path", "rule", "verdict"


def compute_reference_verdict(page_id, url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return page_id, host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.COM/en/x?q=/#": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://b.www.example.com/en/": (
            "b.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.net/es/a://b": ("É.net", "/es/a://b", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = classify_urls(
        make_df(spark, PAGES, enumerate(expected)),
        create_rule_table(spark, queries.URL_RULES),
    )
    assert [row[1:] for row in collect_tuples(verdicts_df, *OUTPUT_COLUMNS)] == list(
        expected.values()
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_verdicts_match_brute_force_for_prefix_collisions_ties_and_long_urls(
    spark, broadcast_limit
):
    rng = random.Random(1)

    def generate_host_and_path(min_labels):
        host = ".".join(rng.choices("abc", k=rng.randint(min_labels, 4)))
        return host, "".join(["/", *rng.choices("ab/", k=4)])[: rng.randrange(6)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(300)
    ]
    urls = ["https://" + "".join(generate_host_and_path(1)) for _ in range(1000)]
    urls.append(f"https://{'a.' * 100_000}b{'/a' * 100_000}")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        verdicts_df = classify_urls(
            make_df(spark, PAGES, enumerate(urls)),
            make_df(spark, RULE_SCHEMA, rules),
            prefix_bytes=1,
        )
        assert collect_tuples(verdicts_df, *OUTPUT_COLUMNS) == [
            compute_reference_verdict(*page, rules) for page in enumerate(urls)
        ]


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    pages = [
        (1, "s://a.org/x"),
        (1, "s://a.org/x"),
        (None, None),
        (None, None),
        (None, "s://b.org"),
    ]
    rules = [
        *[("allow", "A.org", None)] * 2,
        (None, "org", ""),
        ("allow", None, ""),
        ("allow", "", ""),
    ]
    input_dfs = map(
        with_clashing_columns,
        (make_df(spark, PAGES, pages), make_df(spark, RULE_SCHEMA, rules)),
    )
    verdicts = collect_tuples(
        classify_urls(*input_dfs, default="block"), "page_id", "rule", "verdict"
    )
    assert verdicts == [(None, None, "block")] * 3 + [(1, "a.org", "allow")] * 2


def test_preserves_duplicate_page_counts_across_chunk_boundaries(spark):
    copy_counts = [1, COPIES_PER_CHUNK, COPIES_PER_CHUNK + 1, 2 * COPIES_PER_CHUNK + 7]
    pages = [
        (n, "s://a.org/") for n, count in enumerate(copy_counts) for _ in range(count)
    ]
    verdicts_df = classify_urls(
        make_df(spark, PAGES, pages), create_rule_table(spark, [("block", "org", "/")])
    )
    actual_counts = collect_tuples(verdicts_df.groupBy("page_id", "verdict").count())
    assert actual_counts == [(n, "block", count) for n, count in enumerate(copy_counts)]


def test_classifies_sample_pages_without_python_udfs(spark, sample):
    expected = [
        compute_reference_verdict(row["page_id"], row["url"], queries.URL_RULES)
        for row in read_sample_rows(sample, "pages")
    ]
    verdicts_df = queries.url_verdicts(spark, str(sample))
    assert collect_tuples(verdicts_df) == sorted(expected)
    assert_no_python_execution(verdicts_df)


def test_empty_tables(spark):
    assert (
        classify_urls(
            make_df(spark, PAGES, []), create_rule_table(spark, queries.URL_RULES)
        ).count()
        == 0
    )
    unmatched_df = classify_urls(
        make_df(spark, PAGES, [(1, "s://a/b")]), create_rule_table(spark, [])
    )
    assert collect_tuples(unmatched_df, *OUTPUT_COLUMNS) == [
        (1, "a", "/b", None, "allow")
    ]
