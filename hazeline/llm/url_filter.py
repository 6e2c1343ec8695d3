"""Allow or block URLs against a rule list of any size, using only built-in Spark functions.

Each URL is expanded into lookup expressions: every host suffix combined with every path prefix.
These are joined to the rules on a SHA-256 hash prefix, and each match is verified against the
full digest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    inline,
    least,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from hazeline.llm.lines import bind_once
from hazeline.operators.lookup import join_lookup

PREFIX_BYTES = 4
COPIES_PER_CHUNK = 10_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or end of string, and is
    ASCII-lowercased. The path runs from there to the next ``?``, ``#`` or end of string. ``rules``
    has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence;
    ties go to block rules, then to the longer host. ``rule`` is the selected rule's host and path,
    or null when ``default`` applies.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Rules
    without a host or verdict are ignored, and a null rule path matches every path. Duplicate rules
    count once, while duplicate pages and null ids are preserved. Empty input produces empty output.

    The number of expressions per URL is bounded by the rules' host depth and distinct path
    lengths, regardless of URL length. Other columns in either table are ignored, regardless of
    their names.
    """
    normalized_rules = _normalize_rules(rules)
    # Only generate expressions up to the rules' maximum host depth and at their path lengths.
    # Both counts are bounded by the length of the longest rule.
    rule_stats = F.max(size(split("rule_host", r"\."))), collect_set(
        length("rule_path")
    )
    max_labels, path_lengths = normalized_rules.agg(*rule_stats).first()

    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        "url",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    digests = _expression_digests(max_labels or 0, sorted(path_lengths))
    exploded = parsed.select("*", posexplode_outer(digests).alias("number", "digest"))
    matched = join_lookup(
        exploded.withColumn("prefix", _prefix("digest", prefix_bytes)),
        _group_rules_by_prefix(normalized_rules, prefix_bytes),
        ["prefix"],
        "left",
    )

    best_match = array_max(
        F.filter("rules", lambda rule: rule["digest"] == col("digest"))
    )
    # A page's expressions are adjacent, so partial aggregation merges them before the shuffle.
    aggregated = matched.groupBy(*parsed.columns).agg(
        F.max(best_match).alias("winner"),
        count_if(coalesce("number", lit(0)) == 0).alias("copies"),
    )
    verdict = when(col("winner.blocks"), "block").when(~col("winner.blocks"), "allow")
    return _explode_copies(aggregated).select(
        *parsed.columns, "winner.rule", verdict.otherwise(default).alias("verdict")
    )


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in chunks to avoid building one large array."""
    remaining = explode(sequence("copies", lit(1), lit(-COPIES_PER_CHUNK)))
    chunk = sequence(lit(1), least("remaining", lit(COPIES_PER_CHUNK)))
    return df.withColumn("remaining", remaining).withColumn("copy", explode(chunk))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin("allow", "block")
    )
    return valid_rules.select(
        _ascii_lower(col("host")).alias("rule_host"),
        coalesce("path", lit("")).alias("rule_path"),
        (col("verdict") == "block").alias("blocks"),
    )


def _group_rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group normalized rules by hash prefix, as structs that sort by precedence."""
    text = concat("rule_host", "rule_path")
    rule = struct(
        length(text).alias("length"),
        "blocks",
        length("rule_host").alias("host_length"),
        text.alias("rule"),
        "digest",
    )
    hashed = rules.withColumn("digest", _digest(col("rule_host"), col("rule_path")))
    buckets = hashed.groupBy(_prefix("digest", prefix_bytes).alias("prefix"))
    return buckets.agg(collect_set(rule).alias("rules"))


def _expression_digests(max_labels: int, path_lengths: list[int]) -> Column:
    def filter_at_most(values: Iterable[int], limit: Column) -> Column:
        return F.filter(
            lit(list(values)).cast("array<int>"), lambda value: value <= limit
        )

    def build_digests(labels: Column) -> Column:
        counts = filter_at_most(range(1, max_labels + 1), size(labels))
        hosts = transform(
            counts, lambda count: array_join(F.slice(labels, -count, count), ".")
        )
        paths = transform(
            filter_at_most(path_lengths, length("path")), lambda n: left("path", n)
        )
        return flatten(
            transform(hosts, lambda h: transform(paths, lambda p: _digest(h, p)))
        )

    return bind_once(split("host", r"\."), build_digests)


def _digest(host: Column, path: Column) -> Column:
    # "#" never appears in a URL's host or path, so it is an unambiguous separator.
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _prefix(digest: str, prefix_bytes: int) -> Column:
    return F.hex(substring(digest, 1, prefix_bytes))


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())
