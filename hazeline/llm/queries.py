"""Predefined queries that run the text operators over the full tables of a corpus directory.

Each takes ``(spark, corpus_dir)`` and returns a compact report. Large operator outputs are reduced
to digests, which can be used to compare two runs.
"""

from __future__ import annotations

import dataclasses
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from hazeline.llm.chat import ChatTemplate, masked_texts
from hazeline.llm.corpus import Corpus
from hazeline.llm.decontamination import with_leaks
from hazeline.llm.line_dedup import remove_repeated_lines
from hazeline.llm.packing import pack_documents
from hazeline.llm.quality import STATISTICS, evaluate_quality
from hazeline.llm.secret_scan import BASE_RULES, FORMAT_RULES, with_secrets
from hazeline.llm.simhash import near_duplicate_groups
from hazeline.llm.toxicity import train_toxicity, with_toxicity
from hazeline.llm.url_filter import classify_urls, create_rule_table

TOXICITY_THRESHOLD = 0.7

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(Corpus(spark, corpus_dir).documents())
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality statistics, boilerplate word count and pass/fail flags."""
    results = evaluate_quality(Corpus(spark, corpus_dir).documents())
    return results.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "n_boilerplate_words"
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text without duplicate passages, and the removed line spans."""
    cleaned = remove_repeated_lines(Corpus(spark, corpus_dir).documents())
    n_removed = aggregate(
        "removed_lines", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "doc_id",
        "text",
        n_removed.cast("long").alias("n_removed_lines"),
        "removed_lines",
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's position in the sequences and the CRC-32 of its token ids."""

    @arrow_udf("bigint")
    def crc32(pieces: pa.Array) -> pa.Array:
        checksums = [
            zlib.crc32(piece.values.to_numpy().astype("<u4")) for piece in pieces
        ]
        return pa.array(checksums, pa.int64())

    pieces = pack_documents(Corpus(spark, corpus_dir).documents())
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from model training."""
    corpus = Corpus(spark, corpus_dir)
    held_out = F.crc32(col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(corpus.documents(), corpus.labels().filter(~held_out))
    return with_toxicity(corpus.documents(), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the leaked items and their locations."""
    corpus = Corpus(spark, corpus_dir)
    annotated_docs = with_leaks(corpus.documents(), corpus.benchmark())
    return annotated_docs.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base rules.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        span_strings = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [
        *(dataclasses.replace(rule, whole_match=True) for rule in BASE_RULES),
        *FORMAT_RULES,
    ]
    return with_secrets(Corpus(spark, corpus_dir).documents(), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and which rule matched."""
    return classify_urls(
        Corpus(spark, corpus_dir).pages(), create_rule_table(spark, URL_RULES)
    ).drop("url")


def chat_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate(), single_part: bool = False
) -> DataFrame:
    """Parse formatted chats and return digests of each chat's turns and loss-span text.

    Parts are parsed without a shuffle. A digest needs all its text in one row, so parts are then
    grouped by chat, unless ``single_part`` says each has only one. A chat can be up to 2 GB.
    """
    formatted = col("formatted")
    newline = lit("\n")
    turns = template.turns(formatted)
    turn_texts = transform(
        turns, lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    text_columns = {
        "turns": turn_texts,
        "trained": masked_texts(formatted, col("loss_spans"), template),
    }
    chats = parts.withColumns({**text_columns, "size": length(formatted)})
    if not single_part:
        sorted_parts = sort_array(collect_list(struct("part", *text_columns)))
        merged_columns = (
            flatten(sorted_parts[name]).alias(name) for name in text_columns
        )
        chats = chats.groupBy("conv_id").agg(
            *merged_columns, F.sum("size").alias("size")
        )
    loss_text = array_join("trained", "")
    return chats.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join("turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        col("size").cast("long").alias("formatted_chars"),
    )
