"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hazeline.llm.documents import (
    document_key,
    prepare_hash_join_side,
    unused_column_name,
)
from hazeline.llm.hamming_search import find_near_duplicate_edges
from hazeline.llm.workers import map_texts
from hazeline.operators.components import with_component
from hazeline.operators.lookup import join_skewed
from hazeline.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words``
    words, including duplicates, is joined with spaces and hashed with XXH64; a shorter text is a
    single shingle. Each bit is set by majority vote across the hashes, with ties giving 0. A text
    that is null or has no words has fingerprint 0.
    """
    fingerprint_text = functools.partial(_fingerprint, shingle_words=shingle_words)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(fingerprint_text, texts.cast(pa.large_binary()).to_pylist()), pa.int64()
        )

    return map_texts(fingerprint_batch, pa.int64(), text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate group.

    Groups are the connected components of the graph linking documents whose fingerprints are
    within Hamming distance ``max_distance``. The output has ``doc_id``, ``fingerprint``,
    ``component_id`` (the group's minimum id), and the keys of the ``document`` and of the group's
    ``representative``.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Texts
    without words are grouped like any others. Duplicate input rows are preserved. ``component_id``
    is null only if every id in the group is null. Empty input produces empty output.

    Texts are never truncated. Other columns are ignored, regardless of their names.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize(
        docs.select(document_key().alias("document"), fingerprint)
    )
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )

    edges = find_near_duplicate_edges(nodes, max_distance)
    labeled = materialize(with_component(nodes, "fingerprint", edges))
    min_keys = labeled.groupBy("component").agg(F.min("first").alias("representative"))
    groups = materialize(
        join_skewed(labeled.drop("first"), materialize(min_keys), ["component"])
    )
    return join_skewed(fingerprinted, groups, ["fingerprint"]).select(
        "document.doc_id",
        "fingerprint",
        col("representative.doc_id").alias("component_id"),
        "document",
        "representative",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each group from :func:`near_duplicate_groups`.

    The row is returned unchanged, and only once even if the input has duplicates of it.
    """
    key = unused_column_name(docs, "document")
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    # Deduplicate the join keys to avoid a many-to-many join on duplicate rows.
    keys = prepare_hash_join_side(
        groups.select(col("representative").alias(key)).distinct()
    )
    # The join output is partitioned by the key column, so dropDuplicates needs no extra shuffle.
    return docs.join(keys, document_key() == col(key)).dropDuplicates([key]).drop(key)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )
