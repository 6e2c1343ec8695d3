"""Skew-aware joins between readings and lookup tables such as the station registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from hazeline.session import checkpoint, is_small

BROADCAST_BYTES = 32 * 2**20

# A key is hot if it has at least BUSY_KEY_ROWS rows and is among the MAX_HOT_KEYS most frequent.
BUSY_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000

# Maximum Bloom filter size in 64-bit words. The false positive rate is 6% at a million keys.
SIEVE_WORDS = 2**18


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join to ``lookup``, which must have one row per key and be cheap to read.

    Measures the lookup and broadcasts it if small enough; otherwise uses :func:`join_skewed`.
    """
    if _can_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    return join_skewed(rows, lookup, key, how)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`join_lookup`, for a lookup of any size. Both sides are read more than once.

    Only the lookup entries for hot keys are broadcast, so their rows stay spread across their
    current partitions. The remaining rows use a regular shuffle join.
    """
    key_counts = rows.groupBy(*key).count().filter(col("count") >= BUSY_KEY_ROWS)
    hot_keys = broadcast(
        checkpoint(key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).select(*key))
    )
    hot_lookup = broadcast(lookup.join(hot_keys, key, "left_semi"))
    broadcast_joined = rows.join(hot_keys, key, "left_semi").join(hot_lookup, key, how)
    shuffle_joined = rows.join(hot_keys, key, "left_anti").join(lookup, key, how)
    return broadcast_joined.unionByName(shuffle_joined)


def bloom_filter_by_key(
    rows: DataFrame,
    filter_keys: DataFrame,
    key: Sequence[Column | str],
    how: str = "left_semi",
) -> DataFrame:
    """Return the rows whose key may be in ``filter_keys``, or the other rows with ``left_anti``.

    Broadcasts a single-hash Bloom filter of bounded size, so ``rows`` is never shuffled.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(shiftright(key_hash, 6), SIEVE_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bloom_filter = filter_keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    is_set = (word_index == col("sieve_word")) & (
        bit_mask.bitwiseAND(col("sieve_bits")) != 0
    )
    return rows.join(broadcast(bloom_filter), is_set, how)


def anti_join_keys(
    rows: DataFrame, excluded_keys: DataFrame, key: list[str], *rebalance_by: str
) -> DataFrame:
    """Anti-join without shuffling most of a large input. Both sides are read more than once.

    Rows that do need a shuffle are then rebalanced by the ``rebalance_by`` columns.
    """
    if is_small(rows):
        return rows.join(excluded_keys, key, "left_anti")
    if _can_broadcast(excluded_keys):
        return rows.join(broadcast(excluded_keys), key, "left_anti")
    false_positives = (
        bloom_filter_by_key(rows, excluded_keys, key)
        .join(excluded_keys, key, "left_anti")
        .hint("rebalance", *rebalance_by)
    )
    return bloom_filter_by_key(rows, excluded_keys, key, "left_anti").unionByName(
        false_positives
    )


def _can_broadcast(lookup: DataFrame) -> bool:
    if lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    (size_bytes,) = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= BROADCAST_BYTES
