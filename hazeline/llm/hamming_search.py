"""Link fingerprints within a small Hamming distance, using one BK-tree per shard.

If the bits are split into ``radius + 1`` blocks, two fingerprints within the radius match on at
least one block (Manku, Jain and Das Sarma, WWW 2007). Fingerprints are therefore sharded by each
block's value, and each one probes only the trees of its own shards. Oversized shards are split
recursively on the remaining bits. This loses no matches and keeps the work per task bounded,
regardless of corpus size or skew from large near-duplicate clusters.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    explode,
    inline,
    lit,
    map_from_arrays,
    sequence,
    size,
    sort_array,
    transform,
)

from hazeline.llm import bk_tree
from hazeline.session import materialize

TREE_NODES = 2048
PROBES_PER_SEARCH = 256

# Limits the broadcast to about 25 MB, even in the worst case of two nodes per tree.
BROADCAST_NODES = 250_000

_SHARD_KEY = ["mask", "bits"]
_LINKS = pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()}))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_nodes: int = TREE_NODES,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the near-duplicate graph.

    ``fingerprints`` must have distinct values in its ``fingerprint`` column and is scanned several
    times. The trees are broadcast if they have at most ``broadcast_nodes`` nodes in total;
    otherwise they are joined to their probes with a shuffle.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")

    @arrow_udf("array<int>")
    def build_trees(nodes: pa.Array) -> pa.Array:
        return pa.array(
            [bk_tree.build_tree(shard_nodes.as_py()) for shard_nodes in nodes],
            pa.list_(pa.int32()),
        )

    @arrow_udf("array<struct<a: bigint, b: bigint>>")
    def search(nodes: pa.Array, parents: pa.Array, probes: pa.Array) -> pa.Array:
        trees = (
            bk_tree.BkTree(shard_nodes.as_py(), shard_parents.as_py())
            for shard_nodes, shard_parents in zip(nodes, parents)
        )
        return pa.array(
            [tree.links(batch.as_py(), radius) for tree, batch in zip(trees, probes)],
            _LINKS,
        )

    sorted_nodes = sort_array(collect_set("fingerprint")).alias("nodes")
    shards = (
        _assign_shards(fingerprints, radius, tree_nodes)
        .groupBy(*_SHARD_KEY)
        .agg(sorted_nodes)
    )
    forest = materialize(
        shards.filter(size("nodes") > 1).withColumn("parents", build_trees("nodes"))
    )

    starts = sequence(lit(1), size("nodes"), lit(PROBES_PER_SEARCH))
    batches = transform(
        starts, lambda start: F.slice("nodes", start, PROBES_PER_SEARCH)
    )
    probes = forest.select(*_SHARD_KEY, explode(batches).alias("probes"))
    (total_nodes,) = forest.agg(F.sum(size("nodes"))).first()
    if (total_nodes or 0) <= broadcast_nodes:
        probes, forest = probes.hint("rebalance"), broadcast(forest)
    return probes.join(forest, _SHARD_KEY).select(
        inline(search("nodes", "parents", "probes"))
    )


def _assign_shards(fingerprints: DataFrame, radius: int, tree_nodes: int) -> DataFrame:
    """Return one row per fingerprint and shard, keyed by ``mask`` and the masked ``bits``."""
    to_split = fingerprints.select("fingerprint", _signed_long_literal(0).alias("mask"))
    # A shard with at most ``radius`` free bits can't be split, but has at most 2**radius members.
    max_shard_size = max(tree_nodes, 2**radius)
    masks, assigned = {0}, []
    while True:
        refined_masks = {mask: _refine_mask(mask, radius) for mask in masks}
        members = _replicate_to_subshards(to_split, refined_masks)
        shard_sizes = members.groupBy(*_SHARD_KEY).count()
        oversized = materialize(
            shard_sizes.filter(col("count") > max_shard_size).select(*_SHARD_KEY)
        )
        if not oversized.count():
            return functools.reduce(DataFrame.unionByName, assigned, members)
        assigned.append(members.join(oversized, _SHARD_KEY, "left_anti"))
        to_split = materialize(members.join(oversized, _SHARD_KEY, "left_semi"))
        # Safe to collect: the mask count is bounded by the ways to split 64 bits, not by data size.
        masks = {
            row.mask % 2**64 for row in oversized.select("mask").distinct().collect()
        }


def _refine_mask(mask: int, radius: int) -> list[int]:
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(free_bits[block :: radius + 1]) for block in range(radius + 1)]


def _replicate_to_subshards(
    members: DataFrame, refined_masks: dict[int, list[int]]
) -> DataFrame:
    """Replicate each fingerprint once per refinement of its current mask."""
    mask_lookup = map_from_arrays(
        array(*map(_signed_long_literal, refined_masks)),
        array(
            *(
                array(*map(_signed_long_literal, masks))
                for masks in refined_masks.values()
            )
        ),
    )
    replicated = members.select(
        "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
    )
    return replicated.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _signed_long_literal(unsigned: int) -> Column:
    return lit((unsigned + 2**63) % 2**64 - 2**63).cast("long")
