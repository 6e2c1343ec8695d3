"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the member of its neighbourhood with the lowest hash. The
graph shrinks by a constant factor regardless of topology, so a chain of n nodes takes about log n
iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from hazeline.session import checkpoint, materialize


def with_component(nodes: DataFrame, node_id: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label that nodes share if and only if a path of ``edges`` connects them.

    ``edges`` has the columns ``a`` and ``b``, which reference the ``node_id`` column.
    """
    merge_mappings: list[DataFrame] = []
    remaining_edges = checkpoint(_symmetrize_edges(edges))
    while not remaining_edges.isEmpty():
        mapping = checkpoint(
            _lowest_neighbours(remaining_edges, salt=len(merge_mappings))
        )
        merge_mappings.append(mapping)
        contracted = _remap_merged_nodes(
            _remap_merged_nodes(remaining_edges, "a", mapping), "b", mapping
        )
        # A checkpoint would propagate the joins' size estimate, whose digit count triples each
        # iteration until query planning takes minutes. Writing a table resets it to the true size.
        remaining_edges = materialize(_symmetrize_edges(contracted))

    # Compose the mappings in reverse, smallest first, so each join is no larger than its iteration.
    labelled = [nodes.withColumn("component", col(node_id)), *merge_mappings]
    while len(labelled) > 1:
        later_mapping = labelled.pop()
        labelled[-1] = _remap_merged_nodes(labelled[-1], "component", later_mapping)
    return labelled[0]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    a, b = col("a"), col("b")
    both_directions = array(struct(a, b), struct(b.alias("a"), a.alias("b")))
    return edges.filter(a != b).select(inline(both_directions)).distinct()


def _lowest_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    hashed_endpoints = (
        struct(xxhash64(lit(salt), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    )
    min_hash_node = F.min(least(*hashed_endpoints))["node"]
    return edges.groupBy(col("a").alias("node")).agg(min_hash_node.alias("component"))


def _remap_merged_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    lookup = mapping.select(
        col("node").alias(column), col("component").alias("moved_to")
    )
    remapped = df.join(lookup, column, "left").withColumn(
        column, coalesce("moved_to", column)
    )
    return remapped.select(*df.columns)
