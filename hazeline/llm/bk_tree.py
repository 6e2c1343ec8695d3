"""Burkhard-Keller trees (BK-trees) for Hamming distance search over 64-bit fingerprints.

A tree is serialized as two lists so that it fits in a row: its nodes, root first, and each node's
parent index. Children are keyed by their distance to the parent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_ALL_BITS = 2**64 - 1


def distance(a: int, b: int) -> int:
    """Return the Hamming distance between two signed or unsigned fingerprints."""
    return ((a ^ b) & _ALL_BITS).bit_count()


def build_tree(nodes: Sequence[int]) -> list[int]:
    """Insert distinct fingerprints in order and return each node's parent index."""
    children: list[dict[int, int]] = [{} for _ in nodes]
    parents = [0] * len(nodes)
    for index in range(1, len(nodes)):
        current = 0
        while current != index:
            parents[index] = current
            current = children[current].setdefault(
                distance(nodes[index], nodes[current]), index
            )
    return parents


class BkTree:
    """A searchable BK-tree rebuilt from its nodes and parent indices."""

    def __init__(self, nodes: Sequence[int], parents: Sequence[int]) -> None:
        self.nodes = nodes
        self.children: list[dict[int, int]] = [{} for _ in nodes]
        for index, parent in enumerate(parents[1:], start=1):
            self.children[parent][distance(nodes[index], nodes[parent])] = index

    def within(self, probe: int, radius: int) -> Iterator[int]:
        """Yield the nodes within Hamming distance ``radius`` of ``probe``, inclusive.

        By the triangle inequality, a subtree can contain matches only if its edge key is within
        ``radius`` of the distance from the probe to the parent.
        """
        stack = [0]
        while stack:
            index = stack.pop()
            dist = distance(probe, self.nodes[index])
            if dist <= radius:
                yield self.nodes[index]
            if edges := self.children[index]:
                candidate_keys = range(dist - radius, dist + radius + 1)
                stack += [edges[key] for key in candidate_keys if key in edges]

    def links(self, probes: Iterable[int], radius: int) -> list[tuple[int, int]]:
        """Return edges connecting probes to nodes within ``radius``, using union-find.

        Each fingerprint links to the smallest one in its connected component, so the result has
        fewer edges than nodes.
        """
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parent
            return node

        for probe in probes:
            for match in self.within(probe, radius):
                min_root, max_root = sorted((find_root(probe), find_root(match)))
                parents[max_root] = min_root
        return [(node, find_root(node)) for node in parents if find_root(node) != node]
