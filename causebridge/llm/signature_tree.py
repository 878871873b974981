"""Signature trees for an exact Jaccard similarity join of the sets within one task.

Each token shared by at least two sets is assigned a bit. A leaf holds the bitmap of one set, and an
internal node holds the OR of its children's bitmaps and the range of their set sizes. The number of
bits two nodes share is an upper bound on the overlap of any two sets below them, so a dual-tree
traversal can prune entire pairs of subtrees. For two leaves, the bound is the exact overlap.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

Link = tuple[int, int]


@dataclass
class Node:
    """Signature of the sets in a subtree.

    ``label`` is set on leaves, and on internal nodes once all their leaves are connected.
    """

    bitmap: int
    smallest: int
    largest: int
    most_shared: int
    label: int | None = None
    children: tuple["Node", ...] = ()


def build_leaves(sets: Sequence[np.ndarray], labels: Sequence[int]) -> list[Node]:
    """Build one leaf per set. Each set must be a non-empty array of distinct tokens."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bit_indices = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[inverse]
    num_bits = int(is_shared.sum())
    end_offsets = np.cumsum([len(tokens) for tokens in sets])
    leaves = []
    for bits, label in zip(np.split(bit_indices, end_offsets[:-1]), labels):
        mask = np.zeros(num_bits, bool)
        mask[bits[bits >= 0]] = True
        bitmap = int.from_bytes(np.packbits(mask).tobytes())
        leaves.append(Node(bitmap, len(bits), len(bits), bitmap.bit_count(), label))
    return leaves


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a binary tree that clusters sets by approximate size and first shared token."""
    level = sorted(
        leaves, key=lambda n: (n.largest.bit_length(), n.bitmap.bit_length(), n.largest)
    )
    while len(level) > 1:
        unpaired = level[len(level) // 2 * 2 :]
        level = [_merge_nodes(a, b) for a, b in zip(level[::2], level[1::2])] + unpaired
    return level[0]


def may_link(a: Node, b: Node, percent: int) -> bool:
    """Return whether the upper bound on the nodes' set overlap meets the Jaccard threshold."""
    min_overlap = max(
        -(-percent * (a.smallest + b.smallest) // (100 + percent)),
        -(-percent * max(a.smallest, b.smallest) // 100),
    )
    if min(a.largest, b.largest, a.most_shared, b.most_shared) < min_overlap:
        return False
    return (a.bitmap & b.bitmap).bit_count() >= min_overlap


def find_links(left: Node, right: Node, percent: int, spanning: bool) -> Iterator[Link]:
    """Yield the label pairs of linked leaves. Pass the same tree twice for a self-join.

    With ``spanning``, skip links whose endpoints are already connected, and pairs of subtrees that
    lie in one connected component. A cluster of near-duplicates then takes linear time.
    """
    components = _UnionFind()
    stack = [(left, right)]
    while stack:
        a, b = stack.pop()
        if spanning and components.connects(a, b) or not may_link(a, b, percent):
            continue
        if a is b:
            if a.children:
                stack += [a.children, *zip(a.children, a.children)]
        elif a.children or b.children:
            stack += product(a.children or [a], b.children or [b])
        else:
            components.unite(a.label, b.label)
            yield a.label, b.label


def _merge_nodes(a: Node, b: Node) -> Node:
    return Node(
        a.bitmap | b.bitmap,
        min(a.smallest, b.smallest),
        max(a.largest, b.largest),
        max(a.most_shared, b.most_shared),
        children=(a, b),
    )


class _UnionFind:
    """Union-find over labels."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def unite(self, a: int, b: int) -> None:
        self._parents[self._root(a)] = self._root(b)

    def connects(self, a: Node, b: Node) -> bool:
        root = self._common_root(a)
        return root is not None and root == self._common_root(b)

    def _common_root(self, node: Node) -> int | None:
        if node.label is None and self.connects(*node.children):
            node.label = node.children[0].label
        return None if node.label is None else self._root(node.label)

    def _root(self, label: int) -> int:
        while (parent := self._parents.get(label, label)) != label:
            grandparent = self._parents.get(parent, parent)
            self._parents[label] = grandparent
            label = grandparent
        return label
