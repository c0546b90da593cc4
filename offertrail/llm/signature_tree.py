"""Signature trees and dual-tree traversal for finding similar sets within a task.

Each node stores the bitwise OR of the token bitmaps in its subtree and the range of set sizes. A
pair of nodes is pruned when the upper bound on the overlap between their sets is too small. Tokens
are indexed per task, so each has a dedicated bit and the bound is exact at the leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from offertrail.llm.ragged import RaggedArray


@dataclass(slots=True, eq=False)
class Node:
    """A subtree of sets, represented by ``member``. ``max_size`` counts only tokens in the bitmap."""

    bitmap: int
    min_size: int
    max_size: int
    member: int
    height: int = 0
    children: tuple[Node, ...] = ()
    is_connected: bool = True


def build_leaves(tokens: RaggedArray, sizes: Sequence[int]) -> list[Node]:
    """Build one leaf per set. ``tokens`` may omit tokens unique to a set; ``sizes`` must count them.

    Sets of similar size with the same smallest token are likely to be similar. Sorting them next
    to each other keeps the parent bitmaps sparse and the size ranges narrow.
    """
    vocabulary, bit_indices = np.unique(tokens.values, return_inverse=True)
    bit_indices = tokens.holding(bit_indices)
    leaves = []
    for member, size in enumerate(sizes):
        token_mask = np.zeros(len(vocabulary), bool)
        token_mask[bit_indices[member]] = True
        bitmap = int.from_bytes(np.packbits(token_mask).tobytes())
        leaves.append(Node(bitmap, size, len(bit_indices[member]), member))
    leaves.sort(
        key=lambda leaf: (int(2 * math.log2(leaf.min_size)), leaf.bitmap.bit_length())
    )
    return leaves


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a balanced binary tree from a non-empty sequence of leaves."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    left = build_tree(leaves[:mid])
    right = build_tree(leaves[mid:])
    return Node(
        bitmap=left.bitmap | right.bitmap,
        min_size=min(left.min_size, right.min_size),
        max_size=max(left.max_size, right.max_size),
        member=left.member,
        height=right.height + 1,
        children=(left, right),
        is_connected=False,
    )


class DualTraversal:
    """Finds the pairs of sets in two trees whose Jaccard similarity meets a threshold.

    Given the known connected component of each set, it also prunes node pairs whose sets are all
    connected. A cluster of near-duplicates then yields a spanning tree instead of every pair.
    """

    def __init__(
        self, threshold: Fraction, components: Sequence[int] | None = None
    ) -> None:
        self._size_weight = threshold.numerator
        self._overlap_weight = threshold.numerator + threshold.denominator
        self._components = components
        self._merged_into = {component: component for component in components or ()}

    def links(self, left: Node, right: Node) -> Iterator[tuple[int, int, int]]:
        """Yield both members and the overlap of each match. Pass one tree twice for a self-join."""
        if self._are_connected(left, right) or not (
            overlap := self._best_overlap(left, right)
        ):
            return
        if left is right:
            for child in left.children:
                yield from self.links(child, child)
            if left.children:
                yield from self.links(*left.children)
        elif left.children or right.children:
            taller, shorter = (
                (left, right) if left.height >= right.height else (right, left)
            )
            for child in taller.children:
                yield from self.links(child, shorter)
        else:
            if self._components:
                self._merged_into[self._root(left)] = self._root(right)
            yield left.member, right.member, overlap

    def _best_overlap(self, left: Node, right: Node) -> int:
        """Return the overlap upper bound for two subtrees, or 0 if it cannot meet the threshold."""
        min_weighted_overlap = self._size_weight * (left.min_size + right.min_size)
        overlap = min(left.max_size, right.max_size)
        if self._overlap_weight * overlap < min_weighted_overlap:
            return 0
        overlap = min(overlap, (left.bitmap & right.bitmap).bit_count())
        return overlap if self._overlap_weight * overlap >= min_weighted_overlap else 0

    def _are_connected(self, left: Node, right: Node) -> bool:
        if not self._components or self._root(left) != self._root(right):
            return False
        for node in (left, right):
            node.is_connected = node.is_connected or self._are_connected(*node.children)
            if not node.is_connected:
                return False
        return True

    def _root(self, node: Node) -> int:
        parents = self._merged_into
        component = self._components[node.member]
        while parents[component] != component:
            parents[component] = parents[parents[component]]
            component = parents[component]
        return component
