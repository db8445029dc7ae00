"""Signature trees over sets, with a dual-tree traversal to find pairs that meet a Jaccard threshold.

A leaf stores one set's size and a bitmap of its tokens. An internal node stores the OR of its children's bitmaps and
the range of their sizes. A pair of nodes is pruned when the upper bound on overlap given by their bitmaps is too low
even for the smallest sets in their subtrees.
"""

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyloom.llm.batches import lengths_to_offsets

_MIN_BITS_PER_TOKEN = 4


@dataclass(slots=True)
class Node:
    """A signature tree node.

    ``slack`` is the maximum number of tokens that any set in the subtree lost to hash collisions. ``label`` is the
    label of an arbitrary set in the subtree.
    """

    bitmap: int
    width: int
    slack: int
    smallest: int
    largest: int
    label: Hashable
    item: object = None
    children: tuple["Node", ...] = ()
    height: int = 0
    connected: bool = True

    def bitmap_at(self, width: int) -> int:
        """Tile the bitmap to a larger width, setting every bit that its tokens could hash to at that width."""
        bitmap, current_width = self.bitmap, self.width
        while current_width < width:
            bitmap |= bitmap << current_width
            current_width *= 2
        return bitmap


def hashed_bitmap(tokens: np.ndarray) -> bytes:
    """Build a bitmap of hashed tokens. The width is a power of two scaled to the token count to avoid saturation."""
    width = 1 << max(_MIN_BITS_PER_TOKEN * len(tokens) - 1, 63).bit_length()
    bits = np.zeros(width, bool)
    bits[tokens & (width - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def build_hashed_leaf(item: object, label: Hashable, size: int, bitmap: bytes) -> Node:
    """Build a leaf from a ``hashed_bitmap``. Pairs of these leaves that survive pruning may be false positives."""
    bits = int.from_bytes(bitmap, "little")
    return Node(bits, 8 * len(bitmap), size - bits.bit_count(), size, size, label, item)


def build_exact_leaves(
    items: Sequence[object], labels: Sequence[Hashable], sets: Sequence[np.ndarray]
) -> list[Node]:
    """Build leaves with a dedicated bit for each token shared by two or more sets, so that overlaps are exact."""
    _, token_idx, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    bit_idx = (np.cumsum(is_shared) * is_shared)[token_idx]
    width = int(is_shared.sum())
    leaves = []
    for item, label, (start, end) in zip(
        items, labels, pairwise(lengths_to_offsets(list(map(len, sets))).tolist())
    ):
        bits = np.zeros(width + 1, bool)
        bits[bit_idx[start:end]] = True
        bitmap = int.from_bytes(
            np.packbits(bits[1:], bitorder="little").tobytes(), "little"
        )
        leaves.append(Node(bitmap, width, 0, end - start, end - start, label, item))
    return leaves


class TreeJoin:
    """Finds candidate pairs of leaves that may have a Jaccard similarity of at least ``percent``.

    With ``spanning``, leaves with equal labels are treated as connected, as is every pair found. Subtree pairs already
    in the same connected component are skipped, so a cluster of near-duplicates takes linear time.
    """

    def __init__(self, percent: int, *, spanning: bool):
        self._percent = percent
        self._spanning = spanning
        self._parents: dict[Hashable, Hashable] = {}

    def pairs_within(self, leaves: Sequence[Node]) -> Iterator[tuple[Node, Node]]:
        return self._within(self._tree(leaves))

    def pairs_between(
        self, leaves: Sequence[Node], other_leaves: Sequence[Node]
    ) -> Iterator[tuple[Node, Node]]:
        return (
            self._across(self._tree(leaves), self._tree(other_leaves))
            if leaves and other_leaves
            else iter(())
        )

    def component(self, label: Hashable) -> Hashable:
        """Return the union-find root of ``label``: the smallest label connected to it by the pairs found so far."""
        root = label
        while root in self._parents:
            root = self._parents[root]
        while label != root:
            self._parents[label], label = root, self._parents[label]
        return root

    def _tree(self, leaves: Sequence[Node]) -> Node:
        level = sorted(leaves, key=lambda leaf: leaf.smallest)
        while len(level) > 1:
            unpaired = level[len(level) // 2 * 2 :]
            level = [*map(self._parent, level[::2], level[1::2]), *unpaired]
        return level[0]

    def _parent(self, left: Node, right: Node) -> Node:
        width = max(left.width, right.width)
        bitmap = left.bitmap_at(width) | right.bitmap_at(width)
        return Node(
            bitmap,
            width,
            max(left.slack, right.slack),
            left.smallest,
            right.largest,
            left.label,
            children=(left, right),
            height=left.height + 1,
            connected=self._connected(left, right),
        )

    def _within(self, node: Node) -> Iterator[tuple[Node, Node]]:
        if node.children:
            for child in node.children:
                yield from self._within(child)
            yield from self._across(*node.children)
            node.connected = self._connected(*node.children)

    def _across(self, one: Node, other: Node) -> Iterator[tuple[Node, Node]]:
        if self._connected(one, other) or not self._may_link(one, other):
            return
        if one.height < other.height:
            one, other = other, one
        if one.children:
            for child in one.children:
                yield from self._across(child, other)
            one.connected = self._connected(*one.children)
            return
        if self._spanning:
            min_root, max_root = sorted(
                (self.component(one.label), self.component(other.label))
            )
            self._parents[max_root] = min_root
        yield one, other

    def _connected(self, one: Node, other: Node) -> bool:
        both_connected = self._spanning and one.connected and other.connected
        return both_connected and self.component(one.label) == self.component(
            other.label
        )

    def _may_link(self, one: Node, other: Node) -> bool:
        overlap = max_overlap(one, other)
        return 100 * overlap >= self._percent * (
            one.smallest + other.smallest - overlap
        )


def max_overlap(one: Node, other: Node) -> int:
    """Return an upper bound on the intersection size of any set under ``one`` with any set under ``other``."""
    common_bits = (one.bitmap_at(other.width) & other.bitmap_at(one.width)).bit_count()
    return min(common_bits + min(one.slack, other.slack), one.largest, other.largest)
