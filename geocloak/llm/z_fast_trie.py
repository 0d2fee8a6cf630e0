"""A z-fast trie over one batch of conversations (Belazzougui, Boldi and Vigna, "Dynamic Z-Fast Tries", 2010).

The trie is path-compressed: each node represents an edge that covers the depth interval (`top`, `bottom`].
Nodes are indexed by their *handle*, the prefix at the 2-fattest depth of that interval, which is the depth divisible
by the highest power of two. A fat binary search, which always probes the 2-fattest depth, then finds where a path of
n turns exits the trie in O(log n) lookups.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, field
from typing import NamedTuple


class Path(NamedTuple):
    """A conversation `segment`, with the prefix hash and cumulative word count at each depth, starting from 0."""

    prefixes: list[bytes]
    words: list[int]
    segment: int = 0

    def up_to(self, depth: int) -> Path:
        return Path(self.prefixes[: depth + 1], self.words[: depth + 1], self.segment)


@dataclass
class SubtreeTotals:
    """Aggregates for the subtree rooted at the bottom of an edge. `conv_id` is its minimum conversation id."""

    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def add(self, other: SubtreeTotals) -> None:
        self.conv_id = (
            min(self.conv_id, other.conv_id) if self.n_convs else other.conv_id
        )
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens


@dataclass
class Node:
    """A compressed edge along `path`. `parent` is the index of the parent node."""

    path: Path
    top: int
    bottom: int
    parent: int | None
    totals: SubtreeTotals = field(default_factory=SubtreeTotals)


def two_fattest(low: int, high: int) -> int:
    """Return the integer in (`low`, `high`] with the most trailing zero bits."""
    trailing_zeros = (low ^ high).bit_length() - 1
    return high >> trailing_zeros << trailing_zeros


class ZFastTrie:
    """A trie of paths that all start with `root_path`. Node 0 is the root and has no edge."""

    def __init__(self, root_path: Path):
        depth = len(root_path.prefixes) - 1
        self.nodes = [Node(root_path, depth, depth, None)]
        self._by_handle: dict[bytes, int] = {}
        self._by_first_turn: dict[bytes, int] = {}

    def locate(self, prefixes: list[bytes]) -> tuple[int, int]:
        """Return the index of a path's exit node (the last node it enters) and the depth of the longest match."""
        node_idx = 0
        low = self.nodes[0].bottom
        high = len(prefixes) - 1
        while low < high:
            depth = two_fattest(low, high)
            if match_idx := self._by_handle.get(prefixes[depth]):
                node_idx = match_idx
                low = self.nodes[match_idx].bottom
            else:
                high = depth - 1
        # If the path diverges above the exit node's handle, the search stops at that node's parent.
        if low + 1 < len(prefixes):
            node_idx = self._by_first_turn.get(prefixes[low + 1], node_idx)
        node = self.nodes[node_idx]
        edge_depths = range(node.top + 1, min(node.bottom + 1, len(prefixes)))
        return node_idx, node.top + bisect_left(
            edge_depths, True, key=lambda d: prefixes[d] != node.path.prefixes[d]
        )

    def insert(self, path: Path) -> Node:
        """Insert a path and return the node where it ends, splitting an edge and adding a leaf as needed."""
        node_idx, depth = self.locate(path.prefixes)
        if depth < (exit_node := self.nodes[node_idx]).bottom:
            split_idx = self._append(
                Node(exit_node.path, exit_node.top, depth, exit_node.parent)
            )
            exit_node.top, exit_node.parent = depth, split_idx
            self._hash(node_idx)
            node_idx = split_idx
        if depth < len(path.prefixes) - 1:
            node_idx = self._append(Node(path, depth, len(path.prefixes) - 1, node_idx))
        return self.nodes[node_idx]

    def add_up(self) -> None:
        """Aggregate subtree totals bottom-up. Call this exactly once, after the last insertion."""
        for node in sorted(self.nodes[1:], key=lambda node: -node.bottom):
            subtree = node.totals
            edge_words = node.path.words[node.bottom] - node.path.words[node.top]
            saved_tokens = subtree.saved_tokens + (subtree.n_convs - 1) * edge_words
            child_totals = SubtreeTotals(
                subtree.conv_id,
                subtree.n_convs,
                1,
                max(subtree.n_leaves, 1),
                saved_tokens,
            )
            self.nodes[node.parent].totals.add(child_totals)

    def _append(self, node: Node) -> int:
        self.nodes.append(node)
        self._hash(len(self.nodes) - 1)
        return len(self.nodes) - 1

    def _hash(self, node_idx: int) -> None:
        """Index a node by handle and first turn. One part of a split edge keeps its handle, so no entry goes stale."""
        node = self.nodes[node_idx]
        self._by_handle[node.path.prefixes[two_fattest(node.top, node.bottom)]] = (
            node_idx
        )
        self._by_first_turn[node.path.prefixes[node.top + 1]] = node_idx
