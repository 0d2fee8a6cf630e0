"""A vectorised k-d tree that matches a batch of probes against one tile's points without comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from geocloak.spatial.shapes import Shape, gather_columns

LEAF_POINTS = 16
# Only nodes larger than this are worth returning as a single match.
WHOLE_NODE_POINTS = 32
# These two batch sizes bound the memory usage of a search.
PROBES_AT_ONCE = 4096
PAIRS_AT_ONCE = 1 << 20
# Scoring a point takes several times the memory of a match, and most points in a leaf do not match.
LEAVES_AT_ONCE = 1 << 11


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


class NodeMatches(NamedTuple):
    """Matches in which all points under `node` have the same `grade` (score) for `probe`. Sorted by probe, then grade."""

    probe: np.ndarray
    node: np.ndarray
    grade: np.ndarray

    def take(self, rows) -> NodeMatches:
        return NodeMatches(self.probe[rows], self.node[rows], self.grade[rows])

    def in_parts(self, node_sizes: np.ndarray) -> Iterator[NodeMatches]:
        """Split the matches at probe boundaries into batches that fit in memory once nodes are expanded to points."""
        probe_starts = np.flatnonzero(np.diff(self.probe, prepend=-1))
        batch_ids = np.cumsum(node_sizes[self.node])[probe_starts] // PAIRS_AT_ONCE
        return map(
            self.take,
            np.split(
                np.arange(len(self.probe)), probe_starts[1:][np.diff(batch_ids) > 0]
            ),
        )

    def sorted(self) -> NodeMatches:
        # Several times faster than `lexsort`, since NumPy uses radix sort for narrow integer types.
        grade_order = np.argsort(self.grade)
        probe = self.probe[grade_order] - self.probe.min()
        downcast_probe = probe.astype(np.min_scalar_type(probe.max()))
        return self.take(grade_order[np.argsort(downcast_probe, kind="stable")])


class KdTree:
    """A balanced tree of bounding boxes whose structure is independent of input order.

    Node i has children 2i + 1 and 2i + 2 and contains the input rows `order[start : start + size]`.
    Individual points are stored as nodes of their own after the leaves, and `coords` follows the same order.
    """

    def __init__(self, coords: np.ndarray, ids: np.ndarray, weights: np.ndarray):
        n = len(ids)
        self.depth = ((n - 1) // LEAF_POINTS).bit_length()
        self.first_point = (2 << self.depth) - 1
        # For each level, the offsets into `order` at which its nodes start and end.
        self._edges = [
            (np.arange((1 << level) + 1) * n) >> level
            for level in range(self.depth + 1)
        ]
        self._edges.append(np.arange(n + 1))
        self.start = np.concatenate([offsets[:-1] for offsets in self._edges])
        self.size = np.concatenate([np.diff(offsets) for offsets in self._edges])
        self._arrange(coords, ids)
        self.weight = self.sums(weights[self.order])

    def children(self, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's child count and the concatenated children. A leaf's children are its points."""
        is_leaf = 2 * node + 1 >= self.first_point
        counts = np.where(is_leaf, self.size[node], 2)
        return counts, concat_ranges(
            np.where(is_leaf, self.first_point + self.start[node], 2 * node + 1), counts
        )

    def parents(self, node: np.ndarray) -> np.ndarray:
        """Return the parent of each node. A point's parent is its leaf."""
        leaf = (
            np.searchsorted(self._edges[self.depth], node - self.first_point, "right")
            - 1
        )
        return np.where(
            node < self.first_point, (node - 1) // 2, self.first_point // 2 + leaf
        )

    def handed_down(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Combine node values along the path from the root to each point. Results follow the tree's `order`."""
        acc = values[:1]
        for level in range(1, self.depth + 1):
            acc = combine(
                np.repeat(acc, 2), values[(1 << level) - 1 : (2 << level) - 1]
            )
        return combine(
            np.repeat(acc, np.diff(self._edges[self.depth])), values[self.first_point :]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-point values for every node. `values` must follow the tree's `order`."""
        return np.concatenate(
            [np.add.reduceat(values, offsets[:-1]) for offsets in self._edges]
        )

    def single_points(
        self, hits: NodeMatches
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand node matches into the probe, position in `order` and grade of each matched point."""
        sizes = self.size[hits.node]
        return (
            np.repeat(hits.probe, sizes),
            concat_ranges(self.start[hits.node], sizes),
            np.repeat(hits.grade, sizes),
        )

    def search(self, shape: Shape, rows: np.ndarray) -> Iterator[NodeMatches]:
        """Yield matches in batches of probes, tightening `shape.limit` in place where a probe's `need` is met."""
        pending_batches = [
            rows[i : i + PROBES_AT_ONCE] for i in range(0, len(rows), PROBES_AT_ONCE)
        ]
        while pending_batches:
            rows = pending_batches.pop()
            if shape.need is not None:
                self.limit_by_home_node(shape, rows)
            hits = self._descend(shape, rows)
            if hits is None:
                pending_batches += np.array_split(rows, min(len(rows), 4))
            elif len(hits.probe):
                hits = hits.sorted()
                yield hits if shape.need is None else self._trim_to_need(shape, hits)

    def limit_by_home_node(self, shape: Shape, rows: np.ndarray) -> None:
        """Set an initial search limit from the few points in the node that contains each probe's centre."""
        n, need = len(self.order), shape.need[rows]
        target_size = 2 * min(int(need.max()), WHOLE_NODE_POINTS)
        level = min(self.depth, max((n // target_size).bit_length() - 1, 0))
        node = np.zeros(len(rows), np.intp)
        for split_axes, pivot in self._splits[:level]:
            axis = split_axes[node]
            delta = shape.centre[axis, rows] - pivot[axis, node]
            tied = np.flatnonzero(delta == 0.0)
            tiebreak_axis = (axis[tied] == 0).astype(np.intp)
            delta[tied] = (
                shape.centre[tiebreak_axis, rows[tied]]
                - pivot[tiebreak_axis, node[tied]]
            )
            node = 2 * node + (delta >= 0.0)

        node_size = n >> level
        points = (self.first_point + self._edges[level][node])[:, None] + np.arange(
            node_size
        )
        grades = shape.grade(
            np.repeat(rows, node_size), gather_columns(self.low, points.ravel())
        )
        grades = np.sort(
            np.where(grades > shape.free_grade, grades, np.inf).reshape(-1, node_size)
        )
        satisfied = np.flatnonzero(need <= node_size)
        np.minimum.at(
            shape.limit, rows[satisfied], grades[satisfied, need[satisfied] - 1]
        )

    def _arrange(self, coords: np.ndarray, ids: np.ndarray) -> None:
        """Compute `order` and the bounding boxes, level by level, splitting each node at the median of its widest axis."""
        n = len(ids)
        # Break ties by the other axes and then by id, so every point has a unique rank on each axis.
        order = np.lexsort((ids, *coords[::-1]))
        rows_by_rank = np.stack(
            [order[np.argsort(axis[order], kind="stable")] for axis in coords]
        )
        ranks = np.empty_like(rows_by_rank)
        np.put_along_axis(ranks, rows_by_rank, np.arange(n), axis=1)

        lows, highs, self._splits = [], [], []
        for level, offsets in enumerate(self._edges[:-1]):
            ordered_coords = gather_columns(coords, order)
            lows.append(np.minimum.reduceat(ordered_coords, offsets[:-1], axis=1))
            highs.append(np.maximum.reduceat(ordered_coords, offsets[:-1], axis=1))
            if level < self.depth:
                split_axes = np.argmax(highs[-1] - lows[-1], axis=0)
                node = np.repeat(np.arange(1 << level), np.diff(offsets))
                axis = split_axes[node]
                # A single sort by (node, rank) orders all nodes on this level.
                order = rows_by_rank[
                    axis, np.sort(node * n + ranks[axis, order]) - node * n
                ]
                pivot_rows = order[self._edges[level + 1][1::2]]
                self._splits.append((split_axes, gather_columns(coords, pivot_rows)))
        self.order, self.coords = order, ordered_coords
        self.low, self.high = np.hstack([*lows, ordered_coords]), np.hstack(
            [*highs, ordered_coords]
        )

    def _descend(self, shape: Shape, rows: np.ndarray) -> NodeMatches | None:
        """Traverse the tree breadth-first for all probes. Return None if the batch is too large to hold in memory."""
        probe, node = rows, np.zeros(len(rows), np.intp)
        matches = []
        for level in range(self.depth + 1):
            min_grade, max_grade = shape.span(
                probe, gather_columns(self.low, node), gather_columns(self.high, node)
            )
            if shape.need is not None:
                # If one node satisfies `need` by itself, prune everything beyond its farthest corner.
                meets_need = (self.weight[node] >= shape.need[probe]) & (
                    min_grade > shape.free_grade
                )
                np.minimum.at(
                    shape.limit, probe, np.where(meets_need, max_grade, np.inf)
                )
            active = min_grade <= shape.limit[probe]
            if len(self.order) >> level > WHOLE_NODE_POINTS:
                # A node whose points all have the same grade does not need to be expanded.
                uniform = np.flatnonzero(active & (min_grade == max_grade))
                matches.append(NodeMatches(probe, node, min_grade).take(uniform))
                active[uniform] = False
            active = np.flatnonzero(active)
            probe, node = probe[active], node[active]
            if len(probe) * LEAF_POINTS > PAIRS_AT_ONCE and len(rows) > 1:
                return None
            if level < self.depth:
                probe = np.tile(probe, 2)
                node = np.concatenate([2 * node + 1, 2 * node + 2])

        for start in range(0, max(len(node), 1), LEAVES_AT_ONCE):
            batch = slice(start, start + LEAVES_AT_ONCE)
            matches.append(self._open_leaves(shape, probe[batch], node[batch]))
        return NodeMatches(*map(np.concatenate, zip(*matches)))

    def _open_leaves(
        self, shape: Shape, probe: np.ndarray, leaf: np.ndarray
    ) -> NodeMatches:
        """Return the points in each leaf that are within the corresponding probe's limit."""
        sizes = self.size[leaf]
        probe = np.repeat(probe, sizes)
        node = self.first_point + concat_ranges(self.start[leaf], sizes)
        grade = shape.grade(probe, gather_columns(self.low, node))
        return NodeMatches(probe, node, grade).take(
            np.flatnonzero(grade <= shape.limit[probe])
        )

    def _trim_to_need(self, shape: Shape, hits: NodeMatches) -> NodeMatches:
        """Drop matches beyond the grade at which each probe's cumulative weight reaches its `need`."""
        weight = self.weight[hits.node] * (hits.grade > shape.free_grade)
        running_total = np.cumsum(weight)
        is_probe_start = np.diff(hits.probe, prepend=-1) != 0
        cumulative_weight = running_total - np.maximum.accumulate(
            (running_total - weight) * is_probe_start
        )
        meets_need = cumulative_weight >= shape.need[hits.probe]
        np.minimum.at(shape.limit, hits.probe, np.where(meets_need, hits.grade, np.inf))
        return hits.take(np.flatnonzero(hits.grade <= shape.limit[hits.probe]))
