"""Find the points of a tile that are nearest neighbours of some position on a rectangle's boundary.

A point that is among the k nearest of a position stays so along the whole segment from that position to the point.
So a nearest neighbour on the opposite side of a boundary is also a nearest neighbour of some position on it. This
identifies the outside points that can affect queries inside a rectangle, and the points of a tile (its *rim*) that
can affect queries outside it.
"""

from __future__ import annotations

import copy

import numpy as np

from geocloak.spatial.kdtree import KdTree, concat_ranges
from geocloak.spatial.shapes import Balls, gather_columns

# Points within this distance of the minimum are tied for nearest. This is well above any rounding error in degrees.
TOLERANCE = 1e-10
# Rounding margin for neighbour queries, relative to the largest coordinate or 360 degrees, whichever is greater.
_DISTANCE_EPSILON = 1e-12
_NUM_SUBSEGMENTS = 4
# Layers with a smaller share of a tile's points go into the rim whole, which bounds the number of trees per tile.
_MIN_LAYER_SHARE = 1 / 32


def get_rectangle_sides(
    low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoints of the four sides of n rectangles. Side s of rectangle i has index s * n + i."""
    corners = np.stack([low[0], high[1]]), np.stack([high[0], low[1]])
    return np.hstack([low, low, *corners]), np.hstack([*corners, high, high])


def rim(tree: KdTree, k: int) -> np.ndarray:
    """Return the tree-order indices of all points among the `k` nearest of any position outside the bounding box.

    A third axis separates independent layers, such as days. Each layer has its own bounding box and rim.
    """
    if len(tree.coords) == 2:
        return np.unique(
            find_segment_candidates(
                tree,
                *get_rectangle_sides(tree.low[:, :1], tree.high[:, :1]),
                k,
                pieces=32,
            )[1]
        )
    _, layer, sizes = np.unique(tree.coords[2], return_inverse=True, return_counts=True)
    is_small_layer = sizes < _MIN_LAYER_SHARE * len(layer)
    on_rim = is_small_layer[layer]
    for layer_id in np.flatnonzero(~is_small_layer):
        rows = np.flatnonzero(layer == layer_id)
        layer_tree = KdTree(
            gather_columns(tree.coords[:2], rows), rows, np.ones_like(rows)
        )
        on_rim[rows[layer_tree.order[rim(layer_tree, k)]]] = True
    return np.flatnonzero(on_rim)


def find_segment_candidates(
    tree: KdTree, start: np.ndarray, end: np.ndarray, k: int, pieces: int = 1
):
    """Return (segment, row) pairs for a superset of the `k` nearest neighbours of every position on each segment.

    If the neighbour lists at two positions share k points, any point in neither list is farther than those k at both
    positions, and so everywhere between. Segments are split into `pieces`, then subdivided until that holds.
    """
    n = len(tree.order)
    unweighted_tree = copy.copy(tree)
    unweighted_tree.weight = tree.size
    margin = _DISTANCE_EPSILON * np.abs(
        np.hstack([start, end, tree.low[:, :1], tree.high[:, :1]])
    ).max(initial=360.0)
    segment, pair_keys = np.arange(start.shape[1]), []
    while len(segment):
        samples = np.linspace(start, end, pieces + 1, axis=-1).reshape(2, -1)
        sample, row, within_half_margin = _query_neighbors(
            unweighted_tree, samples, 2 * k + 4, margin
        )
        pair_keys.append(segment[sample // (pieces + 1)] * n + row)

        neighbor_keys = (sample * n + row)[within_half_margin]
        n_shared = np.bincount(
            np.intersect1d(neighbor_keys, neighbor_keys - n, assume_unique=True) // n,
            minlength=samples.shape[1],
        )
        to_split = np.flatnonzero(n_shared < min(k, n))
        to_split = to_split[to_split % (pieces + 1) < pieces]
        segment = segment[to_split // (pieces + 1)]
        start = gather_columns(samples, to_split)
        end = gather_columns(samples, to_split + 1)
        pieces = _NUM_SUBSEGMENTS
    return np.divmod(np.unique(np.concatenate(pair_keys)), n)


def find_nearest_along_segments(
    start: np.ndarray, end: np.ndarray, segment: np.ndarray, coords: np.ndarray
):
    """Return a mask of the candidates at `coords` that are nearest to some position on their axis-aligned `segment`.

    Also returns, for each segment, an upper bound on the distance from any position to its nearest candidate. Between
    two nearest candidates, a third is nearest somewhere if and only if it is nearest where those two are equidistant.
    """
    axis, candidate = (start[0] == end[0]).astype(np.intp)[segment], np.arange(
        len(segment)
    )
    order = np.lexsort((coords[axis, candidate], segment))
    axis, segment = axis[order], segment[order]
    along = coords[axis, order]
    across = coords[1 - axis, order] - start[1 - axis, segment]
    is_nearest = np.zeros(len(order), bool)
    max_distance = np.zeros(start.shape[1])

    def find_nearest_at(position: np.ndarray, first: np.ndarray, last: np.ndarray):
        """Return the nearest candidate from `first` to `last`, and how much closer it is than the nearer of those two."""
        sizes = last - first + 1
        rows = concat_ranges(first, sizes)
        offsets = np.cumsum(sizes) - sizes
        distance = np.hypot(along[rows] - np.repeat(position, sizes), across[rows])
        min_distance = np.minimum.reduceat(distance, offsets)
        excess = distance - np.repeat(min_distance, sizes)
        is_nearest[order[rows[excess <= TOLERANCE]]] = True
        np.maximum.at(max_distance, segment[first], min_distance + TOLERANCE)
        best = np.flatnonzero(excess == 0.0)
        return rows[best[np.searchsorted(best, offsets)]], np.minimum(
            excess[offsets], excess[offsets + sizes - 1]
        )

    first = np.flatnonzero(np.diff(segment, prepend=-1))
    last = np.flatnonzero(np.diff(segment, append=-1))
    endpoints = np.stack(
        [corner[axis[first], segment[first]] for corner in (start, end)]
    )
    nearest = np.stack(
        [find_nearest_at(endpoint, first, last)[0] for endpoint in endpoints]
    )
    while (is_distinct := along[nearest[0]] < along[nearest[1]]).any():
        (left, right), endpoints = nearest[:, is_distinct], endpoints[:, is_distinct]
        shift = (
            (across[right] - across[left])
            * (across[right] + across[left])
            / (along[right] - along[left])
        )
        crossover = np.clip((along[left] + along[right] + shift) / 2, *endpoints)
        middle, improvement = find_nearest_at(crossover, left, right)
        is_closer = np.tile(improvement > TOLERANCE / 2, 2)
        nearest = np.hstack([[left, middle], [middle, right]])[:, is_closer]
        endpoints = np.hstack([[endpoints[0], crossover], [crossover, endpoints[1]]])[
            :, is_closer
        ]
    return is_nearest, max_distance


def _query_neighbors(tree: KdTree, samples: np.ndarray, count: int, margin: float):
    """Pair each sample with its `count` nearest points plus any within `margin`, flagging those within half of it."""
    probes = {"x": samples[0], "y": samples[1]}
    rows = np.arange(samples.shape[1])
    knn_shape = Balls(
        probes | {"need": np.full(len(rows), min(count, len(tree.order)))}
    )
    for _ in tree.search(knn_shape, rows):
        pass
    radius = np.sqrt(knn_shape.limit)
    hits = tree.search(Balls(probes | {"limit": (radius + margin) ** 2}), rows)
    sample, row, grade = map(np.concatenate, zip(*map(tree.single_points, hits)))
    return sample, row, np.sqrt(grade) <= radius[sample] + margin / 2
