"""A fixed quadtree over the plane, and uniform sampling by count-weighted descent through it.

The tree splits at zero first, then halves every cell at a multiple of a decreasing power of two, x before y.
It is independent of the data. Sampling starts at the root and picks each half with probability proportional to
its candidate count, using a random number derived only from the seed (the probe's `ticket`) and the split level.

The point that a seed selects within a cell therefore does not depend on anything outside it. Tiles that are cells
can each sample one point, and resampling those points, weighted by tile counts, equals sampling from all candidates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from geocloak.spatial.kdtree import KdTree
from geocloak.spatial.shapes import MANTISSA_BITS

# Higher than the level of any power of two that a double can represent.
_LEVEL_OF_ZERO = 1 << 12


class Splits(NamedTuple):
    """Splits whose upper half starts at `value` on `axis`. Levels decrease with depth; negative means no split."""

    axis: np.ndarray
    value: np.ndarray
    level: np.ndarray


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    bits = values.view(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)


def find_first_splits(low: np.ndarray, high: np.ndarray) -> Splits:
    """Return the first split that crosses each box. It is computed from the corners' bit patterns, so it is exact."""
    corner_bits = np.abs([low, high]).view(np.int64)
    max_bits = corner_bits.max(axis=0)
    differing_bits = np.clip(corner_bits[0] ^ corner_bits[1], 1, 1 << MANTISSA_BITS)
    shift = np.frexp(differing_bits.astype(float))[1] - 1
    magnitude = (max_bits >> shift << shift).view(float)
    crosses_zero = (low < 0) & (high >= 0)
    values = np.where(
        crosses_zero, 0.0, np.where(low < 0, np.nextafter(-magnitude, 0.0), magnitude)
    )
    levels = np.where(
        crosses_zero,
        _LEVEL_OF_ZERO,
        np.where(low < high, (max_bits >> MANTISSA_BITS) + shift, -1),
    )
    axis = levels.argmax(axis=0)
    box = np.arange(low.shape[1])
    return Splits(axis, values[axis, box], 2 * levels[axis, box] + 1 - axis)


def sample_weighted_points(
    tree: KdTree, seeds: np.ndarray, n_nodes: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Sample one point per seed with probability proportional to its weight, and return the tree-order indices.

    A seed's *pool* is the points under its `n_nodes` consecutive entries of `node`, which must be at distinct
    locations. Only nodes crossed by a split are expanded, and seeds with the same pool share that work.
    """
    seed_pool, node_pool, node = _deduplicate_pools(n_nodes, node)
    active = np.arange(len(seeds))
    sampled = np.empty(len(seeds), np.intp)
    while len(active):
        n_pools = seed_pool.max() + 1
        splits = find_first_splits(
            *_compute_pool_bounds(tree, node_pool, node, n_pools)
        )
        representative = np.empty(n_pools, np.intp)
        representative[node_pool] = node
        sampled[active] = tree.start[representative[seed_pool]]
        remaining = np.flatnonzero(splits.level[seed_pool] >= 0)
        active = active[remaining]
        seed_pool = seed_pool[remaining]

        half, node = _split_pools(tree, node_pool, node, splits)
        counts = np.bincount(half, tree.weight[node], 2 * n_pools).astype(np.uint64)
        lower = counts[2 * seed_pool]
        upper = counts[2 * seed_pool + 1]
        rank = splitmix64(
            seeds[active].view(np.uint64) ^ splitmix64(splits.level[seed_pool])
        ) % (lower + upper)
        seed_pool = 2 * seed_pool + (rank >= lower)

        is_selected = np.bincount(seed_pool, minlength=2 * n_pools) > 0
        new_pool_ids = np.cumsum(is_selected) - 1
        selected = np.flatnonzero(is_selected[half])
        seed_pool = new_pool_ids[seed_pool]
        node_pool = new_pool_ids[half[selected]]
        node = node[selected]
    return sampled


def _deduplicate_pools(
    n_nodes: np.ndarray, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate pools by a hash of their nodes. Return each seed's pool, and each remaining node's pool and index."""
    hashes = np.add.reduceat(splitmix64(node), np.cumsum(n_nodes) - n_nodes)
    _, first_seed, seed_pool = np.unique(hashes, return_index=True, return_inverse=True)
    node_seed = np.repeat(np.arange(len(seed_pool)), n_nodes)
    selected = np.flatnonzero(first_seed[seed_pool[node_seed]] == node_seed)
    return seed_pool, seed_pool[node_seed[selected]], node[selected]


def _compute_pool_bounds(
    tree: KdTree, pool: np.ndarray, node: np.ndarray, n_pools: int
) -> tuple[np.ndarray, np.ndarray]:
    low = np.full((2, n_pools), np.inf)
    high = np.full((2, n_pools), -np.inf)
    for axis in range(2):
        np.minimum.at(low[axis], pool, tree.low[axis].take(node))
        np.maximum.at(high[axis], pool, tree.high[axis].take(node))
    return low, high


def _split_pools(
    tree: KdTree, pool: np.ndarray, node: np.ndarray, splits: Splits
) -> tuple[np.ndarray, np.ndarray]:
    """Expand nodes until each lies in one half of its pool. The halves of pool p are numbered 2p and 2p + 1."""
    halves, nodes = [], []
    while len(node):
        axis = splits.axis[pool]
        value = splits.value[pool]
        is_upper = tree.low[axis, node] >= value
        is_contained = is_upper | (tree.high[axis, node] < value)
        halves.append((2 * pool + is_upper)[is_contained])
        nodes.append(node[is_contained])
        n_children, node = tree.children(node[~is_contained])
        pool = np.repeat(pool[~is_contained], n_children)
    return np.concatenate(halves), np.concatenate(nodes)
