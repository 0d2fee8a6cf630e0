"""Tests for weighted sampling on the fixed quadtree, using a brute-force traversal of all candidates as reference."""

import math
from collections import Counter
from itertools import count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geocloak.functions.randomness import random_long
from geocloak.operators.anonymity import assign_surrogates
from geocloak.plans.inputs import read_pois, read_users
from geocloak.spatial import quadtree
from geocloak.spatial.kdtree import KdTree
from geocloak.spatial.shapes import ClosedRectangles
from tests import brute
from tests.compare import rows
from tests.test_tile_search import LAYOUTS


def scramble_int(number: int) -> int:
    return int(quadtree.splitmix64(np.array([number % 2**64], np.uint64))[0])


def reference_draw(
    sample_seed: int, weights: dict[tuple[float, float], int]
) -> tuple[float, float]:
    """Sample a location by weight, splitting on the coordinate signs and then on alternating bits of x and y."""

    def choose_half(level, axis, is_upper):
        halves = [
            {xy: n for xy, n in weights.items() if is_upper(xy[axis]) == side}
            for side in (False, True)
        ]
        rank = scramble_int(sample_seed ^ scramble_int(2 * level + 1 - axis)) % sum(
            weights.values()
        )
        return halves[rank >= sum(halves[0].values())]

    for axis in (0, 1):
        weights = choose_half(4096, axis, lambda value: value >= 0)
    for power in count(8, -1):
        if len(weights) == 1:
            return next(iter(weights))
        for axis in (0, 1):
            weights = choose_half(
                1075 + power,
                axis,
                lambda v, p=power: int(math.ldexp(abs(v), -p)) % 2 == (v >= 0),
            )


def sample_in_boxes(
    tree: KdTree, low: np.ndarray, high: np.ndarray, sample_seeds: np.ndarray
) -> np.ndarray:
    shape = ClosedRectangles(
        dict(zip(("min_x", "min_y", "max_x", "max_y"), [*low, *high]))
    )
    samples = np.zeros(len(sample_seeds), int)
    for hits in tree.search(shape, np.arange(len(sample_seeds))):
        boxes, n_nodes = np.unique(hits.probe, return_counts=True)
        samples[boxes] = quadtree.sample_weighted_points(
            tree, sample_seeds[boxes], n_nodes, hits.node
        )
    return samples


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    n=st.integers(1, 400),
    layout=st.sampled_from(list(LAYOUTS)),
)
def test_sampling_from_tree_nodes_matches_reference(seed, n, layout):
    rng = np.random.default_rng(seed)
    coords, weights = np.unique(LAYOUTS[layout](rng, n), axis=1, return_counts=True)
    tree = KdTree(coords, np.arange(len(weights)), weights)
    corners = rng.choice(coords.T, (3, 4))
    low = np.tile(corners.min(axis=0).T, 2)
    high = np.tile(corners.max(axis=0).T, 2)
    sample_seeds = rng.integers(-(2**63), 2**63, 8)
    for box, position in enumerate(sample_in_boxes(tree, low, high, sample_seeds)):
        inside = ((low[:, [box]] <= coords) & (coords <= high[:, [box]])).all(axis=0)
        candidates = dict(
            zip(map(tuple, coords.T[inside].tolist()), weights[inside].tolist())
        )
        assert tuple(tree.coords[:, position]) == reference_draw(
            int(sample_seeds[box]), candidates
        )


def test_sample_frequencies_match_weights():
    rng = np.random.default_rng(0)
    coords = LAYOUTS["scattered"](rng, 300)
    weights = rng.choice([1, 2, 30], 300)
    tree = KdTree(coords, np.arange(300), weights)
    n = 200_000
    observed = np.bincount(
        tree.order[
            quadtree.sample_weighted_points(
                tree, np.arange(n), np.ones(n, int), np.zeros(n, int)
            )
        ]
    )
    expected = n * weights / weights.sum()
    assert ((observed - expected) ** 2 / expected).sum() == pytest.approx(
        299, abs=5 * math.sqrt(2 * 299)
    )


@pytest.mark.parametrize(("jitter", "most_per_draw"), [(0.0, 400), (10.0, 4000)])
def test_sampling_visits_small_fraction_of_80000_candidates(
    monkeypatch, jitter, most_per_draw
):
    rng = np.random.default_rng(1)
    visited = []
    original_children = KdTree.children
    tree = KdTree(
        LAYOUTS["scattered"](rng, 100_000), np.arange(100_000), np.ones(100_000, int)
    )
    monkeypatch.setattr(
        KdTree,
        "children",
        lambda *args: visited.append(result := original_children(*args)) or result,
    )
    low = -80.0 - jitter * rng.random((2, 500))
    assert len(set(sample_in_boxes(tree, low, low + 165, np.arange(500)))) > 490
    assert sum(len(nodes) for _, nodes in visited) < 500 * most_per_draw


@pytest.mark.parametrize("k", [10, 300])
def test_surrogates_across_many_tiles_match_reference(spark, tables, k):
    pois = brute.load(tables, "points")
    squares = brute.squares(brute.load(tables, "users"), pois, k)
    samples = assign_surrogates(
        read_users(spark, tables), read_pois(spark, tables), k, seed=5
    )
    samples = rows(
        samples.select(
            "id",
            random_long("surrogate", 5, "id", F.lit(k)).alias("ticket"),
            "surrogate_id",
        )
    )
    assert [user for user, *_ in samples] == sorted(squares) != []
    for user, sample_seed, surrogate in samples:
        assert pois[surrogate] == reference_draw(
            sample_seed, Counter(pois[poi] for poi in squares[user].candidates)
        )
