"""Check single-tile search and cross-tile routing against a brute-force scan of all points."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geocloak.spatial import kdtree, outlines, shapes
from geocloak.spatial.index import assign_tiles_to_tasks
from geocloak.spatial.kdtree import KdTree
from geocloak.spatial.tiling import MIN_SAMPLE_PER_TILE, Tiling

N_PROBES = 25

LAYOUTS = {
    "scattered": lambda rng, n: rng.uniform(-90, 90, (2, n)),
    "grid with copies": lambda rng, n: rng.integers(-4, 5, (2, n)) / 4,
    "line": lambda rng, n: np.stack([np.full(n, 0.1), rng.normal(size=n)]),
    "all scales": lambda rng, n: 47.25
    + rng.normal(size=(2, n)) * 10.0 ** rng.integers(-14, 2, n),
    "one location": lambda rng, n: np.full((2, n), -0.5),
}

SHAPES = {
    "ball": (shapes.Balls, True),
    "punctured ball": (shapes.PuncturedBalls, True),
    "chebyshev ball": (shapes.ChebyshevBalls, True),
    "wedge": (shapes.Wedges, True),
    "square": (shapes.Squares, True),
    "closed square": (lambda probes: shapes.Squares(probes, with_edges=True), True),
    "disc": (lambda probes: shapes.Discs(probes, 0.25), False),
    "padded rectangle": (
        lambda probes: shapes.Rectangles(probes, (0.0, 0.25, 0.5)),
        False,
    ),
    "closed rectangle": (shapes.ClosedRectangles, False),
}

given_search_cases = given(
    seed=st.integers(0, 2**32),
    n=st.integers(1, 700),
    layout=st.sampled_from(list(LAYOUTS)),
    probe_layout=st.sampled_from(list(LAYOUTS)),
)


def make_probes(rng, layout: str, is_knn: bool) -> dict:
    (x, y), (x2, y2) = LAYOUTS[layout](rng, N_PROBES), LAYOUTS[layout](rng, N_PROBES)
    probes = {"x": x, "y": y, "cx": x, "cy": y, "wedge": rng.integers(0, 4, N_PROBES)}
    probes |= {
        "d2": rng.choice([1e-20, 0.125, 0.3], N_PROBES),
        "rounds": rng.integers(0, 3, N_PROBES),
    }
    probes |= {"min_x": np.minimum(x, x2), "min_y": np.minimum(y, y2)}
    probes |= {"max_x": np.maximum(x, x2), "max_y": np.maximum(y, y2)}
    return probes | ({"need": rng.choice([1, 5, 40, 5000], N_PROBES)} if is_knn else {})


def brute_force_search(shape, coords, weights) -> set[tuple[int, int, float]]:
    matches = set()
    for probe, limit in enumerate(shape.limit):
        scores = shape.grade(np.full(len(weights), probe), coords)
        if shape.need is not None:
            sorted_scores = np.sort(
                np.repeat(scores, weights * (scores > shape.free_grade))
            )
            limit = min([limit, *sorted_scores[shape.need[probe] - 1 :][:1]])
        matches |= {
            (probe, point, scores[point]) for point in np.flatnonzero(scores <= limit)
        }
    return matches


def search(tree: KdTree, shape) -> list[tuple[int, int, float]]:
    matches = []
    for probe, position, score in map(
        tree.single_points, tree.search(shape, np.arange(len(shape.limit)))
    ):
        matches += zip(probe, tree.order[position], score)
    return sorted(matches)


@pytest.mark.parametrize("name", SHAPES)
@settings(max_examples=40, deadline=None, database=None)
@given_search_cases
def test_tree_search_matches_brute_force(name, seed, n, layout, probe_layout):
    rng, (make_shape, is_knn) = np.random.default_rng(seed), SHAPES[name]
    coords = LAYOUTS[layout](rng, n)
    weights = rng.choice([1, 1, 1, 7], n)
    probes = make_probes(rng, probe_layout, is_knn)
    actual = search(KdTree(coords, rng.permutation(n), weights), make_shape(probes))
    assert actual == sorted(brute_force_search(make_shape(probes), coords, weights))


@pytest.mark.parametrize("name", SHAPES)
@settings(max_examples=25, deadline=None, database=None)
@given_search_cases
def test_probes_are_routed_to_every_tile_with_a_match(
    name, seed, n, layout, probe_layout
):
    rng, (make_shape, is_knn) = np.random.default_rng(seed), SHAPES[name]
    coords = LAYOUTS[layout](rng, n)
    probes = make_probes(rng, probe_layout, is_knn)
    probe_indices = np.arange(N_PROBES)
    sample = coords[:, ::2]
    extent = np.array([coords.min(axis=1), coords.max(axis=1)])
    matches = brute_force_search(make_shape(probes), coords, np.ones(n, int))
    for tiling in (
        Tiling.balanced(sample, 0.5, 40, 80, seed % 5 + 1),
        Tiling.of_quadtree(sample, 0.5, 20, extent),
    ):
        tiling, shape = Tiling.from_arrow(tiling.to_arrow()), make_shape(probes)
        tiles = tiling.locate(coords, np.arange(n))
        required_routes = {(probe, tiles[point]) for probe, point, _ in matches}
        assert required_routes <= {
            route
            for routes in tiling.reach(shape, probe_indices)
            for route in zip(*routes)
        }
        home_tiles = tiling.locate(shape.centre)
        is_local = tiling.stays_home(shape, probe_indices, home_tiles)
        assert all(
            tile == home_tiles[probe]
            for probe, tile in required_routes
            if is_local[probe]
        )


@pytest.mark.parametrize("k", [1, 5])
@settings(max_examples=40, deadline=None, database=None)
@given_search_cases
def test_boundary_points_include_nearest_neighbors_of_exterior_probes(
    k, seed, n, layout, probe_layout
):
    rng = np.random.default_rng(seed)
    tree = KdTree(LAYOUTS[layout](rng, n), np.arange(n), rng.choice([1, 50], n))
    start, end = (
        np.tile(endpoints, 100)
        for endpoints in outlines.get_rectangle_sides(tree.low[:, :1], tree.high[:, :1])
    )
    probes = np.hstack(
        [LAYOUTS[probe_layout](rng, 200), start + rng.random(400) * (end - start)]
    )
    probes = probes[
        :, ~((tree.low[:, :1] < probes) & (probes < tree.high[:, :1])).all(axis=0)
    ]
    d2 = ((probes[:, :, None] - tree.coords[:, None, :]) ** 2).sum(axis=0)
    nearest = np.flatnonzero(
        (d2 <= np.sort(d2)[:, :k].max(axis=1, keepdims=True)).any(axis=0)
    )
    assert set(nearest) <= set(outlines.rim(tree, k))


def test_boundary_points_are_a_small_fraction_of_a_large_tile():
    coords = LAYOUTS["scattered"](np.random.default_rng(0), 100_000)
    assert (
        len(outlines.rim(KdTree(coords, np.arange(100_000), np.ones(100_000, int)), 5))
        < 4000
    )


@given(
    st.lists(st.sampled_from([0.0, 1.0, 40.0, 3000.0]), min_size=1), st.integers(1, 70)
)
@settings(database=None)
def test_tile_assignment_balances_task_load(tile_costs, n_tasks):
    loads = np.zeros(n_tasks)
    for cost, first_task, task_count in zip(
        tile_costs, *assign_tiles_to_tasks(np.array(tile_costs), n_tasks)
    ):
        loads[np.arange(first_task, first_task + task_count)] += cost / max(
            task_count, 1
        )
    assert (
        loads.sum() == pytest.approx(sum(tile_costs))
        and loads.max() <= 2.5 * sum(tile_costs) / n_tasks
    )


@given(offset=st.floats(-400, 400), d2=st.floats(1e-200, 1e5), with_edges=st.booleans())
@settings(database=None)
def test_square_score_is_min_doublings_to_contain_point(offset, d2, with_edges):
    for initial_d2 in (d2, max(offset * offset / 8, 1e-200)):
        probes = {
            "cx": np.zeros(1),
            "cy": np.zeros(1),
            "d2": np.array([initial_d2]),
            "rounds": np.zeros(1, int),
        }
        is_within = np.less_equal if with_edges else np.less
        min_doublings = next(
            r
            for r in range(900)
            if is_within(2 * (offset * offset), initial_d2 * 2.0**r)
        )
        assert (
            shapes.Squares(probes, with_edges).grade(
                np.array([0]), np.array([[offset], [0.0]])
            )
            == min_doublings
        )


def test_wedges_cover_the_upper_half_plane_and_span_45_degrees_each():
    angles = np.arange(0.5, 360)
    coords = np.stack([np.cos(np.radians(angles)), np.sin(np.radians(angles))])
    shape = shapes.Wedges({"x": np.zeros(4), "y": np.zeros(4), "wedge": np.arange(4)})
    wedge_angles = [
        angles[np.isfinite(shape.grade(np.full(360, wedge), coords))]
        for wedge in range(4)
    ]
    assert sorted((a.min(), a.max()) for a in wedge_angles) == [
        (s + 0.5, s + 44.5) for s in range(0, 180, 45)
    ]


def test_search_results_do_not_depend_on_probe_batching(monkeypatch):
    rng = np.random.default_rng(1)
    coords = LAYOUTS["scattered"](rng, 600)
    probes = make_probes(rng, "scattered", True)
    tree = KdTree(coords, np.arange(600), np.ones(600, int))
    unbatched_matches = search(tree, shapes.Balls(probes))
    monkeypatch.setattr(kdtree, "PAIRS_AT_ONCE", 200)
    assert search(tree, shapes.Balls(probes)) == unbatched_matches


def test_tree_does_not_depend_on_input_order():
    rng = np.random.default_rng(2)
    coords = LAYOUTS["grid with copies"](rng, 500)
    ids = rng.permutation(500)
    weights = np.ones(500, int)
    assert (
        KdTree(coords, np.arange(500), weights).order
        == ids[KdTree(coords[:, ids], ids, weights).order]
    ).all()


def test_tile_size_is_bounded_with_dense_cluster_and_duplicate_points():
    rng = np.random.default_rng(3)
    dense_cluster = 47 + rng.normal(size=(2, 3000)) * 1e-9
    duplicates = np.full((2, 3000), 47.0)
    sample = np.hstack([LAYOUTS["scattered"](rng, 3000), dense_cluster, duplicates])
    tiling = Tiling.balanced(sample, 1.0, 100, 200)
    tile_sizes = np.bincount(tiling.locate(sample, np.arange(9000)))
    assert MIN_SAMPLE_PER_TILE <= tile_sizes.min() and tile_sizes.max() <= 200
