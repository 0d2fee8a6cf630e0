"""Check reports that aggregate whole tree nodes against brute-force results over all pairs."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geocloak.operators.audits import category_diversity, reidentification_risk
from geocloak.spatial.reports import Tile
from geocloak.spatial.shapes import ClosedRectangles
from geocloak.spatial.tallies import PerPointSums, Histograms, ValueCounts
from geocloak.spatial.tasks import SpatialQuery
from tests import brute
from tests.test_tile_search import LAYOUTS

CATEGORIES = [None, "", "shop", "Shop", "café", "café"]

given_random_tile = given(
    seed=st.integers(0, 2**32),
    n=st.integers(1, 900),
    layout=st.sampled_from(list(LAYOUTS)),
)


def make_points_and_boxes(seed: int, n: int, layout: str, n_boxes: int = 12):
    """Return random points, bounding boxes of sampled points, and a box-by-point containment mask."""
    rng = np.random.default_rng(seed)
    coords = LAYOUTS[layout](rng, n)
    categories = pa.array(
        [CATEGORIES[i] for i in rng.integers(len(CATEGORIES), size=n)], pa.string()
    )
    points = {
        "id": np.arange(n),
        "x": coords[0],
        "y": coords[1],
        "weight": rng.integers(1, 9, n),
        "kind": categories,
    }
    corners = rng.choice(coords.T, (3, n_boxes))
    low = corners.min(axis=0).T
    high = corners.max(axis=0).T
    boxes = dict(zip(("min_x", "min_y", "max_x", "max_y"), [*low, *high]))
    boxes |= {"box": np.arange(n_boxes), "size": rng.integers(1, 4, n_boxes)}
    in_box = (
        (low[:, :, None] <= coords[:, None]) & (coords[:, None] <= high[:, :, None])
    ).all(axis=0)
    return pa.table(points), pa.record_batch(boxes), in_box


def collect_query_results(points, boxes, collector) -> list[tuple]:
    batches = SpatialQuery(ClosedRectangles, ["box"], collector).answer(
        Tile(points, ("x", "y")), boxes
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@settings(max_examples=80, deadline=None, database=None)
@given_random_tile
def test_value_counts_match_brute_force(seed, n, layout):
    points, boxes, in_box = make_points_and_boxes(seed, n, layout)
    expected = Counter()
    point_rows = points.to_pylist()
    for box, point in zip(*in_box.nonzero()):
        expected[box, point_rows[point]["kind"]] += point_rows[point]["weight"]
    assert Counter(
        collect_query_results(points, boxes, ValueCounts("kind"))
    ) == Counter((*key, n) for key, n in expected.items())


@settings(max_examples=80, deadline=None, database=None)
@given_random_tile
def test_per_point_sums_match_brute_force(seed, n, layout):
    points, boxes, in_box = make_points_and_boxes(seed, n, layout)
    sizes = boxes["size"].to_numpy()
    expected = [
        (
            min(np.flatnonzero(box_mask), key=lambda box: (sizes[box], box)),
            point,
            sizes[box_mask].sum(),
        )
        for point, box_mask in enumerate(in_box.T)
        if box_mask.any()
    ]
    assert sorted(
        collect_query_results(
            points, boxes, PerPointSums(["id"], ["size"], ["size", "box"])
        )
    ) == sorted(expected)


def test_value_counts_cost_scales_with_boundary_points(monkeypatch):
    """With 16 times the points in each box, there are 4 times as many along its edges."""
    entry_counts = []
    original_summed = Histograms.summed
    monkeypatch.setattr(
        Histograms,
        "summed",
        lambda self: entry_counts.append(len(self.owner)) or original_summed(self),
    )

    def count_summed_entries(n: int) -> int:
        points, boxes, in_box = make_points_and_boxes(0, n, "scattered", n_boxes=300)
        tile = Tile(points, ("x", "y"))
        query = SpatialQuery(ClosedRectangles, ["box"], ValueCounts("kind"))
        result = pa.Table.from_batches(query.answer(tile, boxes))
        assert (
            result["weight"].to_numpy().sum()
            == in_box.sum(axis=0) @ points["weight"].to_numpy()
        )
        entry_counts.clear()
        assert pa.Table.from_batches(query.answer(tile, boxes)) == result
        return sum(entry_counts)

    assert count_summed_entries(128_000) < 5 * count_summed_entries(8_000)


def test_audits_handle_dense_cluster_and_colocated_categories_exceeding_tile_capacity(
    spark, small_limits
):
    rng = np.random.default_rng(3)
    pois = dict(
        enumerate(
            [
                *map(tuple, rng.random((600, 2)).tolist()),
                *[(0.5, 0.5)] * 400,
                (3.0, 3.0),
            ]
        )
    )
    users = dict(enumerate(map(tuple, (9 * rng.random((60, 2))).tolist())))
    candidates_by_user = {
        user: square.candidates for user, square in brute.squares(users, pois).items()
    }
    users_df = brute.to_dataframe(spark, users)
    pois_df = brute.to_dataframe(spark, pois).selectExpr(
        "*", "string(id % 450) AS category"
    )

    actual = {
        user: tuple(metrics)
        for user, *metrics in category_diversity(users_df, pois_df, 10).collect()
    }
    assert actual.keys() == candidates_by_user.keys()
    for user, candidates in candidates_by_user.items():
        counts = Counter(str(poi % 450) for poi in candidates)
        top_category = max(sorted(counts), key=counts.get)
        assert actual[user] == (
            len(counts),
            top_category,
            counts[top_category] / len(candidates),
        )

    risks = reidentification_risk(users_df, pois_df, 10).collect()
    assert sorted(row.poi_id for row in risks) == sorted(
        set().union(*candidates_by_user.values())
    )
    for row in risks:
        senders = sorted(
            (len(poi_ids), user)
            for user, poi_ids in candidates_by_user.items()
            if row.poi_id in poi_ids
        )
        assert (row.n_users, row.likeliest_user_id) == (len(senders), senders[0][1])
        assert row.expected_senders == pytest.approx(sum(1 / n for n, _ in senders))
