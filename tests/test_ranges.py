"""Tests for range operators: edge cases, estimates and random sampling."""

import pytest

from geocloak.functions.geometry import Box
from geocloak.operators import ranges
from geocloak.plans import boxes, boxes_sql
from tests import brute
from tests.brute import to_dataframe
from tests.compare import rows, run_sql


def make_boxes_df(spark, box: Box, copies: int = 1):
    return spark.range(copies).selectExpr(
        "id AS box_id", *(f"{v}D AS {n}" for n, v in zip(Box(), box))
    )


@pytest.mark.parametrize(
    ("boundary", "expected"), [("exclude", [(1,)]), ("include", [(1,), (2,), (3,)])]
)
def test_boundary_modes(spark, boundary, expected):
    box = Box(0, 0, 2, 2)
    points = to_dataframe(spark, {1: (1, 1), 2: (-0.0, 1), 3: (2, 2), 4: (3, 1)})
    assert rows(ranges.range_query(points, box, boundary).select("id")) == expected
    assert (
        rows(
            ranges.containment_join(make_boxes_df(spark, box), points, boundary).select(
                "id"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_steps", "expected"), [(10, (3, 3, True)), (2, (2, 2, False))]
)
def test_padding_stops_at_k_points_or_max_steps(spark, max_steps, expected):
    points = to_dataframe(spark, {1: (0.5, 0.5), 2: (1.5, 0.5), 3: (3, 0.5)})
    padded = ranges.pad_boxes_until(
        make_boxes_df(spark, Box(0, 0, 1, 1)), points, 3, 1.0, max_steps
    )
    assert rows(padded.select("n_steps", "n_points", "satisfied")) == [expected]


def test_samples_one_contained_poi_per_box(spark, tables):
    contained = set(rows(run_sql(boxes_sql.CONTAINMENT_JOIN, tables)))
    counts = [
        (box_id, n)
        for box_id, n, *_ in rows(run_sql(boxes_sql.COUNT_IN_BOXES, tables))
        if n
    ]
    sampled = rows(boxes.random_poi_per_box(spark, tables))
    assert [row[:2] for row in sampled] == counts
    assert {(box_id, *poi) for box_id, _, *poi in sampled} <= contained


def test_identical_boxes_are_sampled_independently_and_uniformly(spark, small_limits):
    points = {i: (i // 20, i % 20) for i in range(400)} | {
        500 + i: (2, 2) for i in range(100)
    }
    boxes_df = make_boxes_df(spark, Box(0, 0, 15, 30), copies=10_000)
    sampled = rows(
        ranges.random_point_per_box(
            boxes_df, to_dataframe(spark, points), seed=1
        ).select("id")
    )
    brute.assert_uniform(
        sampled, [(i,) for i, (x, y) in points.items() if 0 < x < 15 and y > 0]
    )
