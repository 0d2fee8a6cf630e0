"""Tests for range nearest-neighbor candidates, checked against an exact-arithmetic comparison of all target pairs."""

import math
import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from geocloak.operators.range_nearest import possible_nearest
from geocloak.plans import boxes, boxes_sql, inputs_sql
from geocloak.spatial import index
from tests import brute
from tests.compare import rows, run_sql

BOX_SCHEMA = "box_id bigint, min_x double, min_y double, max_x double, max_y double"


def clip_voronoi_cell(site, other_sites, box, tolerance=0):
    """Return the vertices of the site's Voronoi cell clipped to the box, with a tolerance on squared distances."""
    (x, y), (min_x, min_y, max_x, max_y) = map(Fraction, site), map(Fraction, box)
    vertices = [(min_x, min_y), (max_x, min_y), (max_x, max_y), (min_x, max_y)]
    for u, v in (map(Fraction, other) for other in other_sites):
        margins = [
            (p - u) ** 2 + (q - v) ** 2 - (p - x) ** 2 - (q - y) ** 2 + tolerance
            for p, q in vertices
        ]
        ring, vertices = list(zip(vertices, margins)), []
        for (a, margin_a), (b, margin_b) in zip(ring, ring[1:] + ring[:1]):
            vertices += [a] * (margin_a >= 0)
            if margin_a * margin_b < 0:
                vertices.append(
                    tuple(
                        s + (t - s) * margin_a / (margin_a - margin_b)
                        for s, t in zip(a, b)
                    )
                )
        if not vertices:
            break
    return vertices


def assert_valid_candidates(
    actual: list[tuple], box_rows: list[tuple], targets: brute.Points
) -> None:
    id_by_position = {pos: i for i, pos in sorted(targets.items(), reverse=True)}
    pairs = {row[:2] for row in actual}
    assert len(pairs) == len(actual) and all(
        id_by_position[x, y] == i for _, i, x, y in actual
    )
    positions = np.array(list(id_by_position))
    for (box_id, *box), (site, i) in product(box_rows, id_by_position.items()):
        is_candidate = (box_id, i) in pairs
        closest = np.clip(site, box[:2], box[2:])
        if tuple(closest) == site:
            assert is_candidate
            continue
        sorted_sites = positions[
            np.argsort(((positions - closest) ** 2).sum(axis=1))
        ].tolist()
        tolerance = Fraction(1e-9 * math.dist(site, closest)) * is_candidate
        assert (
            bool(clip_voronoi_cell(site, sorted_sites, box, tolerance)) == is_candidate
        ), (box, site)


def test_possible_nearest_pois_on_edge_case_tables(spark, tables):
    sql = f"WITH {inputs_sql.POINTS_CTE} SELECT id, x, y FROM points WHERE category = 'pharmacy'"
    targets = {i: (x, y) for i, x, y in rows(run_sql(sql, tables))}
    box_rows = [row[:5] for row in rows(run_sql(boxes_sql.BOXES_FROM_CORNERS, tables))]
    assert_valid_candidates(
        rows(boxes.possible_nearest_pois(spark, tables)), box_rows, targets
    )


def test_handles_grid_ties_and_distant_clusters_across_tiles(
    spark, small_limits, monkeypatch
):
    monkeypatch.setattr(index, "USUAL_TILE_POINTS", 12)
    rng = random.Random(0)
    targets = {i: (i // 12 - 5.0, i % 12 - 5.0) for i in range(144)} | {
        -1: (0.0, 0.0),
        999: (1.0, 1.0),
    }
    targets |= {
        200 + i: (rng.gauss(40, 1e-3), rng.gauss(i % 2 * 90, 1e-3)) for i in range(60)
    }
    corners = [[rng.randint(-14, 14) / 2 for _ in range(4)] for _ in range(10)]
    corners += [[rng.uniform(-90, 90) for _ in range(4)] for _ in range(6)]
    corners += [
        [0.5] * 4,
        [0.5, -3.0, 0.5, 3.0],
        [40.0, 0.0, 40.001, 0.001],
        [-60.0, -170.0, -59.0, -169.0],
    ]
    box_rows = [
        (i, min(a, c), min(b, d), max(a, c), max(b, d))
        for i, (a, b, c, d) in enumerate(corners)
    ]
    actual = rows(
        possible_nearest(
            spark.createDataFrame(box_rows, BOX_SCHEMA),
            brute.to_dataframe(spark, targets),
        )
    )
    assert_valid_candidates(actual, box_rows, targets)
    assert [i for box_id, i, *_ in actual if box_id == 16] == [-1, 66, 77, 78]


@pytest.mark.parametrize(
    ("targets", "expected"), [({}, []), ({7: (80, 170)}, [(1, 7, 80, 170)])]
)
def test_box_has_candidate_unless_targets_are_empty(spark, targets, expected):
    box_df = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)], BOX_SCHEMA)
    assert (
        rows(possible_nearest(box_df, brute.to_dataframe(spark, targets))) == expected
    )
