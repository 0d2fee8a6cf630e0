"""Tests for column expressions and row-wise operators."""

import numpy as np
import pytest

from geocloak.functions.curve import with_hilbert_key
from geocloak.functions.geometry import great_circle_km
from geocloak.operators.geometry import offset_points
from geocloak.operators.points import points_from_wkt
from tests.awkward import INVALID_GEOMETRIES
from tests.brute import to_dataframe
from tests.compare import rows


def test_parses_wkt_with_varied_case_whitespace_and_number_formats(spark):
    wkt_strings = ["point ( -1.5e1  2 )", "\tPOINT(+2.5\n.5) ", "Point(5. 2E-3)"]
    nodes = spark.createDataFrame(enumerate(wkt_strings), "id bigint, geom string")
    assert rows(points_from_wkt(nodes).select("id", "x", "y")) == [
        (0, -15, 2),
        (1, 2.5, 0.5),
        (2, 5, 0.002),
    ]


def test_invalid_wkt_raises_or_is_dropped(spark):
    nodes = spark.createDataFrame(
        enumerate(INVALID_GEOMETRIES), "id bigint, geom string"
    )
    assert rows(points_from_wkt(nodes, on_error="drop").select("geom")) == [
        ("POINT(10 91)",)
    ]
    with pytest.raises(Exception, match="node 4 is not a finite"):
        points_from_wkt(nodes.filter("id = 4")).count()


def test_offset_angle_is_measured_from_x_axis_towards_y_axis(spark):
    assert rows(offset_points(to_dataframe(spark, {1: (0, 0)}), 2, 90)) == [
        pytest.approx((1, 0, 2))
    ]


def test_great_circle_distances(spark):
    endpoints = to_dataframe(spark, {1: (0, 1), 2: (90, 0), 3: (0, 180), 4: (0, 0)})
    actual = [
        km
        for _, km in rows(
            endpoints.select("id", great_circle_km(0, 0, "x", "y").alias("km"))
        )
    ]
    assert actual == pytest.approx([111.125113, 10001.260213, 20002.520425, 0])


def test_hilbert_curve_visits_every_cell_in_unit_steps(spark):
    cells = spark.range(1 << 20).selectExpr("id div 1024 AS i", "id % 1024 AS j")
    centres = cells.selectExpr(
        "*", "(i + 0.5D) * 360 / 1024 - 180 AS x", "(j + 0.5D) * 360 / 1024 - 180 AS y"
    )
    path = (
        with_hilbert_key(centres, steps=2)
        .select("key", "i", "j")
        .toArrow()
        .sort_by("key")
    )
    assert np.array_equal(path["key"], np.arange(1 << 20))
    assert (np.abs(np.diff(path["i"])) + np.abs(np.diff(path["j"])) == 1).all()
