"""Tests for the per-row cost of tracking users across a large batch of reports."""

import random

from geocloak.functions.zones import LEVELS, coverage_radius, zone, get_nearby_zones
from geocloak.sources import stored
from tests import brute
from tests.compare import rows


def test_pushdown_predicate_uses_two_ranges_for_two_key_clusters(spark):
    keys = spark.range(0, 30_000, 3).union(spark.range(10**9, 10**9 + 30_000, 3))
    condition = stored._build_pushdown_predicate(keys, "id")
    assert condition.count("<=") == 2
    assert (
        keys.filter(condition).count() == 20_000
        and spark.range(30_000, 40_000).filter(condition).isEmpty()
    )


def test_nearby_zones_are_deduplicated_and_complete_for_dense_points(spark):
    rng = random.Random(1)
    points = brute.to_dataframe(
        spark,
        {i: (rng.uniform(-0.01, 0.01), rng.uniform(7.99, 8.01)) for i in range(2000)},
    )
    nearby_zones = rows(get_nearby_zones(points))
    assert len(nearby_zones) < 2000
    for level in LEVELS:
        for shift in (-coverage_radius(level), coverage_radius(level)):
            assert set(
                rows(points.select(zone(level, points.x + shift, points.y - shift)))
            ) <= set(nearby_zones)
