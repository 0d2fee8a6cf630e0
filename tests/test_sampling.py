"""Tests for random sampling from tables and the global ordering it depends on."""

import math

import pytest

from geocloak.operators import sampling
from geocloak.plans import samples
from geocloak.sources.results import read_results
from tests import brute
from tests.brute import to_dataframe
from tests.compare import rows, run_sql

COLLINEAR_POINTS = {3 * i: (i, 0) for i in range(2000)}


def test_sample_has_exact_size_and_preserves_coordinates(spark, tables):
    pois = brute.load(tables, "points")
    sampled = rows(samples.sample_points(spark, tables))
    assert [draw for draw, *_ in sampled] == list(
        range(1, math.ceil(len(pois) / 10) + 1)
    )
    assert len({poi for _, poi, *_ in sampled}) == len(sampled)
    assert all(pois[poi] == (x, y) for _, poi, x, y in sampled)


def test_sample_is_uniform_and_independent_of_input_order(
    spark, many_partitions, monkeypatch
):
    sampled = rows(
        sampling.sample_points(to_dataframe(spark, COLLINEAR_POINTS), 1000, seed=1)
    )
    brute.assert_uniform(
        [(draw > 500) * 10 + int(x // 200) for draw, _, x, _ in sampled], range(20)
    )
    # A negative safety margin makes the first attempt return too few rows, forcing a retry.
    monkeypatch.setattr(sampling, "SAFETY_DEVIATIONS", -8.0)
    assert (
        rows(
            sampling.sample_points(
                to_dataframe(spark, COLLINEAR_POINTS).repartition(5), 1000, seed=1
            )
        )
        == sampled
    )


@pytest.mark.parametrize("n", [0, -1, 5000])
def test_nonpositive_or_oversized_n_returns_all_points(spark, n):
    assert sorted(
        row[1]
        for row in rows(
            sampling.sample_points(to_dataframe(spark, COLLINEAR_POINTS), n, 1)
        )
    ) == list(COLLINEAR_POINTS)


def test_users_are_sampled_uniformly_with_replacement(spark, many_partitions):
    sampled = rows(
        sampling.sample_users(to_dataframe(spark, COLLINEAR_POINTS), 20_000, seed=1)
    )
    assert [user for user, *_ in sampled] == list(range(20_000))
    brute.assert_uniform([poi for _, poi, *_ in sampled], list(COLLINEAR_POINTS))
    assert (
        rows(
            sampling.sample_users(
                to_dataframe(spark, COLLINEAR_POINTS).repartition(5), 20_000, seed=1
            )
        )
        == sampled
    )


def test_lookup_keeps_last_sampled_poi_per_location(spark, tables, tmp_path):
    pois = brute.load(tables, "points")
    sampled = rows(
        samples.sample_users_with_lookup(spark, tables, output=str(tmp_path))
    )
    last_poi = {pois[poi]: poi for _, poi, *_ in sampled}
    assert sampled == [
        (user, row[1], *pois[row[1]], last_poi[pois[row[1]]])
        for user, row in enumerate(sampled)
    ]
    assert len(sampled) == len(pois)
    expected = sorted((*position, poi) for position, poi in last_poi.items())
    assert sorted(rows(read_results(spark, f"{tmp_path}/lookup"))) == expected
    assert (
        sorted(rows(samples.study_user_locations(spark, tables, n=len(pois))))
        == expected
    )


def test_samples_one_row_per_group_uniformly(spark, tables):
    items = spark.range(20_000).selectExpr("id div 10 AS owner", "id % 10 AS item")
    sampled = rows(sampling.pick_random_per_group(items, "owner", "item", seed=1))
    assert [owner for owner, _ in sampled] == list(range(2000))
    brute.assert_uniform([item for _, item in sampled], range(10))

    valid_positions = brute.load(tables, "reports")
    reports = rows(
        run_sql(
            "SELECT user_id, report_id FROM location_reports WHERE user_id IS NOT NULL",
            tables,
        )
    )
    reports = {
        (user, report, *valid_positions[report])
        for user, report in reports
        if report in valid_positions
    }
    actual = rows(samples.random_report_per_user(spark, tables))
    assert set(actual) <= reports and [row[0] for row in actual] == sorted(
        {row[0] for row in reports}
    )


def test_study_samples_one_user_per_thirty_pois_rounded_up(spark, tables):
    assert samples.study_users(spark, tables).count() == math.ceil(
        len(brute.load(tables, "points")) / 30
    )
