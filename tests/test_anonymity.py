"""Tests for anchor selection, k-anonymous squares and surrogate sampling on hand-crafted points."""

import pytest
from pyspark.sql import functions as F

from geocloak.functions.geometry import Box
from geocloak.operators import anonymity, audits
from geocloak.operators.places import Places
from tests import brute
from tests.brute import to_dataframe
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("small_limits")

TWELVE_POINTS = {1: (0, 0), 2: (10, 1), 3: (3, 9), 4: (21, 20), 5: (2, 1), 6: (3, 2)}
TWELVE_POINTS |= {
    7: (11, 4),
    8: (5, 8),
    9: (18, 16),
    10: (13, 5),
    11: (6, 12),
    12: (12, 6),
}


def test_squares_and_anonymity_sets_match_worked_example(spark):
    points_df = to_dataframe(spark, TWELVE_POINTS)
    pois = Places(points_df)
    squares_df = anonymity.squares_for(points_df.filter("id <= 4"), pois, k=3)
    expected = [(1, 5, 5, 1), (2, 7, 10, 0), (3, 8, 5, 3), (4, 9, 25, 4)]
    assert rows(squares_df.select("id", "anchor_id", "d2", "rounds")) == expected
    sets_df = anonymity.anonymity_sets(squares_df, pois)
    sets_df = sets_df.groupBy("user_id").agg(F.sort_array(F.collect_list("poi_id")))
    assert [ids for _, ids in rows(sets_df)] == [
        [1, 5, 6],
        [7, 10, 12],
        [3, 8, 11],
        [4, 7, 8, 9, 10, 11, 12],
    ]
    assert [
        n_pending for *_, n_pending in rows(audits.expansion_profile(squares_df))
    ] == [3, 2, 2, 1, 0]


def test_single_search_matches_iterative_expansion(spark):
    pois = Places(to_dataframe(spark, TWELVE_POINTS))
    anchors_df = anonymity.nearest_distinct_poi(pois.points.filter("id <= 4"), pois)
    pending_df = anonymity.bounding_squares(anchors_df)
    satisfied_dfs = []
    while not pending_df.isEmpty():
        checked_df = anonymity.check_anonymity(pending_df, pois, 3).checkpoint()
        satisfied_dfs.append(checked_df.filter("satisfied"))
        pending_df = anonymity.expand_squares(
            checked_df.filter("NOT satisfied").drop("n_points", "satisfied")
        )
    single_search_df = anonymity.with_bounds(
        anonymity.k_anonymous_squares(anchors_df, pois, 3)
    )
    iterative_df = anonymity.union_squares(*satisfied_dfs).withColumnRenamed(
        "n_points", "n_candidates"
    )
    assert rows(iterative_df.select(*single_search_df.columns)) == rows(
        single_search_df
    )


@pytest.mark.parametrize(
    ("colocated", "expected"),
    [("skip", [(1, 3), (2, 3), (3, 4), (9, 1)]), ("drop", [(3, 4), (9, 1)])],
)
def test_anchor_selection_for_colocated_users(spark, colocated, expected):
    pois = {1: (0, 0), 2: (0, 0), 3: (5, 1), 4: (7, 2)}
    users = {1: (0, 0), 2: (0, 0), 3: (5, 1), 9: (1, 0)}
    anchors_df = anonymity.nearest_distinct_poi(
        to_dataframe(spark, users), to_dataframe(spark, pois), colocated
    )
    assert rows(anchors_df.select("id", "anchor_id")) == expected


def test_anchor_skips_pois_whose_squared_distance_underflows_to_zero(spark):
    pois_df = to_dataframe(
        spark, {1: (0, 0), 2: (1e-200, 0), 3: (0, 1e-200), 4: (3, 0)}
    )
    anchors_df = anonymity.nearest_distinct_poi(pois_df.filter("id = 1"), pois_df)
    assert rows(anchors_df.select("anchor_id", "n_at_position")) == [(4, 1)]


def test_square_bounds(spark):
    initial_df = anonymity.bounding_squares(
        spark.sql("SELECT 0D AS cx, 0D AS cy, 2D AS d2")
    )
    assert rows(initial_df.select(*Box())) == [(-1, -1, 1, 1)]
    assert rows(anonymity.expand_squares(initial_df, 2).select(*Box())) == [
        (-2, -2, 2, 2)
    ]


@pytest.mark.parametrize(
    ("boundary", "expected"),
    [("exclude", [(1, 2), (3, 1)]), ("include", [(1, 1), (3, 0)])],
)
def test_boundary_mode_applies_to_edge_and_corner_points(spark, boundary, expected):
    pois_df = to_dataframe(spark, {1: (0, 0), 2: (2, 0), 3: (50, 50), 4: (51, 51)})
    surrogates_df = anonymity.assign_surrogates(
        pois_df.filter("id IN (1, 3)"), pois_df, 2, seed=1, boundary=boundary
    )
    assert rows(surrogates_df.select("id", "rounds")) == expected


def test_unsatisfiable_k_returns_no_rows_and_invalid_k_raises(spark):
    pois = Places(to_dataframe(spark, TWELVE_POINTS))
    assert anonymity.squares_for(pois.points, pois, k=13).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        anonymity.squares_for(pois.points, pois, k=0)


def test_surrogates_are_sampled_uniformly_across_tiles_and_colocated_pois(spark):
    pois = {i: (i // 25, i % 25) for i in range(600)} | {
        1000 + i: (3, 3) for i in range(130)
    }
    colocated_users = dict.fromkeys(range(20_000), (12.5, 12.25))
    surrogates = anonymity.assign_surrogates(
        to_dataframe(spark, colocated_users), to_dataframe(spark, pois), 500, seed=1
    )
    surrogates = rows(surrogates.select("surrogate_id", "surrogate_x", "surrogate_y"))
    assert len(surrogates) == len(colocated_users) and all(
        pois[poi_id] == (x, y) for poi_id, x, y in surrogates
    )
    brute.assert_uniform(
        [poi_id for poi_id, *_ in surrogates],
        brute.squares({0: colocated_users[0]}, pois, 500)[0].candidates,
    )


@pytest.mark.parametrize("k", [5, 100])
def test_sampling_depends_on_seed_but_not_partitioning_or_distant_pois(spark, k):
    points = {i: (i * 7 % 31, i * 11 % 37) for i in range(200)}

    def sample_surrogates(pois, n_partitions, seed):
        users = to_dataframe(spark, points).repartition(n_partitions)
        pois = to_dataframe(spark, pois).repartition(n_partitions)
        return rows(
            anonymity.assign_surrogates(users, pois, k, seed).select(
                "id", "surrogate_id"
            )
        )

    baseline = sample_surrogates(points, 1, seed=5)
    assert (
        sample_surrogates(
            points | {500 + i: (80, i / 2) for i in range(300)}, 7, seed=5
        )
        == baseline
    )
    assert sample_surrogates(points, 1, seed=6) != baseline
