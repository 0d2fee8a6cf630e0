"""Tests for kNN options not covered by the reference SQL comparisons."""

import pytest
from pyspark.errors import PythonException

from geocloak.operators import evaluation, knn
from geocloak.plans import neighbors
from tests import brute
from tests.brute import to_dataframe
from tests.compare import rows

CROSS_POINTS = {1: (1, 0), 2: (0, 1), 3: (-1, 0), 4: (5, 5)}


@pytest.mark.parametrize(
    ("k", "ties", "expected"),
    [
        (2, "id", [(1, 1), (2, 2)]),
        (2, "all", [(1, 1), (2, 1), (3, 1)]),
        (9, "all", [(1, 1), (2, 1), (3, 1), (4, 4)]),
    ],
)
def test_ties(spark, k, ties, expected):
    origin = to_dataframe(spark, {0: (0, 0)})
    targets = to_dataframe(spark, CROSS_POINTS)
    assert (
        rows(knn.knn_join(origin, targets, k, ties=ties).select("target_id", "rank"))
        == expected
    )
    assert rows(knn.knn_query(targets, 0, 0, k, ties).select("id", "rank")) == expected


def test_self_join_excludes_self_and_keeps_all_ties(spark):
    actual = knn.knn_self_join(
        to_dataframe(spark, CROSS_POINTS), 1, include_self=False, ties="all"
    )
    expected = [(1, 2), (2, 1), (2, 3), (3, 2), (4, 1), (4, 2)]
    assert rows(actual.select("user_id", "nearest_neighbor_id")) == expected


def test_chebyshev_distance(spark):
    origin = to_dataframe(spark, {0: (0, 0)})
    targets = to_dataframe(spark, {1: (4, 0), 2: (3, -3)})
    assert rows(
        knn.knn_join(origin, targets, 1, "chebyshev").select("target_id", "distance")
    ) == [(2, 3)]


def test_great_circle_join_handles_antimeridian_and_pole(spark, tables):
    users = brute.load(tables, "users")
    pois = brute.load(tables, "points")
    actual = rows(neighbors.knn_join_great_circle(spark, tables))
    assert (
        len({(user, poi) for user, _, poi, _ in actual})
        == len(actual)
        == 5 * len(users)
    )
    for user, rank, poi, km in actual:
        sorted_distances = sorted(brute.haversine_km(users[user], list(pois.values())))
        assert km == pytest.approx(sorted_distances[rank - 1], abs=1e-9)
        assert km == pytest.approx(brute.haversine_km(users[user], pois[poi]), abs=1e-9)


@pytest.mark.parametrize(
    "options", [{"k": 0}, {"k": 1, "ties": "x"}, {"k": 1, "metric": "taxi"}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        knn.knn_join(
            to_dataframe(spark, CROSS_POINTS),
            to_dataframe(spark, CROSS_POINTS),
            **options
        )


def test_extra_columns_of_any_type_pass_through(spark):
    origin = to_dataframe(spark, {0: (0, 0)}).selectExpr("*", "array('a') AS tags")
    targets = to_dataframe(spark, CROSS_POINTS).selectExpr(
        "*", "if(id = 1, 'kiosk', NULL) AS name", "9L AS weight"
    )
    actual = knn.knn_join(origin, targets, 4).select(
        "target_id", "tags", "target_name", "target_weight"
    )
    assert rows(actual) == [
        (i, ["a"], "kiosk" if i == 1 else None, 9) for i in CROSS_POINTS
    ]


def test_rejects_non_finite_coordinates_and_invalid_schemas(spark):
    valid_df = to_dataframe(spark, CROSS_POINTS)
    nan_df = to_dataframe(spark, CROSS_POINTS | {5: (float("nan"), 0)})
    with pytest.raises(ValueError, match="finite coordinates"):
        knn.knn_join(valid_df, nan_df, 1)
    with pytest.raises(PythonException, match="finite coordinates"):
        knn.knn_join(nan_df, valid_df, 1).collect()
    with pytest.raises(ValueError, match="needs the columns"):
        knn.knn_join(valid_df, valid_df.selectExpr("int(id) AS id", "x", "y"), 1)
    with pytest.raises(ValueError, match="rename"):
        knn.knn_join(valid_df.selectExpr("*", "0 AS limit"), valid_df, 1)


def test_gaps_between_user_ids_lower_precision_but_not_recall(spark):
    pairs = spark.sql(
        "SELECT id AS user_id, id AS nearest_neighbor_id FROM VALUES (1), (2), (4) t(id)"
    )
    assert rows(evaluation.compare_neighbors(pairs, pairs, n_users=4, nn=1)) == [
        (3, 3, 4, 0.75, 1.0)
    ]
    assert rows(evaluation.neighbor_precision(pairs, pairs, n_users=0, nn=1)) == [
        (0, 3, None)
    ]
