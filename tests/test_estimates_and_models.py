"""Tests that approximate algorithms and ML models meet their stated quality targets on realistic data."""

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from geocloak.learning import square_growth
from geocloak.operators.anonymity import nearest_distinct_poi
from geocloak.operators.knn import approximate_self_join
from geocloak.operators.places import Places
from geocloak.plans import audits, boxes, boxes_sql, models, neighbors
from geocloak.plans.inputs import read_pois, read_users
from geocloak.sources.results import read_results
from geocloak.sources.scratch import materialize
from geocloak.sources.tables import read_table
from geocloak.spatial import index
from tests import brute
from tests.compare import rows, run_sql


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def either_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def squares(sample_dir):
    return brute.squares(
        brute.load(sample_dir, "users"), brute.load(sample_dir, "points")
    )


def kth_distances(points: brute.Points, k: int) -> dict[int, float]:
    x, y = np.array(list(points.values())).T.copy()
    squared_distances = ((x - a) ** 2 + (y - b) ** 2 for a, b in points.values())
    return {
        i: math.sqrt(np.partition(d2, k - 1)[k - 1])
        for i, d2 in zip(points, squared_distances)
    }


def test_approximate_neighbors(spark, either_dir):
    nodes = brute.load(either_dir, "usable")
    actual = rows(neighbors.approx_nearest_neighbors(spark, either_dir))
    knn_radii = kth_distances(nodes, 5)
    assert [row[:2] for row in actual] == [
        (user, rank) for user in sorted(nodes) for rank in range(1, 6)
    ]
    assert len({(user, neighbor) for user, _, neighbor, _ in actual}) == len(actual)
    assert all(
        math.isclose(d, math.dist(nodes[user], nodes[neighbor]))
        for user, _, neighbor, d in actual
    )
    assert all(a[3] <= b[3] for a, b in zip(actual, actual[1:]) if a[0] == b[0])
    assert (
        statistics.mean(distance <= knn_radii[user] for user, _, _, distance in actual)
        > 0.95
    )


def test_approximate_self_join_returns_k_neighbors_when_k_exceeds_tile_size(
    spark, monkeypatch
):
    monkeypatch.setattr(index, "USUAL_TILE_POINTS", 50)
    points = brute.to_dataframe(
        spark, {i: (i * 7 % 31, i * 11 % 37) for i in range(300)}
    )
    actual = rows(approximate_self_join(points, 50))
    assert [row[:2] for row in actual] == [
        (user, rank) for user in range(300) for rank in range(1, 51)
    ]
    assert len({(user, neighbor) for user, _, neighbor, _ in actual}) == len(actual)


def test_approx_box_count_error_is_limited_to_points_near_edges(spark, either_dir):
    coords = np.array(list(brute.load(either_dir, "points").values()))
    estimates = dict(rows(boxes.approx_box_counts(spark, either_dir)))
    for box, *bounds, _ in rows(run_sql(boxes_sql.BOXES_FROM_CORNERS, either_dir)):
        low, high = np.reshape(bounds, (2, 2))
        margin = (high - low).max() / 10
        min_count = (
            ((coords > low + margin) & (coords < high - margin)).all(axis=1).sum()
        )
        max_count = (
            ((coords >= low - margin) & (coords <= high + margin)).all(axis=1).sum()
        )
        assert min_count <= estimates.pop(box) <= max_count
    assert not estimates


def test_size_quantiles(spark, sample_dir, squares):
    users = brute.load(sample_dir, "users")
    pois = brute.load(sample_dir, "points")
    sizes = sorted(
        math.dist(users[user], pois[square.anchor_id]) * 2 ** ((square.rounds - 1) / 2)
        for user, square in squares.items()
    )
    actual = rows(audits.approx_square_size_quantiles(spark, sample_dir))
    assert [row[:2] for row in actual] == [(pct, len(sizes)) for pct in audits.PERCENTS]
    for pct, n_users, half_side in actual:
        position = pct * n_users // 100
        assert any(
            math.isclose(half_side, size) for size in sizes[position - 2 : position + 2]
        )


def test_cloaking_groups_are_large_enough_and_compact(spark, either_dir):
    users = brute.load(either_dir, "users")
    groups = defaultdict(list)
    actual = rows(models.learn_cloaking_groups(spark, either_dir))
    assert [user for user, *_ in actual] == sorted(users)
    for user, *group in actual:
        groups[tuple(group)].append(user)
    for (group_id, size, *centroid), members in groups.items():
        assert group_id == min(members) and 10 <= size == len(members) <= 19
        assert centroid == pytest.approx(
            np.mean([users[user] for user in members], axis=0)
        )
    if len(users) >= 1000:
        median_displacement = statistics.median(
            math.dist(users[user], (x, y)) for user, _, _, x, y in actual
        )
        assert median_displacement <= statistics.median(
            kth_distances(users, 10).values()
        )


def test_category_accuracy_is_comparable_to_nearest_poi_baseline(
    spark, sample_dir, tmp_path
):
    pois = brute.load(sample_dir, "points")
    labels = dict(rows(run_sql("SELECT poi_id, category FROM pois", sample_dir)))
    train_pois = {
        poi: location
        for poi, location in pois.items()
        if labels[poi] is not None and poi % 5
    }
    predictions = rows(
        models.learn_poi_categories(spark, sample_dir, output=str(tmp_path))
    )
    expected_ids = sorted(pois.keys() - train_pois.keys())
    assert [row[:2] for row in predictions] == [
        (poi, labels[poi] is not None) for poi in expected_ids
    ]
    assert {predicted for *_, predicted in predictions} <= {
        labels[poi] for poi in train_pois
    }

    accuracy = statistics.mean(
        labels[poi] == predicted for poi, held_out, predicted in predictions if held_out
    )
    nearest = brute.neighbors(
        {poi: pois[poi] for poi, held_out, _ in predictions if held_out}, train_pois, 1
    )
    baseline_accuracy = statistics.mean(
        labels[poi] == labels[neighbor] for poi, [neighbor] in nearest.items()
    )
    assert accuracy >= 0.97 * baseline_accuracy
    assert read_results(spark, f"{tmp_path}/score").first().accuracy == pytest.approx(
        accuracy
    )

    relabel_holdout_expr = (
        "if(poi_id % 5 = 0 AND category IS NOT NULL, 'changed', category) AS category"
    )
    read_table(spark, sample_dir, "pois").selectExpr(
        "poi_id", "x", "y", relabel_holdout_expr
    ).write.parquet(f"{tmp_path}/pois.parquet")
    assert rows(models.learn_poi_categories(spark, str(tmp_path))) == predictions


def test_expansion_rounds_model_beats_median_baseline(
    spark, sample_dir, tmp_path, squares
):
    predictions = rows(
        models.learn_expansion_rounds(spark, sample_dir, output=str(tmp_path))
    )
    assert [row[:2] for row in predictions] == [
        (u, s.rounds) for u, s in sorted(squares.items()) if u % 5 == 0
    ]
    median = statistics.median(
        square.rounds for user, square in squares.items() if user % 5
    )
    mae = statistics.mean(
        abs(rounds - predicted) for _, rounds, predicted in predictions
    )
    assert mae <= 0.65 * statistics.mean(
        abs(rounds - median) for _, rounds, _ in predictions
    )
    assert min(predicted for *_, predicted in predictions) >= 0
    assert read_results(
        spark, f"{tmp_path}/score"
    ).first().mean_absolute_error == pytest.approx(mae)
    assert rows(models.learn_expansion_rounds(spark, sample_dir)) == predictions

    # The saved model reproduces the predictions from the held-out users' anchors, without labels.
    pois = Places(read_pois(spark, sample_dir))
    anchors = materialize(
        nearest_distinct_poi(read_users(spark, sample_dir).filter("id % 5 = 0"), pois)
    )
    features = square_growth.build_square_features(
        anchors.selectExpr("*", "int(NULL) AS known_rounds"), pois, 10
    )
    rescored = square_growth.predict_rounds(
        PipelineModel.load(f"{tmp_path}/model"), features, anchors
    )
    assert dict(rows(rescored.select("id", "predicted_rounds"))) == {
        user: value for user, _, value in predictions
    }


def test_location_attack_model_beats_averaging_baseline(spark, sample_dir, tmp_path):
    users = brute.load(sample_dir, "users")
    actual = models.learn_location_attack(
        spark, sample_dir, output=str(tmp_path)
    ).collect()
    assert len({row.user_id for row in actual}) == len(actual) and all(
        row.user_id % 5 == 0 for row in actual
    )
    for row in actual:
        error_km = brute.haversine_km(users[row.user_id], (row.guess_x, row.guess_y))
        assert row.miss_km == pytest.approx(error_km, abs=1e-9)
    users_with_reports = [row for row in actual if row.n_reports]
    assert len(users_with_reports) < len(actual)
    baseline_error_km = statistics.median(
        row.averaging_miss_km for row in users_with_reports
    )
    assert (
        statistics.median(row.miss_km for row in users_with_reports)
        < 0.8 * baseline_error_km
    )
    assert read_results(spark, f"{tmp_path}/score").count() == 2
