"""Tests for incremental updates to published surrogates, checked against a full recomputation."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from geocloak.maintenance import neighbors, surrogates
from geocloak.maintenance.catalogue import PoiCatalogue
from geocloak.maintenance.surrogates import PublishedSurrogates
from geocloak.operators import anonymity
from geocloak.sources.tables import SCHEMAS
from tests import brute
from tests.awkward import START_TIME
from tests.compare import rows

K, NN = 4, 3


def make_clustered_points(n: int, seed: int) -> brute.Points:
    """Generate points in ten clusters, assigned by `id % 10`."""
    rng = random.Random(seed)
    return {i: (i % 10 * 5 + rng.random() / 10, rng.random() / 10) for i in range(n)}


def make_poi_changes(spark, positions: dict, day: int):
    """Build change records that move each POI to the given position, or delete it if the position is None."""
    records = [
        (
            1000 * day + n,
            poi,
            "modify" if pos else "delete",
            START_TIME + timedelta(days=day),
            *(pos or (None, None)),
            None,
        )
        for n, (poi, pos) in enumerate(positions.items())
    ]
    return spark.createDataFrame(records, SCHEMAS["poi_changes"])


def spy_on_search_ids(monkeypatch, module, function_name: str) -> set[int]:
    """Patch a search function and return a set that accumulates the ids in each call's first argument."""
    original_search = getattr(module, function_name)
    ids = set()

    def record_ids(points, *args, **kwargs):
        ids.update(i for (i,) in rows(points.select("id")))
        return original_search(points, *args, **kwargs)

    monkeypatch.setattr(module, function_name, record_ids)
    return ids


def test_incremental_update_searches_only_affected_cluster_even_after_failure(
    spark, tmp_path, monkeypatch
):
    users = make_clustered_points(300, seed=1)
    old_pois = make_clustered_points(400, seed=2)
    catalogue = PoiCatalogue(spark, f"{tmp_path}/catalogue")
    catalogue.load(
        brute.to_dataframe(spark, old_pois).selectExpr(
            "id AS poi_id", "x", "y", "'shop' AS category"
        )
    )
    PublishedSurrogates(
        spark, str(tmp_path), brute.to_dataframe(spark, users), K, NN, seed=5
    ).build(brute.to_dataframe(spark, old_pois))
    old_lookup = {
        user: (x, y) for user, x, y in rows(pq.read_table(tmp_path / "lookup"))
    }

    # Use a different seed so that any unnecessary resampling is detectable.
    published = PublishedSurrogates(
        spark, str(tmp_path), brute.to_dataframe(spark, users), K, NN, seed=6
    )
    recomputed_ids = spy_on_search_ids(monkeypatch, anonymity, "assign_surrogates")
    searched_ids = spy_on_search_ids(monkeypatch, neighbors, "knn_join")
    first_batch = {0: None, 10: (0.05, 0.05)}
    second_batch = {10: (0.02, 0.07), 9999: (0.051, 0.049)}
    catalogue.merge(make_poi_changes(spark, first_batch, day=1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(surrogates, "write_results", lambda *_: 1 / 0)
        published.follow(catalogue)
    catalogue.merge(make_poi_changes(spark, second_batch, day=2))
    published.follow(catalogue)

    new_pois = {
        poi: pos for poi, pos in (old_pois | first_batch | second_batch).items() if pos
    }
    old, new = (
        {
            user: {pois[poi] for poi in square.candidates}
            for user, square in brute.squares(users, pois, K).items()
        }
        for pois in (old_pois, new_pois)
    )
    interim_squares = brute.squares(
        users, {poi: pos for poi, pos in (old_pois | first_batch).items() if pos}, K
    )
    unaffected_ids = {
        user
        for user in users
        if old[user] == new[user] and 10 not in interim_squares[user].candidates
    }
    new_lookup = {
        user: (x, y) for user, x, y in rows(pq.read_table(tmp_path / "lookup"))
    }
    assert (
        all(new_lookup[user] in new[user] for user in users)
        and new_lookup != old_lookup
    )
    assert (
        all(new_lookup[user] == old_lookup[user] for user in unaffected_ids)
        and unaffected_ids & recomputed_ids
    )
    assert [row[:3] for row in rows(published.neighbors())] == [
        (user, rank, neighbor_id)
        for user, neighbor_ids in brute.neighbors(new_lookup, new_lookup, NN).items()
        for rank, neighbor_id in enumerate(neighbor_ids, 1)
    ]
    assert (
        {user % 10 for user in recomputed_ids}
        == {user % 10 for user in searched_ids}
        == {0}
    )
