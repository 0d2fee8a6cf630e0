"""Tests for full rebuilds when a step changes most of a stored table."""

import random
from unittest.mock import Mock

from geocloak.maintenance import neighbors
from geocloak.sources import stored
from geocloak.sources.stored import IncrementalTable
from tests import brute
from tests.compare import rows

MOVES_SCHEMA = (
    "id bigint, old struct<x double, y double>, new struct<x double, y double>"
)


def test_neighbors_are_fully_rebuilt_only_when_most_points_move(
    spark, tmp_path, monkeypatch
):
    rng, table, points = (
        random.Random(1),
        neighbors.NeighborTable(spark, str(tmp_path), 3),
        {},
    )
    local_search_spy = Mock(wraps=neighbors.within_reach)
    monkeypatch.setattr(neighbors, "within_reach", local_search_spy)
    for step, (upserted_ids, deleted_ids) in enumerate(
        [(range(40), []), (range(10, 45), [0, 1]), ([20], [2])], 1
    ):
        changes = {
            i: (rng.random(), rng.random()) for i in upserted_ids
        } | dict.fromkeys(deleted_ids)
        table.follow(
            spark.createDataFrame(
                [(i, points.get(i), xy) for i, xy in changes.items()], MOVES_SCHEMA
            ),
            step,
        )
        points = {i: xy for i, xy in (points | changes).items() if xy}
        assert [row[:3] for row in rows(table.read())] == [
            (i, rank, neighbor_id)
            for i, neighbor_ids in sorted(brute.neighbors(points, points, 3).items())
            for rank, neighbor_id in enumerate(neighbor_ids, 1)
        ]
        assert local_search_spy.called == (step == 3)


def test_rewrite_supersedes_earlier_rows_even_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MERGE_FAN_IN", 2)
    table = IncrementalTable(spark, str(tmp_path), "id bigint", key=["id"])
    for step in range(7):
        (table.rewrite if step in (3, 6) else table.commit)(
            step, spark.range(step, step + 1, numPartitions=1)
        )
    reopened = IncrementalTable(spark, str(tmp_path), "id bigint", key=["id"])
    snapshots = [
        [i for (i,) in rows(reopened.read(before_step))] for before_step in range(3, 8)
    ]
    assert snapshots == [[0, 1, 2], [3], [3, 4], [3, 4, 5], [6]]
    assert rows(reopened.written_in(2, 4)) == [(3,), (4,)]
    assert rows(reopened.changed_in(3).filter("new IS NULL").select("id")) == [
        (0,),
        (1,),
        (2,),
    ]
