"""Tests for jobs that publish density maps, regions, alerts and surrogates updated after POI changes."""

import itertools
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from geocloak.functions.geometry import Box
from geocloak.plans import audits, ingest, inputs_sql, surrogates
from geocloak.sources.regions import RegionStore
from tests import brute
from tests.compare import rows, run_sql


def test_density_map_matches_brute_force_counts_per_level(spark, tables, tmp_path):
    unassigned = list(brute.load(tables, "users").values())
    expected = []
    for level in range(24, -1, -1):
        cells = defaultdict(list)
        for x, y in unassigned:
            cells[
                math.floor((x + 90) / 2 ** (9 - level)),
                math.floor((y + 180) / 2 ** (9 - level)),
            ].append((x, y))
        expected += [
            (level, *cell, len(users))
            for cell, users in cells.items()
            if len(users) >= 10
        ]
        unassigned = [
            user for users in cells.values() if len(users) < 10 for user in users
        ]
    assert rows(
        audits.anonymous_density_map(spark, tables, output=str(tmp_path))
    ) == sorted(expected)
    for level, cell_x, _, _, min_x, min_y, _, max_y in rows(
        pq.read_table(tmp_path / "map")
    ):
        assert (min_x, max_y - min_y) == (
            cell_x * 2 ** (9 - level) - 90,
            2 ** (9 - level),
        )


def test_regions_are_balanced_and_disjoint(spark, tables, tmp_path):
    nodes = brute.load(tables, "usable")
    ingest.store_nodes_by_region(spark, tables, parts=40, output=str(tmp_path))
    actual = rows(ingest.store_nodes_by_region(spark, tables, output=str(tmp_path)))
    assert [(node, (x, y)) for node, x, y, *_ in actual] == sorted(nodes.items())
    assert pq.read_table(tmp_path / "points").num_rows == len(nodes)
    assert len({(x, y, region) for _, x, y, region, _ in actual}) == len(
        set(nodes.values())
    )

    sizes = Counter(row[3] for row in actual)
    max_colocated = max(Counter(nodes.values()).values())
    assert set(sizes) <= set(range(16))
    assert all(
        size == sizes[region] <= 1.25 * len(nodes) / 16 + 2 * max_colocated
        for *_, region, size in actual
    )
    store = RegionStore(spark, str(tmp_path))
    boxes = [Box(*bounds) for _, _, *bounds in rows(store.manifest())]
    for a, b in itertools.combinations(boxes, 2):
        assert (
            a.max_x <= b.min_x
            or b.max_x <= a.min_x
            or a.max_y <= b.min_y
            or b.max_y <= a.min_y
        )

    box = boxes[3]
    expected = [
        (i,)
        for i, (x, y) in nodes.items()
        if box.min_x <= x <= box.max_x and box.min_y <= y <= box.max_y
    ]
    assert rows(store.read_box(box).select("id")) == sorted(expected)


def test_friend_alerts_use_surrogate_locations(spark, tables, tmp_path):
    latest_sql = f"""WITH {inputs_sql.TRACKED_REPORTS_CTE} SELECT floor(epoch(reported_at) / 3600)::BIGINT AS hour, user_id, x, y
        FROM tracked QUALIFY row_number() OVER (PARTITION BY hour, user_id ORDER BY reported_at DESC, id DESC) = 1"""
    locations = {
        (hour, user): (x, y) for hour, user, x, y in rows(run_sql(latest_sql, tables))
    }
    links = set(rows(run_sql("SELECT user_id, friend_id FROM friend_links", tables)))
    pois = brute.load(tables, "points")
    squares = brute.squares(locations, pois)

    def is_near(a, b):
        return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= 0.5

    actual = rows(
        surrogates.private_friend_alerts(
            spark, tables, radius2=0.5, output=str(tmp_path)
        )
    )
    pairs = [
        ((start.timestamp() // 3600, a), (start.timestamp() // 3600, b))
        for start, a, b, *_ in actual
    ]
    same_hour_pairs = (
        (a, b) for a, b in itertools.combinations(sorted(squares), 2) if a[0] == b[0]
    )
    assert (
        pairs
        == [(a, b) for a, b in same_hour_pairs if {(a[1], b[1]), (b[1], a[1])} <= links]
        != []
    )
    for (a, b), (*_, poi_a, poi_b, alert, truly_near) in zip(pairs, actual):
        assert poi_a in squares[a].candidates and poi_b in squares[b].candidates
        assert (alert, truly_near) == (
            is_near(pois[poi_a], pois[poi_b]),
            is_near(locations[a], locations[b]),
        )
    assert pq.read_table(tmp_path / "alerts").num_rows == sum(row[-2] for row in actual)
    counts = Counter(row[-2:] for row in actual)
    assert rows(pq.read_table(tmp_path / "score")) == [
        (counts[True, True], counts[False, True], counts[True, False])
    ]


def test_surrogates_are_resampled_only_when_candidates_change(spark, tables, tmp_path):
    users = brute.load(tables, "users")
    old_pois = brute.load(tables, "points")
    new_pois = {
        poi: (x, y)
        for poi, x, y in rows(
            run_sql(f"WITH {inputs_sql.MERGED_POIS_CTE} FROM new_points", tables)
        )
    }
    old_candidates, new_candidates = (
        {
            user: {poi: pois[poi] for poi in square.candidates}
            for user, square in brute.squares(users, pois).items()
        }
        for pois in (old_pois, new_pois)
    )
    actual = rows(
        surrogates.republish_after_poi_changes(spark, tables, output=str(tmp_path))
    )
    assert [row[:2] for row in actual] == [
        (u, old_candidates.get(u) != new_candidates[u]) for u in sorted(new_candidates)
    ]
    cloaked_points = {
        user: new_candidates[user][surrogate] for user, _, _, surrogate, _ in actual
    }
    neighbor_lists = brute.neighbors(cloaked_points, cloaked_points, 5)
    for user, resampled, old_id, new_id, neighbor_ids in actual:
        assert (
            old_id in old_candidates[user]
            and (resampled or old_id == new_id)
            and neighbor_ids == neighbor_lists[user]
        )
    assert rows(pq.read_table(tmp_path / "lookup")) == [
        (user, *location) for user, location in cloaked_points.items()
    ]

    assert (
        rows(
            surrogates.republish_after_poi_changes(spark, tables, output=str(tmp_path))
        )
        == actual
    )
    assert len(list((tmp_path / "lookup.history").iterdir())) == 1
