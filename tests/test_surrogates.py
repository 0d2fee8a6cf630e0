"""Check randomized jobs against brute-force results computed from the surrogates they sampled."""

import math
from collections import defaultdict

import pytest

from geocloak.plans import studies, surrogates
from geocloak.plans.squares_sql import K_ANONYMOUS_SQUARES
from geocloak.sources.results import read_results
from tests import brute
from tests.compare import rows, run_sql


@pytest.fixture(scope="module")
def users(awkward_dir):
    return brute.load(awkward_dir, "users")


@pytest.fixture(scope="module")
def pois(awkward_dir):
    return brute.load(awkward_dir, "points")


@pytest.fixture(scope="module")
def drawn(spark, tables) -> dict[int, int]:
    """Map each account ID to its surrogate ID. All jobs with the same k and seed share this mapping."""
    return dict(
        rows(
            surrogates.cloak_accounts(spark, tables, 10, 5).select("id", "surrogate_id")
        )
    )


@pytest.fixture(scope="module")
def moved(drawn, pois):
    return {user: pois[surrogate] for user, surrogate in drawn.items()}


def test_lookup_contains_exactly_one_candidate_per_user(
    spark, tables, tmp_path, users, pois, drawn
):
    squares = brute.squares(users, pois)
    assert all(drawn[user] in square.candidates for user, square in squares.items())
    assert rows(surrogates.assign_surrogates(spark, tables, output=str(tmp_path))) == [
        (
            user,
            square.anchor_id,
            len(square.candidates),
            drawn[user],
            *pois[drawn[user]],
        )
        for user, square in sorted(squares.items())
    ]
    lookup_df = read_results(spark, f"{tmp_path}/lookup")
    assert rows(lookup_df) == [(user, *pois[drawn[user]]) for user in sorted(users)]


def test_personal_lookup_uses_per_user_k_level(spark, tables, users, pois):
    actual = {
        user: (x, y)
        for user, x, y in rows(surrogates.personal_surrogate_lookup(spark, tables))
    }
    for user, level in rows(run_sql("SELECT user_id, k_level FROM app_users", tables)):
        k = level if level and level > 0 else 10
        if user in users and k <= len(pois):
            candidates = brute.squares({user: users[user]}, pois, k)[user].candidates
            assert actual.pop(user) in {pois[poi] for poi in candidates}
    assert not actual


def test_map_layers_preserve_exact_geometry(spark, tables, users, pois, moved):
    actual = {
        (user, layer): [
            tuple(map(float, pair.split()))[::-1]
            for pair in geom.strip("POINTLYG()").split(",")
        ]
        for user, layer, geom in rows(surrogates.cloaking_map_layers(spark, tables))
    }
    expected = {}
    for user, anchor, _, _, south, west, north, east in rows(
        run_sql(K_ANONYMOUS_SQUARES, tables)
    ):
        expected[user, "position"], expected[user, "anchor"] = [users[user]], [
            pois[anchor]
        ]
        expected[user, "square"] = [
            (south, west),
            (south, east),
            (north, east),
            (north, west),
            (south, west),
        ]
        expected[user, "surrogate"] = [moved[user]]
    assert actual == expected


def test_nearest_friends(spark, tables, drawn, moved):
    friends = defaultdict(dict)
    for user, friend in rows(
        run_sql("SELECT user_id, friend_id FROM friend_links", tables)
    ):
        if friend in moved and friend != user:
            friends[user][friend] = moved[friend]

    def get_nearest_friends(user):
        return (
            brute.neighbors({user: moved[user]}, friends[user], 5)[user]
            if friends[user]
            else []
        )

    expected = [
        (user, drawn[user], len(friends[user]), get_nearest_friends(user))
        for user in sorted(moved)
    ]
    assert rows(surrogates.private_nearest_friends(spark, tables)) == expected


def test_poi_search_measures_detour_from_true_position(
    spark, tables, users, pois, drawn, moved
):
    pharmacy_rows = rows(
        run_sql("SELECT poi_id FROM pois WHERE category = 'pharmacy'", tables)
    )
    targets = {poi: pois[poi] for (poi,) in pharmacy_rows if poi in pois}
    search_results = [
        brute.neighbors(origins, targets, 1) for origins in (users, moved)
    ]

    def iter_pois_and_distances(user):
        for [poi] in (neighbors[user] for neighbors in search_results):
            yield from (poi, pytest.approx(math.dist(users[user], pois[poi])))

    expected = [
        (user, drawn[user], *iter_pois_and_distances(user)) for user in sorted(users)
    ]
    assert rows(surrogates.private_poi_search(spark, tables)) == expected


def test_matched_pairs(spark, tables, users, drawn, moved):
    true_neighbors = brute.neighbors(users, users, 5)
    private_neighbors = brute.neighbors(moved, moved, 5)
    assert rows(studies.match_neighbors(spark, tables)) == [
        (user, rank, neighbor, drawn[user], neighbor in private_neighbors[user])
        for user in sorted(users)
        for rank, neighbor in enumerate(true_neighbors[user], 1)
    ]


def test_account_precision(spark, tables, users, moved):
    hits = sum(brute.hits(users, moved, 5).values())
    n_pairs = 5 * len(users)
    score_df = studies.account_precision(spark, tables)
    assert rows(score_df) == [(n_pairs, hits, pytest.approx(hits / n_pairs))]


def test_precision_without_self(spark, tables, users, moved):
    def get_neighbor_pairs(points):
        neighbors = brute.neighbors(points, points, 6)
        return {
            (user, v)
            for user in points
            for v in [v for v in neighbors[user] if v != user][:5]
        }

    hits = len(get_neighbor_pairs(users) & get_neighbor_pairs(moved))
    n_pairs = 5 * len(users)
    expected = (hits, n_pairs, n_pairs, hits / n_pairs, hits / n_pairs)
    assert rows(studies.precision_without_self(spark, tables)) == [expected]


def test_precision_by_area(spark, tables, users, moved):
    hits, expected = brute.hits(users, moved, 5), []
    for area, _, south, west, north, east in rows(
        run_sql("FROM service_areas", tables)
    ):
        scores = [
            hits[user]
            for user, (x, y) in users.items()
            if south < x < north and west < y < east
        ]
        expected.append(
            (
                area,
                len(scores),
                sum(scores),
                sum(scores) / (5 * len(scores)) if scores else None,
            )
        )
    assert rows(studies.precision_by_area(spark, tables)) == expected


def test_sampled_precision_searches_among_all_users(
    spark, tables, tmp_path, users, moved
):
    [score] = rows(
        studies.approx_precision_from_sample(spark, tables, output=str(tmp_path))
    )
    sample = dict(rows(read_results(spark, f"{tmp_path}/sample")))
    assert sample.items() <= brute.hits(users, moved, 5).items()
    hits = sum(sample.values())
    sample_size = math.ceil(len(users) / 10)
    assert (
        score == (len(users), sample_size, hits, hits / (5 * sample_size))
        and len(sample) == sample_size
    )


def test_random_offsets(spark, tables, users):
    actual = rows(studies.random_offset_precision(spark, tables))
    shifted = {user: (x, y) for user, x, y, *_ in actual}
    assert [math.dist(users[user], shifted[user]) for user in users] == pytest.approx(
        [0.001] * len(users)
    )
    quadrants = [
        2 * (x > users[user][0]) + (y > users[user][1])
        for user, (x, y) in shifted.items()
    ]
    brute.assert_uniform(quadrants, range(4))
    hits = brute.hits(users, shifted, 5)
    assert [row[3:] for row in actual] == [
        (hits[user], hits[user] / 5) for user in sorted(users)
    ]


def test_study_compares_neighbor_lists_including_ties(spark, tables, tmp_path, pois):
    actual = rows(
        studies.sampled_user_study(spark, tables, n=300, output=str(tmp_path))
    )
    true_coords, surrogate_coords = (
        {row[0]: pois[row[column]] for row in actual} for column in (1, 2)
    )
    squares = brute.squares(true_coords, pois, with_edges=True)
    assert all(
        surrogate in squares[user].candidates for user, _, surrogate, *_ in actual
    )

    hits = brute.hits(true_coords, surrogate_coords, 5, all_ties=True)
    true_neighbors = brute.neighbors(true_coords, true_coords, 5, all_ties=True)
    assert [(row[0], *row[3:]) for row in actual] == [
        (u, hits[u], len(true_neighbors[u])) for u in range(300)
    ]
    total_hits = sum(hits.values())
    n_pairs = sum(map(len, true_neighbors.values()))
    score_df = read_results(spark, f"{tmp_path}/score")
    assert rows(score_df) == [
        (300, total_hits, n_pairs, 1500, total_hits / 1500, total_hits / n_pairs)
    ]


def test_precision_by_k_and_neighbor_count(spark, tables, tmp_path, users, pois):
    precision_df = studies.precision_by_k_and_nn(
        spark, tables, levels=(5, 50, 9999), output=str(tmp_path)
    )
    assignments = rows(
        read_results(spark, f"{tmp_path}/surrogates").select(
            "k", "user_id", "surrogate_id"
        )
    )
    expected = []
    for k in (5, 50):
        squares, surrogate_ids = brute.squares(users, pois, k), {
            u: s for level, u, s in assignments if level == k
        }
        assert all(surrogate_ids[user] in squares[user].candidates for user in users)
        mean_candidates = pytest.approx(
            sum(len(square.candidates) for square in squares.values()) / len(users)
        )
        for nn in (5, 10, 20):
            hits = sum(
                brute.hits(
                    users, {user: pois[poi] for user, poi in surrogate_ids.items()}, nn
                ).values()
            )
            expected.append(
                (k, nn, len(users), mean_candidates, hits, hits / (nn * len(users)))
            )
    assert rows(precision_df) == expected + [
        (9999, nn, 0, None, 0, None) for nn in (5, 10, 20)
    ]


def test_precision_by_population(spark, tables, tmp_path):
    actual = rows(studies.precision_by_population(spark, tables, output=str(tmp_path)))
    assignments = read_results(spark, f"{tmp_path}/surrogates")
    assignments = rows(
        assignments.select("user_pct", "poi_pct", "user_id", "surrogate_id")
    )
    nodes = sorted(brute.load(tables, "usable").items())
    assert [row[:2] for row in actual] == [(5, 50), (5, 100), (25, 50), (25, 100)]
    for row in actual:
        user_subset, poi_subset = (
            dict(nodes[: math.ceil(len(nodes) * percent / 100)]) for percent in row[:2]
        )
        squares = brute.squares(
            {
                u: coords
                for u, coords in brute.alone(poi_subset).items()
                if u in user_subset
            },
            poi_subset,
        )
        surrogate_ids = dict(
            assignment[2:] for assignment in assignments if assignment[:2] == row[:2]
        )
        assert surrogate_ids.keys() == squares.keys()
        assert all(surrogate_ids[user] in squares[user].candidates for user in squares)
        hits = sum(
            brute.hits(
                user_subset,
                {user: poi_subset[poi] for user, poi in surrogate_ids.items()},
                5,
            ).values()
        )
        assert row[2:] == (
            len(user_subset),
            len(poi_subset),
            len(squares),
            hits / (5 * len(user_subset)),
        )
