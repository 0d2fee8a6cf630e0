"""End-to-end tests for the private search job, from a node file to published tables."""

import gzip
import math

import pytest

from geocloak import cli
from geocloak.plans import private_search
from geocloak.plans.private_search import SearchConfig, run_private_search
from geocloak.sources.results import read_results
from geocloak.sources.tables import read_table
from tests import brute
from tests.compare import rows


def test_private_neighbors_and_precision_match_brute_force(spark, tables, tmp_path):
    nodes = brute.load(tables, "usable")
    squares = brute.squares(brute.alone(nodes), nodes)
    actual = rows(
        private_search.private_nearest_neighbors(
            spark, tables, output=f"{tmp_path}/lists"
        )
    )

    cloaked_points = {user: nodes[surrogate] for user, *_, surrogate in actual}
    neighbor_lists = brute.neighbors(cloaked_points, cloaked_points, 5)
    assert [row[:3] for row in actual] == [
        (user, rank, neighbor)
        for user in sorted(squares)
        for rank, neighbor in enumerate(neighbor_lists[user], 1)
    ]
    for user, _, neighbor, distance, anchor_id, n_candidates, surrogate in actual:
        assert distance == pytest.approx(
            math.dist(cloaked_points[user], cloaked_points[neighbor])
        )
        assert (anchor_id, n_candidates) == (
            squares[user].anchor_id,
            len(squares[user].candidates),
        )
        assert surrogate in squares[user].candidates
    published = read_results(spark, f"{tmp_path}/lists/private_neighbors")
    assert rows(published) == sorted(
        (user, neighbor, distance) for user, _, neighbor, distance, *_ in actual
    )
    profile = rows(
        read_results(spark, f"{tmp_path}/lists/expansion_profile").select(
            "round", "pending"
        )
    )
    rounds = [square.rounds for square in squares.values()]
    assert profile == [
        (i, sum(n_rounds > i for n_rounds in rounds)) for i in range(max(rounds) + 1)
    ]

    # The scored run partitions its input differently, but must still sample the same surrogates.
    score = private_search.private_neighbor_precision(
        spark, tables, parts=3, output=f"{tmp_path}/scored"
    )
    hits = sum(brute.hits(nodes, cloaked_points, 5).values())
    n_expected = 5 * len(nodes)
    assert rows(score) == [
        (len(nodes), len(squares), n_expected, hits, pytest.approx(hits / n_expected))
    ]
    assert rows(read_results(spark, f"{tmp_path}/scored/private_neighbors")) == rows(
        published
    )
    assert (
        read_results(spark, f"{tmp_path}/scored/true_neighbors").count() == n_expected
    )


@pytest.mark.parametrize("name", ["k", "parts", "nn"])
def test_rejects_parameters_below_one(name):
    with pytest.raises(ValueError, match=name):
        SearchConfig(**{name: 0})


def test_rejects_k_above_poi_count(spark, tables, tmp_path):
    with pytest.raises(ValueError, match="number of POIs"):
        run_private_search(
            read_table(spark, tables, "nodes"),
            str(tmp_path),
            SearchConfig(k=30, p=10),
            seed=1,
        )


def test_cli_scores_csv_with_custom_columns(spark, tmp_path, capsys):
    positions = [
        (0, 0),
        (10, 1),
        (3, 9),
        (21, 20),
        (2, 1),
        (3, 2),
        (11, 4),
        (5, 8),
        (18, 16),
        (0, 1),
    ]
    with gzip.open(tmp_path / "nodes.csv.gz", "wt") as file:
        file.write("name,geom,id\n")
        file.writelines(
            f'"a,b",POINT({y} {x}),{i}\n' for i, (x, y) in enumerate(positions, 1)
        )

    common_args = [
        "--nodes",
        f"{tmp_path}/nodes.csv.gz",
        "--output",
        f"{tmp_path}/out",
        "--seed",
        "5",
    ]
    assert cli.main(["search", "4", "1", "9", "2", "4", *common_args]) == 0
    assert "precision" in capsys.readouterr().out
    assert rows(read_results(spark, f"{tmp_path}/out/score")) == [
        (4, 1, 9, 2, 4, 4, 4, 16, 16, 1.0, 1.0)
    ]

    assert cli.main(["search", "4", "10", "9", "2", "4", *common_args]) == 1
    assert "number of POIs (9)" in capsys.readouterr().err


def test_cli_runs_job_with_options(spark, tables, tmp_path, capsys):
    common_args = ["--data", tables, "--output", str(tmp_path)]
    assert cli.main(["run", "knn_query", "--set", "nn=3", *common_args]) == 0
    assert read_results(spark, f"{tmp_path}/result").count() == 3
    assert cli.main(["run", "knn_query", "--set", "colour=red", *common_args]) == 1
    assert cli.main(["run", "knn_query", "--set", "nn=many", *common_args]) == 1
    assert (
        cli.main(
            [
                "run",
                "knn_query",
                "--data",
                f"{tmp_path}/absent",
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert cli.main(["run", "assign_surrogates", *common_args]) == 1
    assert "secret seed" in capsys.readouterr().err
    assert cli.main(["list"]) == 0
    assert "stream_square_exits" in capsys.readouterr().out


def test_cli_stores_and_queries_catalogue(spark, tables, tmp_path):
    store = f"{tmp_path}/catalogue"
    query_args = ["--data", f"{tmp_path}/absent", "--output", f"{tmp_path}/out"]
    assert (
        cli.main(["run", "store_poi_catalogue", "--data", tables, "--output", store])
        == 0
    )
    assert (
        cli.main(
            [
                "run",
                "knn_query",
                "--set",
                f"store={store}",
                "--set",
                "nn=3",
                *query_args,
            ]
        )
        == 0
    )
    assert read_results(spark, f"{tmp_path}/out/result").count() == 3
