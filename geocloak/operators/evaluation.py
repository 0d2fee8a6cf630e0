"""Evaluate a privacy method's nearest neighbours against the ground truth. Pairs are directed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.operators.knn import to_neighbor_table, knn_join, nearest_locations
from geocloak.operators.places import Places
from geocloak.operators.skew import salted_join
from geocloak.sources.scratch import materialize

PAIR_KEY_COLUMNS = ["user_id", "nearest_neighbor_id"]


def match_neighbors(predicted: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return the rows of the neighbour table `predicted` whose pair is in `ground_truth`, at any rank."""
    # Force a sort-merge join: the tables are the same size, so a broadcast never helps, however well one compresses.
    return predicted.join(ground_truth.hint("merge"), PAIR_KEY_COLUMNS, "left_semi")


def neighbor_precision(
    predicted: DataFrame, ground_truth: DataFrame, n_users: int, nn: int
) -> DataFrame:
    """Return one row with the `expected` pair count (n_users * nn), `hits` and `precision` as a float."""
    return (
        match_neighbors(predicted, ground_truth)
        .selectExpr(f"{n_users * nn:d}L AS expected", "count(*) AS hits")
        .selectExpr("*", "float(try_divide(hits, expected)) AS precision")
    )


def compare_neighbors(
    predicted: DataFrame, ground_truth: DataFrame, n_users: int, nn: int
) -> DataFrame:
    """Return one row with `hits`, `ground_total`, `expected`, `precision` and `recall`."""
    flagged = ground_truth.join(
        predicted.selectExpr(*PAIR_KEY_COLUMNS, "true AS found"),
        PAIR_KEY_COLUMNS,
        "left",
    )
    return with_precision_recall(
        flagged.selectExpr(
            "count(found) AS hits",
            "count(*) AS ground_total",
            f"{n_users * nn:d}L AS expected",
        )
    )


def with_precision_recall(counts: DataFrame) -> DataFrame:
    """Add `precision` and `recall`, computed from `hits`, `expected` and `ground_total`; null if undefined."""
    return counts.selectExpr(
        "*",
        "try_divide(hits, expected) AS precision",
        "try_divide(hits, ground_total) AS recall",
    )


def aggregate_scores(user_scores: DataFrame, nn: int) -> DataFrame:
    """Aggregate per-user `hits` and `ground_size` into one row with precision and recall."""
    return with_precision_recall(
        user_scores.selectExpr(
            "count(*) AS n_users",
            "coalesce(sum(hits), 0) AS hits",
            "coalesce(sum(ground_size), 0) AS ground_total",
            f"count(*) * {nn:d} AS expected",
        )
    )


def neighbor_ranks(
    point_tables: Mapping[str, DataFrame], nn: int, asking: DataFrame | None = None
) -> DataFrame:
    """Find the `nn` nearest neighbours in several sets of user positions with a single kNN join.

    `point_tables` maps names to point tables. Returns one row per `user_id` and `nearest_neighbor_id`
    found in any of them, and a column per name with the pair's rank in that table, or null. If `asking`
    is given, only the users with those ids are queried, but all users remain candidate neighbours.
    """
    all_points = reduce(
        DataFrame.unionByName,
        (
            points.selectExpr("id", "x", "y", f"{i} AS layout")
            for i, points in enumerate(point_tables.values())
        ),
    )
    queries = (
        all_points if asking is None else all_points.join(asking, "id", "left_semi")
    )
    rank_columns = [
        F.expr(f"max(if(layout = {i}, rank, NULL))").alias(name)
        for i, name in enumerate(point_tables)
    ]
    neighbors = to_neighbor_table(
        knn_join(queries, all_points, nn, within="layout"), "layout"
    )
    return neighbors.groupBy(*PAIR_KEY_COLUMNS).agg(*rank_columns)


def hits_per_user(
    users: DataFrame, moved_users: DataFrame, nn: int, asking: DataFrame | None = None
) -> DataFrame:
    """Count `hits` per `user_id`: how many of the `nn` nearest neighbours are preserved in `moved_users`."""
    ranks = neighbor_ranks({"true_rank": users, "moved_rank": moved_users}, nn, asking)
    return ranks.groupBy("user_id").agg(F.expr("count(true_rank, moved_rank) AS hits"))


def tie_inclusive_radius(users: DataFrame, nn: int) -> DataFrame:
    """Return the size and squared radius of each user's `nn` nearest neighbours, including ties.

    The neighbours of `user_id` are the `ground_size` users within the squared distance `reach2`.
    They are never expanded into individual rows.
    """
    users = users.select("id", "x", "y")
    return (
        nearest_locations(users, Places(users), nn)
        .groupBy(F.col("query_id").alias("user_id"))
        .agg(F.sum("point_weight").alias("ground_size"), F.max("d2").alias("reach2"))
    )


def tie_inclusive_hits(surrogates: DataFrame, nn: int) -> DataFrame:
    """Add `ground_size` and `hits`, keeping ties at rank `nn` in both the true and surrogate neighbour lists.

    These lists grow quadratically with the number of users at one location, so they are compared per
    *cohort*: a group of users who share both their true and their surrogate location.
    """
    cohort_key = ["x", "y", "surrogate_x", "surrogate_y"]
    cohorts = materialize(
        surrogates.groupBy(*cohort_key).agg(
            F.min("id").alias("id"), F.count("*").alias("size")
        )
    )

    def find_neighbor_locations(x: str, y: str) -> DataFrame:
        point_columns = ["id", f"{x} AS x", f"{y} AS y"]
        nearest = nearest_locations(
            cohorts.selectExpr(*point_columns),
            Places(surrogates.selectExpr(*point_columns)),
            nn,
        )
        return nearest.selectExpr(
            "query_id", f"point_x AS {x}", f"point_y AS {y}", "point_weight"
        )

    true_neighbors = find_neighbor_locations("x", "y").selectExpr(
        "query_id",
        "x",
        "y",
        "sum(point_weight) OVER (PARTITION BY query_id) AS ground_size",
    )
    # Each list has about nn locations, so the join yields about nn^2 candidate cohorts per query.
    scores = (
        true_neighbors.join(
            find_neighbor_locations("surrogate_x", "surrogate_y"), "query_id"
        )
        .join(cohorts.drop("id"), cohort_key)
        .groupBy(F.col("query_id").alias("id"), "ground_size")
        .agg(F.sum("size").alias("hits"))
    )
    return salted_join(
        surrogates, cohorts.join(scores, "id").drop("id", "size"), cohort_key
    )
