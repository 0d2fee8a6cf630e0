"""Operators on the friend graph and the nearest-neighbour graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.functions.geometry import squared_distance
from geocloak.operators.geometry import haversine_distances
from geocloak.operators.knn import knn_self_join
from geocloak.operators.ordering import first_per_group
from geocloak.operators.ranges import count_within_radius
from geocloak.operators.skew import HotKeys, salted_join
from geocloak.sources.scratch import materialize


def friend_distances(links: DataFrame, users: DataFrame) -> DataFrame:
    """Return each distinct link between `users` with its planar `distance`, squared distance `d2` and haversine `km`."""
    pairs = links.select("user_id", "friend_id").distinct()
    user_positions, friend_positions = (
        users.selectExpr(f"id AS {id_col}", "x", "y")
        for id_col in ("user_id", "friend_id")
    )
    with_positions = HotKeys(links, "user_id").join(pairs, user_positions)
    distances = haversine_distances(
        with_positions, friend_positions, "friend_id", hot=HotKeys(links, "friend_id")
    )
    d2 = squared_distance("x", "y", "other_x", "other_y").alias("d2")
    return distances.select("user_id", "friend_id", "km", "distance", d2)


def nearest_friends(users: DataFrame, links: DataFrame, nn: int) -> DataFrame:
    """Add each user's friend count among the other users (`n_friends`) and `nn` nearest friends (`friend_ids`)."""
    pairs = friend_distances(links.filter("user_id != friend_id"), users)
    pairs = materialize(pairs.selectExpr("user_id AS id", "friend_id", "d2"))
    friend_counts = pairs.groupBy("id").count()
    friend_lists = (
        first_per_group(pairs, ["id"], ["d2", "friend_id"], nn)
        .groupBy("id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, friend_id))).friend_id AS nearest"
            )
        )
    )
    return users.join(friend_counts.join(friend_lists, "id"), "id", "left").selectExpr(
        *users.columns,
        "coalesce(count, 0) AS n_friends",
        "coalesce(nearest, array()) AS friend_ids",
    )


def count_users_and_friends_within_radius(
    users: DataFrame, links: DataFrame, radius2: float
) -> DataFrame:
    """Count each user's nearby other users (`n_users`) and friends (`n_friends`) within squared radius `radius2`."""
    user_counts = count_within_radius(users.select("id", "x", "y"), users, radius2)
    nearby_friends = friend_distances(
        links.filter("user_id != friend_id"), users
    ).filter(F.col("d2") <= radius2)
    return (
        user_counts.selectExpr("id AS user_id", "n_points - 1 AS n_users")
        .join(nearby_friends.groupBy("user_id").count(), "user_id", "left")
        .selectExpr("user_id", "n_users", "coalesce(count, 0) AS n_friends")
    )


def mutual_friends(links: DataFrame) -> DataFrame:
    """Return the pairs linked in both directions, once each with `user_id` < `friend_id`."""
    pair_key = F.least("user_id", "friend_id").alias("low"), F.greatest(
        "user_id", "friend_id"
    ).alias("high")
    is_mutual = F.expr(
        "any(user_id < friend_id) AND any(user_id > friend_id) AS mutual"
    )
    return (
        links.groupBy(*pair_key)
        .agg(is_mutual)
        .filter("mutual")
        .selectExpr("low AS user_id", "high AS friend_id")
    )


def join_friends_by_period(
    links: DataFrame, user_periods: DataFrame, period_col: str
) -> DataFrame:
    """Join the rows of mutual friends on `period_col`, returning them as the structs `own` and `friend`.

    `user_periods` must have one row per `user_id` and period. It is read twice.
    """
    pairs = materialize(mutual_friends(links))
    row_struct = F.struct(*user_periods.columns)
    user_rows = materialize(
        salted_join(
            pairs,
            user_periods.select("user_id", period_col, row_struct.alias("own")),
            "user_id",
        )
    )
    friend_rows = user_periods.select(
        F.col("user_id").alias("friend_id"), period_col, row_struct.alias("friend")
    )
    return salted_join(user_rows, friend_rows, ["friend_id", period_col])


def neighbor_links(users: DataFrame, nn: int) -> DataFrame:
    """Return one edge `src` < `dst` per pair in which either user is among the other's `nn` nearest neighbours.

    Self-matches are excluded. `lists_dst` is true if `dst` is a neighbour of `src`, and `lists_src` if the
    reverse holds. `x`, `y` is a position near the pair.
    """
    user_positions = users.selectExpr("id", "x", "y", "x AS user_x", "y AS user_y")
    return (
        knn_self_join(user_positions, nn, include_self=False)
        .groupBy(
            F.least("user_id", "nearest_neighbor_id").alias("src"),
            F.greatest("user_id", "nearest_neighbor_id").alias("dst"),
        )
        .agg(
            F.expr("any(user_id < nearest_neighbor_id) AS lists_dst"),
            F.expr("any(user_id > nearest_neighbor_id) AS lists_src"),
            F.min("user_x").alias("x"),
            F.min("user_y").alias("y"),
        )
    )


def reverse_neighbor_counts(users: DataFrame, nn: int) -> DataFrame:
    """Count each user's reverse nearest neighbours (`listed_by`) and how many of them are mutual (`n_mutual`)."""
    endpoints = neighbor_links(users, nn).selectExpr(
        "stack(2, src, lists_src, dst, lists_dst) AS (user_id, listed)",
        "lists_src AND lists_dst AS mutual",
    )
    all_users = users.selectExpr("id AS user_id", "false AS listed", "false AS mutual")
    return (
        endpoints.unionByName(all_users)
        .groupBy("user_id")
        .agg(
            F.count_if("listed").alias("listed_by"),
            F.count_if("mutual").alias("n_mutual"),
        )
    )
