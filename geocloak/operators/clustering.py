"""Spatial clustering of points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocloak.functions.curve import with_hilbert_key
from geocloak.operators.components import connected_components
from geocloak.operators.ordering import with_position
from geocloak.operators.places import Places
from geocloak.operators.skew import salted_join
from geocloak.operators.social import neighbor_links
from geocloak.sources.scratch import materialize
from geocloak.spatial.index import PointIndex
from geocloak.spatial.shapes import Balls, Wedges


def mutual_neighbor_groups(users: DataFrame, nn: int) -> DataFrame:
    """Group users by connected component of the mutual `nn`-nearest-neighbour graph.

    Returns `user_id`, the group's lowest id as `group_id`, and `group_size`.
    """
    components = connected_components(
        neighbor_links(users, nn).filter("lists_src AND lists_dst")
    )
    members = users.join(components, "id", "left")
    members = materialize(
        members.selectExpr("id AS user_id", "coalesce(component, id) AS group_id")
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return salted_join(members, group_sizes, "group_id").select(
        "user_id", "group_id", "group_size"
    )


def density_clusters(points: DataFrame, radius2: float, min_points: int) -> DataFrame:
    """Run exact DBSCAN using only a few edges per location, regardless of point density.

    Points are neighbours at a squared distance of at most `radius2`. A point `is_core` if it has at least
    `min_points` neighbours, itself included. `cluster_id` is the lowest id in a connected component of
    core points. A non-core point takes the lowest cluster id among its core neighbours, or null if it has none.
    """
    locations = materialize(_find_core_locations(Places(points), radius2, min_points))
    clusters = materialize(
        connected_components(_build_core_edges(locations.filter("is_core"), radius2))
    )
    labelled = (
        locations.select("x", "y", "is_core", F.explode("sources").alias("source"))
        .join(clusters.withColumnRenamed("id", "source"), "source")
        .groupBy("x", "y", "is_core")
        .agg(F.min("component").alias("cluster_id"))
    )
    return salted_join(points, labelled, ["x", "y"], "left").selectExpr(
        "id", "coalesce(is_core, false) AS is_core", "cluster_id"
    )


def _find_core_locations(places: Places, radius2: float, min_points: int) -> DataFrame:
    """Add `is_core` and `sources`, the ids of the locations from which each location may inherit a cluster.

    The search stops at `min_points`. If it finds fewer, it has found every location within the radius.
    """
    probes = places.index.points.select("id", "x", "y")
    probes = probes.withColumns(
        {"need": F.lit(min_points), "limit": F.lit(float(radius2))}
    )
    return (
        places.index.pairs(probes, Balls, ["id", "x", "y"], ["id", "weight"])
        .groupBy("id", "x", "y")
        .agg(
            (F.sum("point_weight") >= min_points).alias("is_core"),
            F.collect_list("point_id").alias("sources"),
        )
        .withColumn("sources", F.expr("if(is_core, array(id), sources)"))
    )


def _build_core_edges(core_locations: DataFrame, radius2: float) -> DataFrame:
    """Link each core location to itself and to its nearest core neighbour in each of four wedges.

    These edges give the same components as all pairs within the radius would. If b is a neighbour of a in one
    of a's wedges, then the nearest location in that wedge is nearer to b than a is, so by induction a path reaches b.
    """
    index = PointIndex(core_locations.select("id", "x", "y"))
    probes = index.points.selectExpr(
        "id AS src", "x", "y", "explode(sequence(0, 3)) AS wedge"
    )
    probes = probes.withColumns({"need": F.lit(1), "limit": F.lit(float(radius2))})
    pairs = index.pairs(probes, Wedges, ["src", "x", "y", "wedge"], ["id"])
    return pairs.filter("src != point_id OR wedge = 0").selectExpr(
        "src", "point_id AS dst", "x", "y"
    )


def cloaking_groups(users: DataFrame, k: int) -> DataFrame:
    """Partition users into compact groups of `k` to 2k - 1. The result is empty if there are fewer than `k` users.

    Users are sorted along a Hilbert curve and split into consecutive groups of `k`; the last takes the remainder.
    Returns `user_id`, the lowest id as `group_id`, `group_size`, `center_x` and `center_y`.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    keyed = with_hilbert_key(users.select("id", "x", "y"))
    ranked, n_users = with_position(keyed, ["key", "x", "y", "id"])
    group_window = Window.partitionBy(
        F.expr(f"least(position div {k:d}, {n_users // k - 1:d})")
    )

    def center(axis: str):
        # Clamp to the group's range so that rounding error cannot shift the mean of identical coordinates.
        mean = F.greatest(
            F.avg(axis).over(group_window), F.min(axis).over(group_window)
        )
        return F.least(mean, F.max(axis).over(group_window)).alias(f"center_{axis}")

    return ranked.filter(F.lit(n_users >= k)).select(
        F.col("id").alias("user_id"),
        F.min("id").over(group_window).alias("group_id"),
        F.count("*").over(group_window).alias("group_size"),
        center("x"),
        center("y"),
    )
