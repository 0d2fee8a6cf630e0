"""Nearest-neighbour and clustering jobs on true locations. Distances are planar unless given in km."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocloak.operators import clustering, knn, social
from geocloak.operators.ordering import order_by_id
from geocloak.plans.inputs import (
    NN,
    K,
    open_poi_catalogue,
    open_pois,
    resolve_output_folder,
    read_nodes,
    read_pois,
    read_users,
)
from geocloak.sources.results import write_results
from geocloak.sources.scratch import materialize
from geocloak.sources.tables import read_table

_USER = "query_id AS user_id"
_POI = "target_id AS poi_id"


def knn_query(
    spark: SparkSession,
    data_dir: str,
    *,
    x: float = 47.25,
    y: float = -31.5,
    nn: int = 50,
    store: str | None = None,
) -> DataFrame:
    """Finds the `nn` POIs nearest to a query point, by default the centre of the capital."""
    nearest = knn.knn_query(open_pois(spark, data_dir, store), x, y, nn)
    return nearest.selectExpr("rank", "id AS poi_id", "distance")


def knn_join(
    spark: SparkSession, data_dir: str, *, nn: int = NN, store: str | None = None
) -> DataFrame:
    """Finds each user's exact nearest POIs, breaking ties by lowest id."""
    return _find_nearest_pois(spark, data_dir, nn, store).selectExpr(
        _USER, "rank", _POI, "distance"
    )


def knn_join_all_ties(spark: SparkSession, data_dir: str, *, nn: int = NN) -> DataFrame:
    """Finds each user's nearest POIs, including all ties at the last rank."""
    return _find_nearest_pois(spark, data_dir, nn, ties="all").selectExpr(
        _USER, _POI, "rank", "distance"
    )


def knn_join_great_circle(
    spark: SparkSession, data_dir: str, *, nn: int = NN
) -> DataFrame:
    """Finds each user's nearest POIs by great-circle distance in km, handling the antimeridian and poles."""
    nearest = _find_nearest_pois(spark, data_dir, nn, metric="great_circle")
    return nearest.selectExpr(_USER, "rank", _POI, "distance AS km")


def nearby_pois_elsewhere(
    spark: SparkSession, data_dir: str, *, nn: int = NN
) -> DataFrame:
    """Finds each user's nearest POIs, then drops those at zero distance."""
    nonzero_neighbors = knn.drop_zero_distance(_find_nearest_pois(spark, data_dir, nn))
    return nonzero_neighbors.selectExpr(_USER, "rank", _POI, "distance")


def nearest_other_users(
    spark: SparkSession, data_dir: str, *, nn: int = NN
) -> DataFrame:
    """Builds the user neighbour table, excluding self-matches."""
    return knn.knn_self_join(read_users(spark, data_dir), nn, include_self=False)


def publish_neighbor_table(
    spark: SparkSession,
    data_dir: str,
    *,
    nn: int = NN,
    format: str = "csv",
    output: str | None = None,
) -> DataFrame:
    """Writes the true user neighbour table, including self-matches, to `<output>/neighbors`."""
    neighbors = knn.knn_self_join(read_users(spark, data_dir), nn)
    return write_results(
        neighbors, f"{resolve_output_folder(spark, output)}/neighbors", format
    )


def export_neighbor_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    nn: int = NN,
    format: str = "parquet",
    output: str | None = None,
) -> DataFrame:
    """Writes each user's ranked list of nearest other users to `<output>/lists`, sorted by user id."""
    neighbor_lists = materialize(knn.neighbor_lists(read_users(spark, data_dir), nn))
    return write_results(
        order_by_id(neighbor_lists, "user_id"),
        f"{resolve_output_folder(spark, output)}/lists",
        format,
    )


def approx_nearest_neighbors(
    spark: SparkSession, data_dir: str, *, nn: int = NN
) -> DataFrame:
    """Builds a low-cost approximate neighbour table of all nodes, with over 95% of rows as near as exact ones."""
    return knn.approximate_self_join(read_nodes(spark, data_dir), nn)


def reverse_neighbor_counts(
    spark: SparkSession, data_dir: str, *, nn: int = NN
) -> DataFrame:
    """Counts each user's reverse nearest neighbours, and how many of them are mutual."""
    return social.reverse_neighbor_counts(read_users(spark, data_dir), nn)


def users_within_radius(
    spark: SparkSession, data_dir: str, *, radius2: float = 1e-6
) -> DataFrame:
    """Counts the other users and the friends within squared distance `radius2` of each user."""
    friend_links = read_table(spark, data_dir, "friend_links")
    return social.count_users_and_friends_within_radius(
        read_users(spark, data_dir), friend_links, radius2
    )


def mutual_neighbor_groups(
    spark: SparkSession, data_dir: str, *, nn: int = NN
) -> DataFrame:
    """Groups users into the connected components of the mutual kNN graph."""
    return clustering.mutual_neighbor_groups(read_users(spark, data_dir), nn)


def poi_density_clusters(
    spark: SparkSession, data_dir: str, *, k: int = K, radius2: float = 2.5e-7
) -> DataFrame:
    """Clusters POIs by density to find areas where `k` POIs are close together, so cloaking loses little accuracy."""
    clusters = clustering.density_clusters(read_pois(spark, data_dir), radius2, k)
    return clusters.withColumnRenamed("id", "poi_id")


def _find_nearest_pois(
    spark: SparkSession,
    data_dir: str,
    nn: int,
    store: str | None = None,
    **options: str,
) -> DataFrame:
    return knn.knn_join(
        read_users(spark, data_dir),
        open_poi_catalogue(spark, data_dir, store),
        nn,
        **options,
    )
