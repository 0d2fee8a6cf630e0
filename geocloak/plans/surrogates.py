"""Jobs that assign surrogate locations to accounts and run location queries against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.functions.geometry import planar_distance, squared_distance
from geocloak.functions.times import utc_hour_start
from geocloak.functions.wkt import box_to_wkt, point_to_wkt
from geocloak.maintenance.catalogue import PoiCatalogue
from geocloak.maintenance.surrogates import PublishedSurrogates
from geocloak.operators import anonymity, social
from geocloak.operators.knn import knn_join
from geocloak.operators.reports import latest_positions
from geocloak.plans.inputs import (
    NN,
    SEED,
    K,
    resolve_output_folder,
    read_pois,
    read_users,
    read_users_with_levels,
)
from geocloak.sources.results import write_results
from geocloak.sources.scratch import materialize
from geocloak.sources.tables import read_table


def cloak_accounts(spark: SparkSession, data_dir: str, k: int, seed: int) -> DataFrame:
    """Return the true position, anchor and surrogate of every account that has a cloaking square."""
    cloaked = anonymity.assign_surrogates(
        read_users(spark, data_dir), read_pois(spark, data_dir), k, seed
    )
    return materialize(cloaked.drop(*anonymity.SQUARE, "n_at_position"))


def publish_surrogates(
    spark: SparkSession, data_dir: str, output: str, k: int, seed: int
) -> DataFrame:
    """Publish the lookup table to `<output>/lookup` and return the surrogate assignments with audit columns.

    The lookup contains only `user_id` and the surrogate's `x` and `y`. It is deterministic for a given seed.
    """
    assignments = cloak_accounts(spark, data_dir, k, seed).selectExpr(
        "id AS user_id",
        "anchor_id",
        "n_candidates",
        "surrogate_id",
        "surrogate_x AS x",
        "surrogate_y AS y",
    )
    write_results(assignments.select("user_id", "x", "y"), f"{output}/lookup")
    return assignments


def assign_surrogates(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = K,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Replace each account's position with a random POI from its cloaking square and publish the lookup."""
    return publish_surrogates(
        spark, data_dir, resolve_output_folder(spark, output), k, seed
    )


def republish_after_poi_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = K,
    nn: int = NN,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the published surrogates and neighbour lists from the POI change feed.

    Only users whose candidates changed are resampled and flagged as `redrawn`. Returns each user's old and new
    surrogate and their new neighbours. The tables are written to `<output>/lookup` and `<output>/neighbors`.
    """
    output = resolve_output_folder(spark, output)
    published = PublishedSurrogates(
        spark, output, read_users(spark, data_dir), k, nn, seed
    )
    published.build(read_pois(spark, data_dir))

    catalogue = PoiCatalogue(spark, f"{output}/catalogue")
    catalogue.load(read_table(spark, data_dir, "pois"))
    catalogue.merge(read_table(spark, data_dir, "poi_changes"))
    published.follow(catalogue)

    ranked_ids = F.expr(
        "sort_array(collect_list(struct(rank, nearest_neighbor_id))).nearest_neighbor_id"
    )
    neighbors = (
        published.neighbors()
        .groupBy(F.col("user_id").alias("id"))
        .agg(ranked_ids.alias("neighbor_ids"))
    )
    joined = (
        published.draws.read()
        .alias("new")
        .join(published.draws.read(before=1).alias("old"), "id", "left")
    )
    return joined.join(neighbors, "id").selectExpr(
        "id AS user_id",
        "NOT old.fingerprint <=> new.fingerprint AS redrawn",
        "old.surrogate_id AS old_surrogate_id",
        "new.surrogate_id AS new_surrogate_id",
        "neighbor_ids",
    )


def private_friend_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = K,
    radius2: float = 2.5e-5,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Flag mutual friends whose surrogates are near in the same UTC hour, with `truly_near` as ground truth.

    Two points are near if their squared distance is at most `radius2`. Alerts are written to `<output>/alerts`,
    and the true positive, false negative and false positive counts to `<output>/score`.
    """
    output = resolve_output_folder(spark, output)
    reports = read_table(spark, data_dir, "location_reports")
    hourly = latest_positions(
        reports.withColumn("hour_start", utc_hour_start("reported_at")), "hour_start"
    )
    hourly = hourly.selectExpr("report_id AS id", "x", "y", "user_id", "hour_start")
    cloaked = anonymity.assign_surrogates(hourly, read_pois(spark, data_dir), k, seed)
    positions = materialize(
        cloaked.select(
            *hourly.columns[1:], "surrogate_id", "surrogate_x", "surrogate_y"
        )
    )

    def is_near(prefix: str):
        return (
            squared_distance(
                *(
                    f"{side}.{prefix}{axis}"
                    for side in ("own", "friend")
                    for axis in "xy"
                )
            )
            <= radius2
        )

    key_cols = ["hour_start", "user_id", "friend_id"]
    pairs = materialize(
        social.join_friends_by_period(
            read_table(spark, data_dir, "friend_links"), positions, "hour_start"
        ).select(
            *key_cols,
            F.col("own.surrogate_id").alias("user_surrogate_id"),
            F.col("friend.surrogate_id").alias("friend_surrogate_id"),
            is_near("surrogate_").alias("alert"),
            is_near("").alias("truly_near"),
        )
    )
    write_results(pairs.filter("alert").select(*key_cols), f"{output}/alerts")
    metrics = pairs.selectExpr(
        "count_if(alert AND truly_near) AS n_right",
        "count_if(NOT alert AND truly_near) AS n_lost",
        "count_if(alert AND NOT truly_near) AS n_invented",
    )
    write_results(metrics, f"{output}/score")
    return pairs


def personal_surrogate_lookup(
    spark: SparkSession, data_dir: str, *, default_k: int = K, seed: int = SEED
) -> DataFrame:
    """Return each account's surrogate location at its chosen anonymity level, if that level can be satisfied."""
    users = read_users_with_levels(spark, data_dir, default_k)
    cloaked = anonymity.assign_surrogates(users, read_pois(spark, data_dir), "k", seed)
    return anonymity.surrogate_lookup(cloaked).withColumnRenamed("id", "user_id")


def cloaking_map_layers(
    spark: SparkSession, data_dir: str, *, k: int = K, seed: int = SEED
) -> DataFrame:
    """Return each user's position, anchor, cloaking square and surrogate as WKT for inspection in a GIS tool.

    The result contains true positions and must not be published.
    """
    cloaked = anonymity.assign_surrogates(
        read_users(spark, data_dir), read_pois(spark, data_dir), k, seed
    )
    layers = {
        "position": point_to_wkt("x", "y"),
        "anchor": point_to_wkt("cx", "cy"),
        "square": box_to_wkt(),
        "surrogate": point_to_wkt("surrogate_x", "surrogate_y"),
    }
    geometries = (
        anonymity.with_bounds(cloaked)
        .withColumns(layers)
        .withColumnRenamed("id", "user_id")
    )
    return geometries.unpivot("user_id", list(layers), "layer", "geom")


def private_nearest_friends(
    spark: SparkSession, data_dir: str, *, k: int = K, nn: int = NN, seed: int = SEED
) -> DataFrame:
    """Find each user's nearest friends using surrogate locations only."""
    users = anonymity.surrogate_lookup(
        cloak_accounts(spark, data_dir, k, seed), "surrogate_id"
    )
    nearest = social.nearest_friends(
        users, read_table(spark, data_dir, "friend_links"), nn
    )
    return nearest.selectExpr(
        "id AS user_id", "surrogate_id", "n_friends", "friend_ids"
    )


def private_poi_search(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = "pharmacy",
    k: int = K,
    seed: int = SEED,
) -> DataFrame:
    """Find the nearest POI in `category` to each user's true position and to their surrogate.

    Both distances are measured from the true position, so their difference is the detour caused by cloaking.
    """
    queries = cloak_accounts(spark, data_dir, k, seed).selectExpr(
        "id",
        "surrogate_id",
        "x AS true_x",
        "y AS true_y",
        "stack(2, 'true', x, y, 'private', surrogate_x, surrogate_y) AS (start, x, y)",
    )
    targets = read_pois(spark, data_dir, "category").filter(
        F.col("category") == category
    )
    nearest_pois = knn_join(queries, targets.drop("category"), 1)
    pivot_exprs = [
        F.expr(f"max(if(start = '{origin}', {column}, NULL)) AS {origin}_{suffix}")
        for origin in ("true", "private")
        for column, suffix in (("target_id", "poi_id"), ("walk", "distance"))
    ]
    return (
        nearest_pois.withColumn("walk", planar_distance("true_x", "true_y", "x", "y"))
        .groupBy(F.col("query_id").alias("user_id"), "surrogate_id")
        .agg(*pivot_exprs)
    )
