"""Jobs that compute users' anchors and anonymity squares. See `operators.anonymity` for terminology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocloak.functions.geometry import Box, half_side
from geocloak.maintenance.catalogue import PoiCatalogue
from geocloak.maintenance.squares import SquareExpansion, SquareTable
from geocloak.operators import anonymity, knn
from geocloak.operators.places import Places
from geocloak.plans.inputs import (
    K,
    open_poi_catalogue,
    resolve_output_folder,
    read_nodes,
    read_pois,
    read_users,
    read_users_with_levels,
)
from geocloak.sources.scratch import materialize
from geocloak.sources.tables import read_table

_USER = "id AS user_id"


def nearest_distinct_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds each user's anchor and counts the colocated POIs that were skipped."""
    anchors, _ = _load_anchors_and_pois(spark, data_dir)
    return anchors.selectExpr(
        _USER,
        "anchor_id",
        "cx AS anchor_x",
        "cy AS anchor_y",
        "sqrt(d2) AS distance",
        "n_at_position AS n_skipped",
    )


def node_square_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds the square centre for each node that is not colocated with another node."""
    nodes = materialize(read_nodes(spark, data_dir))
    neighbor_pairs = knn.drop_zero_distance(knn.knn_join(nodes, nodes, 2))
    return anonymity.pairs_to_anchors(neighbor_pairs).withColumnRenamed("id", "user_id")


def first_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds each user's initial square, centred on the anchor with the user's distance as its half-diagonal."""
    anchors, _ = _load_anchors_and_pois(spark, data_dir)
    return anonymity.bounding_squares(anchors).selectExpr(
        _USER, "sqrt(d2) AS half_diag", *Box()
    )


def first_square_anonymity(
    spark: SparkSession, data_dir: str, *, k: int = K
) -> DataFrame:
    """Checks whether each user's initial square contains at least `k` POIs."""
    anchors, pois = _load_anchors_and_pois(spark, data_dir)
    checked = anonymity.check_anonymity(
        anchors.selectExpr("id", "cx", "cy", "d2", "0 AS rounds"), pois, k
    )
    return anonymity.with_bounds(checked).selectExpr(
        _USER, *Box(), "n_points", "satisfied"
    )


def enlarged_squares(
    spark: SparkSession, data_dir: str, *, rounds: int = 2
) -> DataFrame:
    """Doubles each initial square's area `rounds` times. Two rounds guarantee that it contains its user."""
    anchors, _ = _load_anchors_and_pois(spark, data_dir)
    expanded = anonymity.expand_squares(anonymity.bounding_squares(anchors), rounds)
    return expanded.selectExpr(_USER, "rounds", *Box())


def fixed_blur_anonymity(
    spark: SparkSession, data_dir: str, *, k: int = K, rounds: int = 5
) -> DataFrame:
    """Checks whether each user's square contains at least `k` POIs after a fixed number of doublings."""
    anchors, pois = _load_anchors_and_pois(spark, data_dir)
    expanded = anonymity.expand_squares(anonymity.bounding_squares(anchors), rounds)
    checked = anonymity.check_anonymity(
        expanded.select("id", *anonymity.SQUARE), pois, k
    )
    return checked.selectExpr(_USER, "n_points", "satisfied")


def k_anonymous_squares(
    spark: SparkSession, data_dir: str, *, k: int = K, store: str | None = None
) -> DataFrame:
    """Doubles the area of each user's square until it contains at least `k` POIs."""
    squares = anonymity.squares_for(
        read_users(spark, data_dir), open_poi_catalogue(spark, data_dir, store), k
    )
    return anonymity.with_bounds(squares).selectExpr(
        _USER, "anchor_id", "rounds", "n_candidates", *Box()
    )


def anonymity_sets(spark: SparkSession, data_dir: str, *, k: int = K) -> DataFrame:
    """Lists the POIs in each user's final square, from which the surrogate is sampled."""
    pois = Places(read_pois(spark, data_dir))
    return anonymity.anonymity_sets(
        anonymity.squares_for(read_users(spark, data_dir), pois, k), pois
    )


def tiered_squares(
    spark: SparkSession, data_dir: str, *, levels: tuple[int, ...] = (K, 50)
) -> DataFrame:
    """Computes each user's final square at every anonymity level in `levels` and unions the results."""
    anchors, pois = _load_anchors_and_pois(spark, data_dir)
    anchors = materialize(anchors.select("id", "cx", "cy", "d2"))
    squares_per_level = (
        anonymity.k_anonymous_squares(anchors, pois, k).selectExpr("*", f"{k:d} AS k")
        for k in levels
    )
    squares = anonymity.with_bounds(anonymity.union_squares(*squares_per_level))
    return squares.selectExpr(_USER, "k", "rounds", "n_candidates", *Box())


def personal_k_squares(
    spark: SparkSession, data_dir: str, *, default_k: int = K
) -> DataFrame:
    """Expands each square to its user's requested anonymity level. Unsatisfiable levels yield nulls."""
    users = read_users_with_levels(spark, data_dir, default_k)
    squares = anonymity.squares_for(users, read_pois(spark, data_dir), "k")
    sizes = squares.select(
        "id", "rounds", "n_candidates", half_side().alias("half_side")
    )
    return (
        users.select("id", "k")
        .join(sizes, "id", "left")
        .withColumnRenamed("id", "user_id")
    )


def distinct_place_squares(
    spark: SparkSession, data_dir: str, *, k: int = K
) -> DataFrame:
    """Expands squares until they contain `k` distinct POI locations and reports the `extra_rounds` needed."""
    anchors, pois = _load_anchors_and_pois(spark, data_dir)
    poi_squares = anonymity.k_anonymous_squares(
        anchors.select("id", "cx", "cy", "d2"), pois, k
    )
    place_squares = anonymity.grow_to_k_distinct_places(
        poi_squares.selectExpr("id", *anonymity.SQUARE, "rounds AS poi_rounds"), pois, k
    )
    return place_squares.selectExpr(
        _USER, "rounds", "n_places", "n_points", "rounds - poi_rounds AS extra_rounds"
    )


def populated_squares(
    spark: SparkSession, data_dir: str, *, k: int = K, people: int = 5
) -> DataFrame:
    """Expands each square until it contains at least `k` POIs and `people` users, including its own user."""
    users = read_users(spark, data_dir)
    poi_squares = anonymity.squares_for(users, read_pois(spark, data_dir), k)
    expanded = anonymity.grow_to_min_users(poi_squares, users, people).withColumn(
        "half_side", half_side()
    )
    return expanded.selectExpr(_USER, "rounds", "n_users", "half_side")


def resume_square_expansion(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = K,
    pause_after: int = 3,
    stop_at_pause: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Expands the squares in two runs, checkpointing state to `<output>/squares` between them.

    The first run stops after `pause_after` doublings. With `stop_at_pause`, the job returns at that point and
    a later call resumes with the second run. Once the expansion is complete, rerunning the job is a no-op.
    """
    expansion = SquareExpansion(
        spark, f"{resolve_output_folder(spark, output)}/squares"
    )
    users = read_users(spark, data_dir)
    pois = read_pois(spark, data_dir)
    if not expansion.has_begun():
        pois = Places(pois)
        expansion.run(users, pois, k, last_round=pause_after)
    if not stop_at_pause:
        expansion.run(users, pois, k)
    return expansion.finished().selectExpr(
        _USER, "rounds", "n_candidates", "finished_in_run"
    )


def refresh_squares_after_changes(
    spark: SparkSession, data_dir: str, *, k: int = K, output: str | None = None
) -> DataFrame:
    """Refreshes the squares at `<output>/squares` from the POI change feed.

    Returns the old and new values for users whose anchor, round count or candidate count changed.
    """
    output = resolve_output_folder(spark, output)
    squares = SquareTable(spark, f"{output}/squares", read_users(spark, data_dir), k)
    squares.build(read_pois(spark, data_dir))

    catalogue = PoiCatalogue(spark, f"{output}/catalogue")
    catalogue.load(read_table(spark, data_dir, "pois"))
    catalogue.merge(read_table(spark, data_dir, "poi_changes"))
    changes = squares.follow(catalogue)

    aliases = {
        "anchor_id": "anchor_id",
        "rounds": "rounds",
        "n_candidates": "candidates",
    }
    change_predicate = " OR ".join(
        f"NOT old.{column} <=> new.{column}" for column in aliases
    )
    select_exprs = (
        f"{side}.{c} AS {side}_{alias}"
        for side in ("old", "new")
        for c, alias in aliases.items()
    )
    return changes.filter(change_predicate).selectExpr(_USER, *select_exprs)


def _load_anchors_and_pois(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Places]:
    pois = Places(read_pois(spark, data_dir))
    return anonymity.nearest_distinct_poi(read_users(spark, data_dir), pois), pois
