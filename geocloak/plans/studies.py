"""Privacy/utility experiments that measure how many true neighbours a private search returns.

Unless stated otherwise, users count as their own neighbours and ties are broken by lowest id.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import product
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.functions.geometry import squared_distance
from geocloak.functions.randomness import random_fraction
from geocloak.operators import anonymity, evaluation
from geocloak.operators.areas import join_areas
from geocloak.operators.geometry import offset_points
from geocloak.operators.knn import knn_join, knn_self_join
from geocloak.operators.points import id_thresholds, filter_by_max_id
from geocloak.operators.sampling import sample_points
from geocloak.plans.inputs import (
    NN,
    SEED,
    K,
    resolve_output_folder,
    read_nodes,
    read_pois,
    read_users,
)
from geocloak.plans.samples import study_users
from geocloak.plans.surrogates import cloak_accounts
from geocloak.sources.results import write_results
from geocloak.sources.scratch import materialize
from geocloak.sources.tables import read_table


def match_neighbors(
    spark: SparkSession, data_dir: str, *, k: int = K, nn: int = NN, seed: int = SEED
) -> DataFrame:
    """Return each account's true neighbours, with `found` set if the private search also returns them."""
    users = cloak_accounts(spark, data_dir, k, seed)
    ranks = evaluation.neighbor_ranks(
        {"rank": users, "private": anonymity.surrogate_lookup(users)}, nn
    )
    return (
        ranks.filter("rank IS NOT NULL")
        .join(users.selectExpr("id AS user_id", "surrogate_id"), "user_id")
        .selectExpr(
            "user_id",
            "rank",
            "nearest_neighbor_id",
            "surrogate_id",
            "private IS NOT NULL AS found",
        )
    )


def account_precision(
    spark: SparkSession, data_dir: str, *, k: int = K, nn: int = NN, seed: int = SEED
) -> DataFrame:
    """Compute private search precision over the accounts, as the fraction of expected true pairs found."""
    users = cloak_accounts(spark, data_dir, k, seed)
    return evaluation.neighbor_precision(
        *_build_private_and_true_neighbors(users, nn, True), users.count(), nn
    )


def precision_without_self(
    spark: SparkSession, data_dir: str, *, k: int = K, nn: int = NN, seed: int = SEED
) -> DataFrame:
    """Compute precision and recall excluding self-matches, which are trivial hits."""
    users = cloak_accounts(spark, data_dir, k, seed)
    return evaluation.compare_neighbors(
        *_build_private_and_true_neighbors(users, nn, False), users.count(), nn
    )


def precision_by_area(
    spark: SparkSession, data_dir: str, *, k: int = K, nn: int = NN, seed: int = SEED
) -> DataFrame:
    """Compute private search precision per service area. A user's neighbours may be outside the area."""
    users = cloak_accounts(spark, data_dir, k, seed)
    areas = read_table(spark, data_dir, "service_areas")
    area_users = join_areas(users, areas).selectExpr("area_id", "id AS user_id")
    area_totals = (
        area_users.join(
            evaluation.hits_per_user(users, anonymity.surrogate_lookup(users), nn),
            "user_id",
        )
        .groupBy("area_id")
        .agg(F.count("*").alias("n_users"), F.sum("hits").alias("hits"))
        .withColumn("precision", F.col("hits") / (nn * F.col("n_users")))
    )
    return (
        areas.select("area_id")
        .join(area_totals, "area_id", "left")
        .fillna(0, ["n_users", "hits"])
    )


def approx_precision_from_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    one_in: int = 10,
    k: int = K,
    nn: int = NN,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Estimate precision by querying a sample of the accounts against all accounts.

    The sampled users and their hit counts are written to `<output>/sample`.
    """
    users = cloak_accounts(spark, data_dir, k, seed)
    n_users = users.count()
    sample = sample_points(users.select("id"), ceil(n_users / one_in), seed)
    hits = evaluation.hits_per_user(
        users, anonymity.surrogate_lookup(users), nn, asking=sample
    )
    return write_results(
        hits, f"{resolve_output_folder(spark, output)}/sample"
    ).selectExpr(
        f"{n_users:d}L AS n_users",
        "count(*) AS n_sampled",
        "coalesce(sum(hits), 0) AS hits",
        f"try_divide(sum(hits), {nn:d} * count(*)) AS estimate",
    )


def anchor_only_precision(
    spark: SparkSession, data_dir: str, *, nn: int = NN
) -> DataFrame:
    """Evaluate the search with users only snapped to their anchors, against tie-inclusive ground truth."""
    anchors = anonymity.nearest_distinct_poi(
        read_users(spark, data_dir), read_pois(spark, data_dir)
    )
    anchors = materialize(anchors.select("id", "x", "y", "cx", "cy"))
    snapped = anchors.selectExpr(
        "id", "cx AS x", "cy AS y", "x AS true_x", "y AS true_y"
    )
    true_d2 = squared_distance("true_x", "true_y", "target_true_x", "target_true_y")
    user_hits = (
        knn_join(snapped, snapped, nn)
        .select(F.col("query_id").alias("user_id"), true_d2.alias("true_d2"))
        .join(evaluation.tie_inclusive_radius(anchors, nn), "user_id")
        .groupBy("user_id", "ground_size")
        .agg(F.expr("count_if(true_d2 <= reach2) AS hits"))
    )
    return evaluation.aggregate_scores(user_hits, nn)


def random_offset_precision(
    spark: SparkSession,
    data_dir: str,
    *,
    distance: float = 0.001,
    nn: int = NN,
    seed: int = SEED,
) -> DataFrame:
    """Compute per-user precision for a baseline that offsets users in random directions instead of using POIs."""
    users = read_users(spark, data_dir)
    perturbed = offset_points(
        users, distance, 360 * random_fraction("direction", seed, "id")
    )
    return (
        perturbed.selectExpr("id AS user_id", "x AS new_x", "y AS new_y")
        .join(evaluation.hits_per_user(users, perturbed, nn), "user_id")
        .withColumn("precision", F.col("hits") / nn)
    )


def sampled_user_study(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int | None = None,
    k: int = K,
    nn: int = NN,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Sample `n` users from the POIs, cloak them, and compare their tie-inclusive neighbour lists.

    Cloaking squares are boundary-inclusive here. Totals, precision and recall are written to `<output>/score`.
    """
    users = study_users(spark, data_dir, n=n, seed=seed).withColumnRenamed(
        "user_id", "id"
    )
    cloaked = anonymity.assign_surrogates(
        users, read_pois(spark, data_dir), k, seed, boundary="include"
    )
    scored = evaluation.tie_inclusive_hits(materialize(cloaked), nn)
    scored = materialize(
        scored.selectExpr(
            "id AS user_id", "poi_id", "surrogate_id", "hits", "ground_size"
        )
    )
    write_results(
        evaluation.aggregate_scores(scored, nn),
        f"{resolve_output_folder(spark, output)}/score",
    )
    return scored


def precision_by_k_and_nn(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: tuple[int, ...] = (5, 10, 20, 50),
    lengths: tuple[int, ...] = (5, 10, 20),
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Compute precision for every combination of anonymity level `k` and neighbour count `nn`.

    All levels share one cloaking pass and one search at the largest `nn`, whose ranks are reused for the
    smaller values. The evaluated surrogates are written to `<output>/surrogates`.
    """
    users = read_users(spark, data_dir)
    user_levels = users.withColumn("k", F.explode(F.lit(list(levels))))
    cloaked = anonymity.assign_surrogates(
        user_levels, read_pois(spark, data_dir), "k", seed
    )
    cloaked = _publish_study_surrogates(cloaked, output, "k", "n_candidates")

    point_sets = {f"rank_{k}": cloaked.filter(F.col("k") == k) for k in levels}
    ranks = evaluation.neighbor_ranks({"true_rank": users, **point_sets}, max(lengths))
    hits = _aggregate_and_unpivot(
        ranks,
        [
            {
                "k": k,
                "nn": nn,
                "hits": f"count_if(true_rank <= {nn:d} AND rank_{k:d} <= {nn:d})",
            }
            for k, nn in product(levels, lengths)
        ],
    )
    stats = cloaked.groupBy("k").agg(
        F.count("*").alias("n"), F.avg("n_candidates").alias("mean_candidates")
    )
    return hits.join(stats, "k", "left").selectExpr(
        "k",
        "nn",
        "coalesce(n, 0) AS n_users",
        "mean_candidates",
        "hits",
        "hits / (n * nn) AS precision",
    )


def precision_by_population(
    spark: SparkSession,
    data_dir: str,
    *,
    user_percents: tuple[int, ...] = (5, 25),
    poi_percents: tuple[int, ...] = (50, 100),
    k: int = K,
    nn: int = NN,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Compute precision for each combination of user and POI percentage, taking the nodes with the lowest ids.

    Each POI set is indexed once, and a single search produces all neighbour lists. The evaluated
    surrogates are written to `<output>/surrogates`.
    """
    if max(user_percents) > min(poi_percents):
        raise ValueError(
            "every user must be a POI, so no user share may exceed a POI share"
        )
    nodes = materialize(read_nodes(spark, data_dir))
    percents = [*user_percents, *poi_percents]
    thresholds = id_thresholds(nodes, [Fraction(percent, 100) for percent in percents])
    max_ids, counts = (dict(zip(percents, values)) for values in zip(*thresholds))

    user_thresholds = {pct: max_ids[pct] for pct in user_percents}
    cloaked_dfs = (
        _cloak_user_sets(
            filter_by_max_id(nodes, max_ids[pct]), user_thresholds, k, seed
        ).selectExpr("*", f"{pct:d} AS poi_pct")
        for pct in poi_percents
    )
    cloaked = _publish_study_surrogates(
        reduce(DataFrame.unionByName, cloaked_dfs), output, "user_pct", "poi_pct"
    )

    param_grid = list(product(user_percents, poi_percents))
    point_sets = {
        f"true_{u}": filter_by_max_id(nodes, max_ids[u]) for u in user_percents
    }
    point_sets |= {
        f"private_{u}_{p}": cloaked.filter(f"user_pct = {u:d} AND poi_pct = {p:d}")
        for u, p in param_grid
    }
    return _aggregate_and_unpivot(
        evaluation.neighbor_ranks(point_sets, nn),
        [
            {
                "user_pct": u,
                "poi_pct": p,
                "n_users": f"{counts[u]}L",
                "n_pois": f"{counts[p]}L",
                "n_cloaked": f"count_if(private_{u}_{p} = 1)",
                "precision": f"try_divide(count(true_{u}, private_{u}_{p}), {nn * counts[u]}L)",
            }
            for u, p in param_grid
        ],
    )


def _cloak_user_sets(
    pois: DataFrame, max_ids: dict[int, int | None], k: int, seed: int
) -> DataFrame:
    """Cloak the largest of the nested user sets, then explode to one row per user and matching `user_pct`."""
    users = filter_by_max_id(pois, max_ids[max(max_ids)])
    user_pcts = F.array_compact(
        F.array(
            *(F.when(F.col("id") <= max_id, pct) for pct, max_id in max_ids.items())
        )
    )
    cloaked = anonymity.assign_surrogates(users, pois, k, seed, colocated="drop")
    return cloaked.withColumn("user_pct", F.explode(user_pcts))


def _build_private_and_true_neighbors(
    users: DataFrame, nn: int, include_self: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the private and ground-truth neighbour tables for the cloaked users."""
    private_neighbors = knn_self_join(
        anonymity.surrogate_lookup(users), nn, include_self
    )
    return private_neighbors, knn_self_join(
        users.select("id", "x", "y"), nn, include_self
    )


def _publish_study_surrogates(
    cloaked: DataFrame, output: str | None, *extra_cols: str
) -> DataFrame:
    """Publish the surrogates with the experiment's `extra_cols` and return them as a point table."""
    lookup = anonymity.surrogate_lookup(
        cloaked, "surrogate_id", *extra_cols
    ).withColumnRenamed("id", "user_id")
    path = f"{resolve_output_folder(cloaked.sparkSession, output)}/surrogates"
    return write_results(lookup, path).withColumnRenamed("user_id", "id")


def _aggregate_and_unpivot(
    ranks: DataFrame, rows: list[dict[str, object]]
) -> DataFrame:
    """Evaluate all SQL aggregates in one pass, returning one row per column-to-expression mapping in `rows`."""
    structs = (
        ", ".join(f"{sql} AS {name}" for name, sql in row.items()) for row in rows
    )
    return ranks.selectExpr(
        f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
    )
