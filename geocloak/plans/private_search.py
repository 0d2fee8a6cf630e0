"""The main pipeline: computes private neighbour lists and their precision from a raw node file.

Valid nodes with ids up to `p` are POIs, and those with ids up to `u` are also users. Users colocated
with another POI are not assigned a surrogate here, which lowers precision. A private search also writes
the number of squares still too small after each doubling to `<output>/expansion_profile`.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.operators import anonymity
from geocloak.operators.audits import expansion_profile
from geocloak.operators.evaluation import neighbor_precision
from geocloak.operators.knn import knn_self_join
from geocloak.operators.places import Places
from geocloak.operators.points import node_points, filter_by_max_id
from geocloak.plans.ingest import exported_nodes
from geocloak.plans.inputs import NN, SEED, K, resolve_output_folder
from geocloak.sources.results import read_results, write_results
from geocloak.sources.scratch import materialize

# Output columns of the private neighbour table. Positions and anchors are excluded.
PUBLISHED = ("user_id", "nearest_neighbor_id", "distance")

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class SearchConfig:
    """Parameters of a search run.

    Attributes:
        u: the maximum user id, or None for no limit.
        k: the minimum number of POIs in each anonymity square.
        p: the maximum POI id, or None for no limit.
        parts: the number of search tasks and shuffle partitions, or None to choose automatically.
        nn: the number of neighbours per user, including the self-match.
    """

    u: int | None = None
    k: int = K
    p: int | None = None
    parts: int | None = None
    nn: int = NN

    def __post_init__(self):
        for name in ("k", "parts", "nn"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")

    @contextmanager
    def partitioning(self, spark: SparkSession) -> Iterator[None]:
        """Temporarily sets the session's shuffle partition count to `parts`, if given."""
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, self.parts or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def run_private_search(
    nodes: DataFrame, output: str, search: SearchConfig, seed: int
) -> DataFrame:
    """Publishes each user's nearest users by surrogate location at `<output>/private_neighbors`.

    Returns those rows with their `rank` and the user's `anchor_id`, `n_candidates` and `surrogate_id`.
    Raises ValueError if there are fewer than k POIs.
    """
    with search.partitioning(nodes.sparkSession):
        return _publish_private_neighbors(
            _cloak_users(_load_pois(nodes, search), output, search, seed),
            output,
            search,
        )


def run_recorded_search(
    nodes: DataFrame, output: str, search: SearchConfig, seed: int
) -> DataFrame:
    """Like `run_private_search`, but also writes the run's parameters, totals and duration to `<output>/run`.

    Returns one row per `round` with the number of squares still `pending` and the run totals.
    """
    spark = nodes.sparkSession
    start_time = time.monotonic()
    with search.partitioning(spark):
        pois = _load_pois(nodes, search)
        surrogates = _cloak_users(pois, output, search, seed)
        neighbors = _publish_private_neighbors(surrogates, output, search)
    dfs_by_metric = {
        "n_users": filter_by_max_id(pois, search.u),
        "n_cloaked": surrogates,
        "n_pairs": neighbors,
    }
    totals = _to_literal_columns(
        {name: df.count() for name, df in dfs_by_metric.items()}
    )
    elapsed = F.lit(time.monotonic() - start_time).alias("elapsed_seconds")
    write_results(
        spark.range(1).select(*_to_literal_columns(asdict(search)), *totals, elapsed),
        f"{output}/run",
    )

    profile = read_results(spark, f"{output}/expansion_profile")
    if profile.isEmpty():
        profile = spark.sql("SELECT 0 AS round, 0L AS pending")
    return profile.select("round", "pending", *totals)


def run_ground_truth_search(
    nodes: DataFrame, output: str, search: SearchConfig
) -> DataFrame:
    """Writes each user's nearest users by true location to `<output>/true_neighbors` and returns them."""
    with search.partitioning(nodes.sparkSession):
        return _publish_true_neighbors(
            filter_by_max_id(_load_pois(nodes, search), search.u), output, search
        )


def run_scored_search(
    nodes: DataFrame, output: str, search: SearchConfig, seed: int
) -> DataFrame:
    """Writes the private and true neighbour tables, then their overlap and the parameters to `<output>/score`.

    `precision` assumes nn pairs per user. `precision_per_id` assumes nn pairs per id up to
    `u` instead, so gaps in the id sequence lower it.
    """
    with search.partitioning(nodes.sparkSession):
        pois = _load_pois(nodes, search)
        users = filter_by_max_id(pois, search.u)
        surrogates = _cloak_users(pois, output, search, seed)
        private_neighbors = knn_self_join(
            surrogates.select("id", "x", "y"), search.nn, parts=search.parts
        )
        private_neighbors = write_results(
            private_neighbors.select(*PUBLISHED), f"{output}/private_neighbors"
        )
        true_neighbors = _publish_true_neighbors(users, output, search)

        metadata = {
            **asdict(search),
            "n_users": users.count(),
            "n_cloaked": surrogates.count(),
        }
        score = neighbor_precision(
            private_neighbors, true_neighbors, metadata["n_users"], search.nn
        ).select(*_to_literal_columns(metadata), "*")
        score = score.selectExpr(
            "*", "float(try_divide(hits, double(u) * nn)) AS precision_per_id"
        )
        return write_results(score, f"{output}/score")


def private_nearest_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    u: int | None = None,
    k: int = K,
    p: int | None = None,
    parts: int | None = None,
    nn: int = NN,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Assigns each node a random nearby POI as its surrogate and finds its nearest users by surrogate location."""
    search = SearchConfig(u, k, p, parts, nn)
    return run_private_search(
        exported_nodes(spark, data_dir),
        resolve_output_folder(spark, output),
        search,
        seed,
    )


def private_run_report(
    spark: SparkSession,
    data_dir: str,
    *,
    u: int | None = None,
    k: int = K,
    p: int | None = None,
    parts: int | None = None,
    nn: int = NN,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Runs the private search on the nodes and reports the pending squares per round and the run totals."""
    search = SearchConfig(u, k, p, parts, nn)
    return run_recorded_search(
        exported_nodes(spark, data_dir),
        resolve_output_folder(spark, output),
        search,
        seed,
    )


def ground_truth_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    u: int | None = None,
    p: int | None = None,
    nn: int = NN,
    output: str | None = None,
) -> DataFrame:
    """Finds each node's nearest users by true location, as the baseline for evaluating the private search."""
    search = SearchConfig(u=u, p=p, nn=nn)
    return run_ground_truth_search(
        exported_nodes(spark, data_dir), resolve_output_folder(spark, output), search
    )


def private_neighbor_precision(
    spark: SparkSession,
    data_dir: str,
    *,
    u: int | None = None,
    k: int = K,
    p: int | None = None,
    parts: int | None = None,
    nn: int = NN,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Scores the private search on the nodes by the fraction of true neighbours it finds."""
    search = SearchConfig(u, k, p, parts, nn)
    score = run_scored_search(
        exported_nodes(spark, data_dir),
        resolve_output_folder(spark, output),
        search,
        seed,
    )
    return score.select("n_users", "n_cloaked", "expected", "hits", "precision")


def _load_pois(nodes: DataFrame, search: SearchConfig) -> DataFrame:
    pois = node_points(filter_by_max_id(nodes, search.p))
    return materialize(pois.repartition(search.parts, "id") if search.parts else pois)


def _cloak_users(
    pois: DataFrame, output: str, search: SearchConfig, seed: int
) -> DataFrame:
    places = Places(pois, parts=search.parts)
    anonymity.validate_k(search.k, places)
    users = filter_by_max_id(pois, search.u)
    assignments = anonymity.assign_surrogates(
        users, places, search.k, seed, colocated="drop"
    )
    lookup = materialize(
        anonymity.surrogate_lookup(
            assignments, "anchor_id", "n_candidates", "surrogate_id", "rounds"
        )
    )
    write_results(expansion_profile(lookup), f"{output}/expansion_profile")
    return lookup.drop("rounds")


def _publish_private_neighbors(
    surrogates: DataFrame, output: str, search: SearchConfig
) -> DataFrame:
    neighbors = knn_self_join(surrogates, search.nn, parts=search.parts)
    write_results(neighbors.select(*PUBLISHED), f"{output}/private_neighbors")
    return neighbors


def _publish_true_neighbors(
    users: DataFrame, output: str, search: SearchConfig
) -> DataFrame:
    return write_results(
        knn_self_join(users, search.nn, parts=search.parts), f"{output}/true_neighbors"
    )


def _to_literal_columns(values_by_name: dict[str, int | None]) -> list[Column]:
    return [
        F.lit(value).cast("bigint").alias(name)
        for name, value in values_by_name.items()
    ]
