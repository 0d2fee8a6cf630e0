"""Connected components, computed by contracting blocks of edges locally and then merging the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocloak.functions.curve import with_hilbert_key
from geocloak.functions.randomness import random_long
from geocloak.operators.skew import HotKeys, salted_join
from geocloak.sources.scratch import materialize, materialize_and_count
from geocloak.spatial.linking import make_component_labeler

# Maximum number of edges that one task holds in memory.
MAX_BLOCK_EDGES = 1 << 21

_LABELS = "id bigint, component bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `id` that has an edge with the lowest id in its `component`.

    `edges` has the endpoints `src` and `dst` and a position `x`, `y` near both. Blocks of nearby edges
    are first contracted independently. That leaves only the few edges between blocks, regardless of
    path length. The positions affect performance only, never the result.
    """
    keyed_edges = materialize(with_hilbert_key(edges).select("src", "dst", "key"))
    # Sort by a total order so that a retried task forms the same blocks.
    return _merge_local_components(
        _label_local_components(keyed_edges.orderBy("key", "src", "dst"))
    )


def non_spatial_connected_components(edges: DataFrame) -> DataFrame:
    """Like `connected_components`, for edges without positions. Blocks follow the existing partitioning."""
    # Materialize because a retried task might form different blocks.
    return _merge_local_components(materialize(_label_local_components(edges)))


def _label_local_components(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").mapInArrow(
        make_component_labeler(MAX_BLOCK_EDGES), _LABELS
    )


def _merge_local_components(labels: DataFrame) -> DataFrame:
    """Merge local components that share an id. An id has one label for each block that it occurs in."""
    labels = materialize(
        labels.withColumn("leader", F.min("component").over(Window.partitionBy("id")))
    )
    cross_block_edges = labels.filter("component != leader").selectExpr(
        "leader AS src", "component AS dst"
    )
    return _propagate_labels(
        labels.select("id", "leader").distinct(),
        _contract_components(cross_block_edges),
    )


def _contract_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Find components by randomised contraction, which shrinks any graph by an expected constant fraction per pass."""
    edges, n_edges = materialize_and_count(edges.distinct())
    if n_edges <= MAX_BLOCK_EDGES:
        return _label_local_components(edges.coalesce(1))

    # Each vertex's leader is the vertex with the lowest random value among itself and its neighbours.
    leader_candidates = edges.selectExpr(
        "explode(array(src, dst)) AS id", "explode(array(src, dst)) AS leader"
    )
    leaders = materialize(
        leader_candidates.groupBy("id").agg(
            F.min_by("leader", random_long("lead", depth, "leader")).alias("leader")
        )
    )
    contracted = edges
    for endpoint in ("src", "dst"):
        endpoint_leaders = leaders.selectExpr(
            f"id AS {endpoint}", f"leader AS new_{endpoint}"
        )
        contracted = HotKeys(edges, endpoint).join(contracted, endpoint_leaders)
    contracted = contracted.filter("new_src != new_dst").selectExpr(
        "least(new_src, new_dst) AS src", "greatest(new_src, new_dst) AS dst"
    )
    labels = materialize(
        _propagate_labels(leaders, _contract_components(contracted, depth + 1))
    )
    min_ids = labels.groupBy("component").agg(F.min("id").alias("lowest"))
    return salted_join(labels, min_ids, "component").selectExpr(
        "id", "lowest AS component"
    )


def _propagate_labels(leaders: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each id its leader's component, falling back to the leader's id if the leader has no label."""
    joined = salted_join(
        leaders, labels.withColumnRenamed("id", "leader"), "leader", "left"
    )
    return joined.selectExpr("id", "coalesce(component, leader) AS component")
