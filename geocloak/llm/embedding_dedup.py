"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Vectors are hash-partitioned into shards by id, so even a large group of duplicates causes no skew. Each shard's
index is built once. For every pair of shards, one task queries each against the other: it widens the beam until
a recall check passes, searches, and verifies the cosine similarities in double precision. It emits link counts
and one edge per vector instead of all matching pairs, and Spark then computes the connected components.

Every vector queries every shard, so the cost is the number of vectors times the number of shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.llm.arrays import RaggedArray, splitmix64
from geocloak.llm.hnsw import DEGREE, HnswGraph, build_graph
from geocloak.llm.tables import saved
from geocloak.llm.vectors import as_matrix, filter_valid_vectors
from geocloak.operators.components import non_spatial_connected_components

# Approximate maximum number of vector components per shard. Small tables still get a few shards for parallelism.
SHARD_COMPONENTS = 1 << 22
MIN_SHARDS = 3

FIRST_BEAM = 16
AUDIT_QUERIES = 256

# The index uses single precision, so the search threshold is relaxed slightly to allow for rounding errors.
_SEARCH_MARGIN = 1e-5
_ANGLE_MARGIN = 1e-7
_PRODUCTS_AT_ONCE = 1 << 22

_GRAPH = (
    "shard int, dim int, ids binary, vectors binary, nodes binary, layers array<binary>"
)
_LINKS = "src long, dst long, n_links long"


def group_similar_embeddings(
    embeddings: DataFrame, min_cosine: float = 0.9, min_recall: float = 0.95
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings` (`vec_id`, `embedding`).

    Only pairs with a cosine similarity of at least `min_cosine` (inclusive) are linked. Each search must reach
    `min_recall` on its calibration queries. Pairs are searched in both directions, so overall recall is higher.
    `component_id` is the smallest id in the connected component, and that vector is marked as `kept`.

    Zero vectors and rows dropped by `vectors.filter_valid_vectors` have no links, and vectors of different
    dimensions are never linked. Rows with the same id count as one vector and get the same result. A row
    with a null id has no component and is kept. Empty input gives empty output.
    Extra columns are ignored, regardless of their names.
    """
    if not (0 < min_cosine <= 1 and 0 <= min_recall <= 1):
        raise ValueError(
            "min_cosine must be above 0, and neither it nor min_recall can be above 1"
        )
    vectors, n_elements = filter_valid_vectors(embeddings)
    n_shards = max(n_elements // SHARD_COMPONENTS + 1, MIN_SHARDS)
    nonzero_vectors = vectors.filter("exists(embedding, x -> x != 0)")
    sharded_vectors = nonzero_vectors.withColumn(
        "shard", F.pmod(F.hash("vec_id"), F.lit(n_shards))
    )
    shards = sharded_vectors.repartitionById(n_shards, "shard").groupBy("shard", "dim")
    graphs = saved(
        shards.applyInArrow(lambda rows: _build_shard_index(rows, min_cosine), _GRAPH)
    )

    low = "least(shard, other)"
    high = "greatest(shard, other)"
    shard_pairs = graphs.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    tiles = shard_pairs.withColumn(
        "tile", F.expr(f"int({high} * ({high} + 1L) div 2 + {low})")
    )
    tiles = tiles.repartitionById(n_shards * (n_shards + 1) // 2, "tile").groupBy(
        "tile", "dim"
    )
    links = saved(
        tiles.applyInArrow(lambda tile: _link(tile, min_cosine, min_recall), _LINKS)
    )

    link_counts = links.groupBy(F.col("src").alias("vec_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = non_spatial_connected_components(
        links.filter("src != dst")
    ).withColumnRenamed("id", "vec_id")
    joined = (
        embeddings.select("vec_id")
        .join(link_counts, "vec_id", "left")
        .join(components, "vec_id", "left")
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "component IS NULL OR component = vec_id AS kept",
    )


def _build_shard_index(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Build a shard's index as one row. The node radius is small enough that any two vectors in a node are linked."""
    rows = rows.take(np.argsort(splitmix64(rows["vec_id"].to_numpy().view(np.uint64))))
    vectors = as_matrix(rows["embedding"])
    layers, nodes = build_graph(
        _normalize(vectors), np.cos(np.arccos(min_cosine) / 3) + _SEARCH_MARGIN
    )
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "dim": rows["dim"][:1],
            "ids": [rows["vec_id"].to_numpy().tobytes()],
            "vectors": [vectors.tobytes()],
            "nodes": [nodes.tobytes()],
            "layers": [[links.tobytes() for links in layers]],
        }
    )


class _ShardIndex:
    """A deserialized row of `_build_shard_index`.

    `members` lists each node's vectors, centre first, and `radii` holds their maximum angle from the centre.
    """

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1)
        nodes = np.frombuffer(row["nodes"], np.int32)
        self.members = RaggedArray.of_lengths(
            np.argsort(nodes, kind="stable"), np.bincount(nodes)
        )
        self.centres = _normalize(
            self.vectors[self.members.values[self.members.offsets[:-1]]]
        )
        self.radii = np.zeros(len(self.centres))
        shares_node = self.members.lengths[nodes] > 1
        np.maximum.at(
            self.radii,
            nodes[shares_node],
            _angular_distances(
                _normalize(self.vectors[shares_node]), self.centres[nodes[shares_node]]
            ),
        )
        layers = [
            np.frombuffer(links, np.int32).reshape(-1, 2 * DEGREE)
            for links in row["layers"]
        ]
        self.graph = HnswGraph(self.centres.astype(np.float32), layers)

    def near(
        self, asking: _ShardIndex, min_cosine: float, min_recall: float
    ) -> np.ndarray:
        """Return candidate pairs (node of `asking`, node of this shard) close enough to contain linked vectors."""
        beam_width = calibrate_beam_width(
            self.graph, asking.centres, min_cosine, min_recall
        )
        thresholds = (
            np.cos(np.arccos(min_cosine) + asking.radii + self.radii.max())
            - _SEARCH_MARGIN
        )
        return np.hstack(
            [
                np.array(pairs, np.int32)
                for pairs in self.graph.within(asking.centres, thresholds, beam_width)
            ]
        )


def calibrate_beam_width(
    graph: HnswGraph, queries: np.ndarray, min_cosine: float, min_recall: float
) -> int:
    """Double the beam width until recall against brute-force search reaches `min_recall` on two probe sets.

    One set is sampled from the real queries. Those may have no links at all, so the other is synthetic: vectors
    just within the threshold of a node, which are the hardest to find. A beam as wide as the graph is exhaustive.
    """
    rng = np.random.default_rng(0)
    anchors = rng.choice(graph.vectors, AUDIT_QUERIES).astype(np.float64)
    orthogonal = rng.standard_normal(anchors.shape)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), _SEARCH_MARGIN
    )
    angle = 0.99 * np.arccos(min_cosine)

    beam_width = min(FIRST_BEAM, len(graph.vectors))
    for probes in (
        np.cos(angle) * anchors + np.sin(angle) * orthogonal,
        rng.choice(queries, AUDIT_QUERIES),
    ):
        ground_truth = probes.astype(np.float32) @ graph.vectors.T >= min_cosine
        thresholds = np.full(len(probes), min_cosine - _SEARCH_MARGIN)
        while beam_width < len(graph.vectors):
            if (
                sum(
                    ground_truth[pairs].sum()
                    for pairs in graph.within(probes, thresholds, beam_width)
                )
                >= min_recall * ground_truth.sum()
            ):
                break
            beam_width = min(2 * beam_width, len(graph.vectors))
    return beam_width


def _link(graphs: pa.Table, min_cosine: float, min_recall: float) -> pa.Table:
    """Find links between two shards, or within one. Return a link count and one edge per linked vector."""
    if graphs["other"][0] not in graphs["shard"]:
        # The other shard has no vectors of this dimension.
        return pa.table(dict.fromkeys(("src", "dst", "n_links"), np.zeros(0, np.int64)))
    shards = [_ShardIndex(row) for row in graphs.sort_by("shard").to_pylist()]
    left, right = shards[0], shards[-1]
    node_pairs = right.near(left, min_cosine, min_recall)
    if left is right:
        shared_nodes = np.flatnonzero(left.members.lengths > 1)
        node_pairs = np.hstack(
            [
                np.sort(node_pairs[:, node_pairs[0] != node_pairs[1]], axis=0),
                [shared_nodes, shared_nodes],
            ]
        )
    else:
        node_pairs = np.hstack(
            [node_pairs, left.near(right, min_cosine, min_recall)[::-1]]
        )

    ids = np.concatenate([shard.ids for shard in shards])
    n_links = np.zeros(len(ids), np.int64)
    parents = np.arange(len(ids))
    candidates = RaggedArray.of_lengths(
        node_pairs[1, np.argsort(node_pairs[0])], np.bincount(node_pairs[0])
    )
    for node in np.flatnonzero(candidates.lengths):
        for left_rows, left_counts, right_rows, right_counts in _verify_candidates(
            left, node, right, np.unique(candidates[node]), min_cosine
        ):
            right_rows = right_rows + len(ids) - len(right.ids)
            n_links[left_rows] += left_counts
            n_links[right_rows] += right_counts
            _union(parents, np.append(left_rows, right_rows))
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "src": ids[linked],
            "dst": ids[_find(parents, linked)],
            "n_links": n_links[linked],
        }
    )


def _verify_candidates(
    left: _ShardIndex,
    node: int,
    right: _ShardIndex,
    candidates: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple]:
    """Yield connected vectors of `node` and its candidates as (left rows, new link counts, right rows, new link counts)."""
    left_rows = left.members[node]
    if left is right and node in candidates:
        yield left_rows, len(left_rows) - 1, left_rows[:0], 0
        candidates = candidates[candidates != node]

    # The triangle inequality accepts whole nodes at once, so a cluster of near-duplicates costs no more than one vector.
    max_angles = (
        _angular_distances(right.centres[candidates], left.centres[node])
        + left.radii[node]
        + right.radii[candidates]
    )
    fully_linked = max_angles < np.arccos(min_cosine) - _ANGLE_MARGIN
    if len(accepted_rows := right.members.take(candidates[fully_linked]).values):
        yield left_rows, len(accepted_rows), accepted_rows, len(left_rows)

    unverified_rows = right.members.take(candidates[~fully_linked]).values
    batch_size = _PRODUCTS_AT_ONCE // len(left_rows) + 1
    for start in range(0, len(unverified_rows), batch_size):
        right_rows = unverified_rows[start : start + batch_size]
        a = left.vectors[left_rows]
        b = right.vectors[right_rows]
        linked = (
            a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
            >= min_cosine
        )
        if (has_link := linked.any(axis=0)).any():
            yield left_rows, linked.sum(axis=1), right_rows[has_link], linked.sum(
                axis=0
            )[has_link]


def _find(parents: np.ndarray, items: np.ndarray) -> np.ndarray:
    while not np.array_equal(item_parents := parents[items], items):
        items = item_parents
    return items


def _union(parents: np.ndarray, items: np.ndarray) -> None:
    roots = _find(parents, items)
    parents[roots] = parents[items] = roots.min()


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _angular_distances(unit_a: np.ndarray, unit_b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip((unit_a * unit_b).sum(axis=1), -1, 1))
