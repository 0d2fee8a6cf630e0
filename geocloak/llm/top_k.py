"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Vectors are hash-partitioned into shards of bounded size, and each query block is searched against every shard. A
shard has one sorted list per dimension. A query scans each list from the top if its component is positive and from
the bottom otherwise, scoring the vectors it finds. The values at the current scan depth give an upper bound on the
score of any unseen vector, so the scan stops once that bound falls below the k-th best score. Spark then merges
the per-shard results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocloak.llm.vectors import as_matrix, filter_valid_vectors
from geocloak.operators.ordering import first_per_group
from geocloak.session import shuffle_partitions

# Approximate maximum number of vector components per shard or query block.
SHARD_COMPONENTS = 1 << 21

# Batch sizes: queries that scan the sorted lists together, and maximum vectors scored per matrix multiplication.
_QUERIES_AT_ONCE, _VECTORS_AT_ONCE = 128, 4096

_LONG = np.iinfo(np.int64)


def top_k_search(
    embeddings: DataFrame, is_query: Column, k: int, scale: float = 256.0
) -> DataFrame:
    """Find the top `k` other vectors for each row of `embeddings` (`vec_id`, `embedding`) that matches `is_query`.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`. The score is the inner product after quantizing each
    component x to floor(scale * x), clamped to the range of a long. Ties are broken by the smaller id, and a query
    with fewer than k candidates returns all of them. Only vectors of the same dimension are compared. See
    `vectors.filter_valid_vectors` for which rows are excluded and how duplicate ids are handled. Empty input gives
    empty output. Other columns are ignored, regardless of name.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors_df, n_components = filter_valid_vectors(embeddings)
    queries_df = vectors_df.filter(is_query)
    n_blocks = (queries_df.agg(F.sum("dim")).first()[0] or 0) // SHARD_COMPONENTS + 1
    n_shards = max(
        n_components // SHARD_COMPONENTS + 1,
        shuffle_partitions(vectors_df.sparkSession) // n_blocks,
    )

    def replicate_to_tiles(rows, tiles_expr):
        return rows.withColumn(
            "tile", F.expr(f"explode({tiles_expr})")
        ).repartitionById(n_shards * n_blocks, "tile")

    shard_expr = f"pmod(hash(vec_id), {n_shards})"
    block_expr = f"pmod(hash(vec_id), {n_blocks})"
    shards_df = replicate_to_tiles(
        vectors_df,
        f"sequence({shard_expr} * {n_blocks}, ({shard_expr} + 1) * {n_blocks} - 1)",
    )
    blocks_df = replicate_to_tiles(
        queries_df, f"sequence({block_expr}, {n_shards * n_blocks - 1}, {n_blocks})"
    )

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if query_block.num_rows and shard.num_rows:
            index = SortedLists(
                shard["vec_id"].to_numpy(),
                np.floor(scale * as_matrix(shard["embedding"])),
            )
            for start in range(0, query_block.num_rows, _QUERIES_AT_ONCE):
                batch = query_block.slice(start, _QUERIES_AT_ONCE)
                results.append(
                    index.top_k(
                        batch["vec_id"].to_numpy(),
                        np.floor(scale * as_matrix(batch["embedding"])),
                        k,
                    )
                )
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    tiles = blocks_df.groupBy("tile", "dim").cogroup(shards_df.groupBy("tile", "dim"))
    candidates_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    ranked_df = first_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """Per-dimension sorted index over one shard of integer-valued vectors. `n_scored` counts inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        id_order = np.argsort(ids)
        self._ids = ids[id_order]
        self._vectors = vectors[id_order]
        self._ascending = np.argsort(self._vectors, axis=0).astype(np.int32)
        self.n_scored = 0

    def top_k(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the query ids, vector ids and scores of each query's top k vectors, excluding the query itself."""
        n = len(self._ids)
        dimensions = np.arange(queries.shape[1])
        # Row index n is a sentinel that ranks below every real vector.
        best_rows = np.full((len(queries), k), n)
        best_scores = np.full((len(queries), k), _LONG.min)
        seen = np.zeros(n, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and not seen.all():
            prev_depth, depth = depth, min(2 * depth + 1, n)
            is_positive = queries[active] > 0
            from_top = self._ascending[::-1][prev_depth:depth, is_positive.any(axis=0)]
            from_bottom = self._ascending[prev_depth:depth, ~is_positive.all(axis=0)]
            prev_seen = seen.copy()
            seen[from_top] = seen[from_bottom] = True
            new_rows = np.flatnonzero(seen & ~prev_seen)
            for rows in np.split(
                new_rows, range(_VECTORS_AT_ONCE, len(new_rows), _VECTORS_AT_ONCE)
            ):
                scores = self._exact_scores(queries[active], rows)
                scores[query_ids[active, None] == self._ids[rows]] = _LONG.min
                current_best = best_rows[active], best_scores[active]
                best_rows[active], best_scores[active] = _merge_top_k(
                    *current_best, rows, scores
                )

            highest, lowest = self._vectors[
                self._ascending[[-depth, depth - 1]], dimensions
            ]
            terms = queries[active] * np.where(is_positive, highest, lowest)
            upper_bound = terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1)
            # Keep scanning on equality, since an unseen vector with a tied score could have a smaller id.
            active = active[
                np.maximum(upper_bound, _LONG.min) >= best_scores[active, -1]
            ]
        query_idx, rank_idx = np.nonzero(best_scores > _LONG.min)
        return np.stack(
            [
                query_ids[query_idx],
                self._ids[best_rows[query_idx, rank_idx]],
                best_scores[query_idx, rank_idx],
            ]
        )

    def _exact_scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products. Doubles are exact up to 2^53, so potentially larger ones use Python integers."""
        vectors = self._vectors[rows]
        self.n_scored += len(queries) * len(rows)
        may_lose_precision = (
            np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1))
            >= 2.0**52
        )
        scores = np.where(may_lose_precision, 0, queries @ vectors.T).astype(np.int64)
        for query_idx, vector_idx in np.argwhere(may_lose_precision):
            score = sum(
                int(a) * int(b) for a, b in zip(queries[query_idx], vectors[vector_idx])
            )
            scores[query_idx, vector_idx] = min(max(score, -_LONG.max), _LONG.max)
        return scores


def _merge_top_k(
    best_rows: np.ndarray, best_scores: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new `rows` and their `scores` into each query's current top k, sorted by descending score."""
    n_queries, k = best_rows.shape
    all_scores = np.hstack([best_scores, scores])
    all_rows = np.hstack([best_rows, np.broadcast_to(rows, scores.shape)])
    is_candidate = all_scores >= np.partition(all_scores, -k, axis=1)[:, [-k]]
    query_idx = np.nonzero(is_candidate)[0]
    rows = all_rows[is_candidate]
    scores = all_scores[is_candidate]
    order = np.lexsort((rows, ~scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx, np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return rows[top_k_idx], scores[top_k_idx]
