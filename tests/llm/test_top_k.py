import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from geocloak.llm import jobs, top_k
from geocloak.llm.top_k import SortedLists, top_k_search
from tests.llm.made_up import embeddings, sort_rows


def brute_force_top_k(rows, query_id_modulus, k):
    valid_rows = [
        (i, v)
        for i, v in rows
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    quantized = {
        i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in valid_rows
    }
    for query_id, query_vector in quantized.items():
        if query_id % query_id_modulus == 0:
            scores = {
                i: math.sumprod(query_vector, v)
                for i, v in quantized.items()
                if i != query_id and len(v) == len(query_vector)
            }
            top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
            yield from (
                (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
            )


def test_results_match_brute_force_with_ties_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_COMPONENTS", 500)
    coarse_vectors = (np.random.default_rng(0).integers(-2, 3, (600, 4)) / 300).tolist()
    edge_cases = [
        None,
        [],
        [0] * 4,
        [1, None, 1, 1],
        [math.nan] * 4,
        [math.inf] * 4,
        [1.0],
        [1e7, 1 / 256],
        [1e6, 3 / 256],
    ]
    rows = [
        *enumerate(coarse_vectors, -50),
        *zip(range(900, 999, 3), edge_cases),
        (None, [9] * 4),
        (-50, coarse_vectors[0]),
    ]
    actual = top_k_search(
        embeddings(spark, rows), F.col("vec_id") % 3 == 0, k=5
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_top_k(rows, 3, 5))


def test_empty_input_returns_no_rows(spark):
    assert top_k_search(embeddings(spark, []), F.lit(True), k=5).count() == 0


def test_score_bound_terminates_scan_early():
    vectors = np.floor(256 * np.random.default_rng(0).standard_normal((20_000, 3)))
    sorted_lists = SortedLists(np.arange(20_000), vectors)
    _, top_ids, _ = sorted_lists.top_k(np.full(20, -1), vectors[:20], k=5)
    assert (
        top_ids.reshape(20, 5).tolist()
        == np.argsort(-vectors[:20] @ vectors.T, kind="stable")[:, :5].tolist()
    )
    assert sorted_lists.n_scored < 0.3 * 20 * 20_000


def test_job_matches_brute_force(spark, sample_dir):
    columns = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_top_k(zip(columns["vec_id"], columns["embedding"]), 50, 5)
    assert sort_rows(
        jobs.best_inner_products(spark, sample_dir).collect()
    ) == sort_rows(expected)
