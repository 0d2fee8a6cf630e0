import numpy as np
import pytest

from geocloak.llm import embedding_dedup, jobs
from geocloak.llm.embedding_dedup import calibrate_beam_width, group_similar_embeddings
from geocloak.llm.hnsw import HnswGraph, build_graph
from tests.llm.graphs import find_connected_components
from tests.llm.made_up import embeddings, sort_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def near(rng, vectors, noise_scale):
    return l2_normalize(vectors) + noise_scale * l2_normalize(
        rng.standard_normal(vectors.shape)
    )


def brute_force_groups(vectors):
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = find_connected_components(np.argwhere(np.triu(adjacency)).tolist())
    return [
        (i, int(n), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, n in enumerate(adjacency.sum(axis=1))
    ]


@pytest.fixture(scope="module")
def vectors():
    """Return singletons, pairs near the threshold, and clusters ranging from exact duplicates to barely connected."""
    rng = np.random.default_rng(0)
    base = rng.standard_normal((3000, 48))
    pairs = near(rng, base[:600], rng.uniform(0.3, 0.6, (600, 1))) * 1000
    clusters = [
        near(rng, np.tile(base[-i], (200, 1)), s)
        for i, s in enumerate((0, 0.01, 0.1, 0.2, 0.33), 1)
    ]
    return rng.permutation(np.vstack([base, pairs, *clusters])).astype(np.float32)


def test_links_have_no_false_positives_and_high_recall(spark, vectors):
    actual = np.array(
        sorted(
            group_similar_embeddings(
                embeddings(spark, list(enumerate(vectors)))
            ).collect()
        )
    )
    expected = np.array(brute_force_groups(vectors))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert (expected[actual[:, 2], 2] == expected[:, 2]).all()
    assert actual[:, 1].sum() >= 0.999 * expected[:, 1].sum()
    assert (actual == expected).all(axis=1)[expected[:, 1] == 1].mean() >= 0.98


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    singletons = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, nan],
        [1, inf],
        [1, 0, 0],
        [-1, 0],
        [1],
    ]
    chain = [(20, [1, 0]), (20, [1, 0]), (21, [3e38, 1e38]), (-22, [1e-30, 0.8e-30])]
    at_threshold = [(30, [1, 0, 0, 0]), (31, [9, 3, 3, 1]), (32, [9, -3, -3, -1.001])]
    actual = group_similar_embeddings(
        embeddings(
            spark, [*enumerate(singletons), *chain, *at_threshold, (None, [1, 0])]
        )
    )
    expected = [(i, 0, i, True) for i in [*range(len(singletons)), 32, None]]
    expected += [(20, 1, -22, False)] * 2 + [(21, 2, -22, False), (-22, 1, -22, True)]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_job_uses_cosine_similarity_threshold_of_0_9(spark, tmp_path):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    around_threshold = np.vstack([base, near(rng, base, 0.48)]).astype(np.float32)
    embeddings(spark, list(enumerate(around_threshold))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = brute_force_groups(around_threshold)
    assert (
        sorted(jobs.embedding_near_duplicates(spark, str(tmp_path)).collect())
        == expected
    )
    assert 20 < sum(n_links for _, n_links, *_ in expected) < 70


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(embeddings(spark, [])).count() == 0


def test_calibration_increases_beam_width_when_recall_is_low(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "FIRST_BEAM", 2)
    rng = np.random.default_rng(1)
    nodes = l2_normalize(rng.standard_normal((4000, 64))).astype(np.float32)
    graph = HnswGraph(nodes, build_graph(nodes, same_from=0.99)[0])
    beam_width = calibrate_beam_width(graph, nodes, min_cosine=0.9, min_recall=0.95)
    assert len(graph.layers) == 3 and 2 < beam_width <= 64
    nearest = graph.search(l2_normalize(near(rng, nodes[-500:], 0.45)), beam_width)[0][
        :, 0
    ]
    assert (nearest == np.arange(3500, 4000)).mean() >= 0.92
