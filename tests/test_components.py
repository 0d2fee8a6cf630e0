"""Tests for connected components when the edges do not fit in a single task."""

import random

import pytest

from geocloak.operators import components
from tests.compare import rows


@pytest.mark.parametrize("block_edges", [40, 1 << 21])
def test_finds_chain_and_star_components_without_spatial_locality(
    spark, monkeypatch, block_edges
):
    monkeypatch.setattr(components, "MAX_BLOCK_EDGES", block_edges)
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(500, 650)),
        (2000, 2000),
    ]
    edge_rows = [
        (*edge, rng.uniform(-90, 90), rng.uniform(-180, 180)) for edge in edges
    ]
    edges_df = spark.createDataFrame(
        edge_rows, "src bigint, dst bigint, x double, y double"
    )

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        actual = dict(rows(components.connected_components(edges_df)))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(500, 650), 1000], 500
    ) | {2000: 2000}
