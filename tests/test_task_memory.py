"""Check that the peak memory of a search task does not grow with the input tables."""

import tracemalloc
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa

from geocloak.spatial.index import PointIndex, plan_tiles
from geocloak.spatial.merge import _sample_candidates_in_batches
from geocloak.spatial.packs import pack_rows
from geocloak.spatial.reports import KnnCollector, SumCollector, Tile
from geocloak.spatial.shapes import Balls, Discs, Squares
from geocloak.spatial.tasks import PointPartitioning, SpatialQuery, QueryExecutor
from geocloak.spatial.tiling import Tiling


def points(n: int, seed: int = 0) -> pa.RecordBatch:
    x, y = np.random.default_rng(seed).random((2, n))
    return pa.record_batch(
        {"id": seed * n + np.arange(n), "x": x, "y": y, "weight": np.ones(n, int)}
    )


def placement() -> PointPartitioning:
    return PointPartitioning(
        Tiling.balanced(np.random.default_rng(0).random((2, 2000)), 1.0, 100, np.inf),
        ("x", "y"),
    )


def peak_bytes(function, kind: str, n_batches: int) -> int:
    """Return peak NumPy memory in bytes while `function` packs a partition, asserting that no rows are lost."""
    tracemalloc.start()
    try:
        packed = function(points(10_000, seed) for seed in range(n_batches))
        assert sum(len(batch[kind].flatten()) for batch in packed) == n_batches * 10_000
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_point_packing_memory_is_bounded():
    measure_peak = partial(peak_bytes, placement().pack_points, "points")
    assert measure_peak(10) * 1.5 > measure_peak(100)


def test_large_packed_batch_is_split_into_small_probe_batches():
    [packs] = pack_rows(
        points(500_000).append_column("tile", pa.repeat(0, 500_000)), "probes"
    )
    packs = packs.append_column("points", pa.nulls(len(packs))).append_column(
        "leads", pa.repeat(True, len(packs))
    )
    batch_sizes = [
        len(probes)
        for tile_input in placement().tiles([packs])
        for probes in tile_input.asking
    ]
    assert sum(batch_sizes) == 500_000 and max(batch_sizes) < 100_000


def test_home_tile_routing_memory_is_bounded():
    executor = QueryExecutor(
        placement(), SpatialQuery(Balls, ["id"], KnnCollector(1, ["id"]))
    )

    def route_probes(batches):
        return executor.send_home(
            batch.rename_columns({"weight": "need"}) for batch in batches
        )

    assert peak_bytes(route_probes, "probes", 10) * 1.5 > peak_bytes(
        route_probes, "probes", 100
    )


def test_self_join_duplicate_pruning_memory_is_bounded():
    measure_peak = partial(
        peak_bytes,
        partial(replace(placement(), copies=5).pack_points, spare_as_probes=True),
        "points",
    )
    assert measure_peak(10) * 1.5 > measure_peak(100)


def test_layered_search_tile_size_is_bounded(spark):
    def get_max_tile_size(n):
        points_df = spark.range(n).selectExpr(
            "id", "rand(1) AS x", "rand(2) AS y", "id % 3 * 1e30 AS layer"
        )
        tiling = plan_tiles(points_df, ("x", "y", "layer"), {"rows": n})
        return tiling.size[tiling.boxes].max()

    assert get_max_tile_size(30_000_000) < 1.5 * get_max_tile_size(3_000_000)


def test_quadtree_tile_size_is_bounded(spark):
    points_df = spark.range(30_000_000).selectExpr("id", "rand(1) AS x", "rand(2) AS y")
    stats = {"rows": 30_000_000, "min_x": 0, "min_y": 0, "max_x": 1, "max_y": 1}
    tiling = plan_tiles(points_df, ("x", "y"), stats, quadtree=True)
    assert tiling.size[tiling.boxes].max() < 150_000


def test_cross_tile_routing_memory_is_bounded():
    executor = QueryExecutor(
        placement(),
        SpatialQuery(partial(Discs, radius2=0.0), ["id"], KnnCollector(1, ["id"])),
    )
    measure_peak = partial(peak_bytes, executor.send_everywhere, "probes")
    assert measure_peak(10) * 1.5 > measure_peak(100)


def measure_peak_memory(function):
    """Call `function` and return its result and peak NumPy memory in bytes."""
    tracemalloc.start()
    try:
        return function(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_square_routing_memory_is_bounded_as_tile_count_grows():
    n = 2000
    squares = points(n).rename_columns({"x": "cx", "y": "cy", "weight": "rounds"})
    squares = squares.append_column("d2", pa.repeat(100.0, n)).append_column(
        "limit", pa.repeat(0.0, n)
    )

    def measure_peak(n_tiles):
        tiling = Tiling.balanced(
            np.random.default_rng(0).random((2, 50 * n_tiles)), 1.0, 50, np.inf
        )
        routed = QueryExecutor(
            PointPartitioning(tiling, ("x", "y")),
            SpatialQuery(Squares, ["id"], SumCollector()),
        ).send_everywhere([squares])
        n_routed, peak_memory = measure_peak_memory(
            lambda: sum(len(batch["probes"].flatten()) for batch in routed)
        )
        assert n_routed == n * tiling.n_tiles
        return peak_memory

    assert measure_peak(100) * 2 > measure_peak(1000)


def test_candidate_sampling_memory_is_bounded_as_tile_count_grows():
    n = 2000

    def measure_peak(n_tiles):
        entries = points(n * n_tiles).rename_columns(
            ["point_id", "point_x", "point_y", "pool"]
        )
        entries = entries.append_column(
            "ticket", pa.array(np.repeat(np.arange(n), n_tiles))
        )
        candidates = pa.ListArray.from_arrays(
            np.arange(n + 1) * n_tiles, entries.to_struct_array()
        )
        sampled, peak_memory = measure_peak_memory(
            partial(_sample_candidates_in_batches, candidates)
        )
        assert len(sampled) == n
        assert sampled.to_pylist()[::97] == [
            _sample_candidates_in_batches(candidates[i : i + 1])[0].as_py()
            for i in range(0, n, 97)
        ]
        return peak_memory

    assert measure_peak(30) * 1.5 > measure_peak(300)


def test_memory_is_bounded_for_probes_without_home_tile_neighbors():
    n = 2000
    probes = (
        points(n)
        .rename_columns({"weight": "need"})
        .append_column("layer", pa.repeat(10.0, n))
    )
    [packs] = pack_rows(
        probes.append_column("limit", pa.repeat(4.0, n)).append_column(
            "tile", pa.repeat(0, n)
        ),
        "probes",
    )
    packs = packs.append_column("points", pa.nulls(len(packs))).append_column(
        "leads", pa.repeat(True, len(packs))
    )

    def measure_peak(n_tiles):
        # The sample has no points in the probes' layer, so any tile may contain their nearest neighbor.
        axes = ("x", "y", "layer")
        sample = np.random.default_rng(0).random((3, 50 * n_tiles)) * [[1], [1], [0]]
        tiling = Tiling.balanced(sample, 1.0, 50, np.inf)
        executor = QueryExecutor(
            PointPartitioning(tiling, axes),
            SpatialQuery(partial(Balls, centre=axes), ["id"], KnnCollector(1, ["id"])),
        )
        n_routed, peak_memory = measure_peak_memory(
            lambda: sum(
                len(batch["probes"].flatten())
                for batch in executor.answer_at_home([packs])
            )
        )
        assert n_routed == n * (tiling.n_tiles - 1)
        return peak_memory

    assert measure_peak(100) * 2 > measure_peak(1000)


def test_knn_memory_is_bounded_when_no_leaves_can_be_pruned():
    # All points on a ring are roughly equidistant from probes near its center, so every leaf must be scanned.
    angle = np.linspace(0, 2 * np.pi, 256, endpoint=False)
    n = 4000
    x, y = 1000 * np.cos(angle), 1000 * np.sin(angle)
    tile = Tile(
        pa.table({"id": np.arange(256), "x": x, "y": y, "weight": np.ones(256, int)}),
        ("x", "y"),
    )
    probes = points(n).rename_columns({"weight": "need"})
    batches, peak_memory = measure_peak_memory(
        lambda: list(
            SpatialQuery(Balls, ["id"], KnnCollector(1, ["id"])).answer(tile, probes)
        )
    )

    d2 = (probes["x"].to_numpy()[:, None] - x) ** 2 + (
        probes["y"].to_numpy()[:, None] - y
    ) ** 2
    assert (
        pa.Table.from_batches(batches).sort_by("id")["point_id"].to_pylist()
        == d2.argmin(axis=1).tolist()
    )
    assert peak_memory < 20e6


def test_points_per_task_are_bounded_as_index_grows(spark, monkeypatch):
    partitioned_dfs = []
    original_to_tasks = PointIndex._to_tasks

    def spy_to_tasks(*args):
        partitioned_dfs.append(original_to_tasks(*args))
        return partitioned_dfs[-1]

    monkeypatch.setattr(PointIndex, "_to_tasks", spy_to_tasks)
    monkeypatch.setattr("geocloak.spatial.index.shuffle_partitions", lambda _: 1)

    def get_max_points_per_task(n):
        index = PointIndex(
            spark.range(n).selectExpr("id", "rand(1) AS x", "rand(2) AS y"),
            distinct=True,
        )
        center_df = spark.range(1).selectExpr("id", "0.5D AS x", "0.5D AS y")
        assert (
            index.totals(center_df, partial(Discs, radius2=1.0), ["id"])
            .groupBy()
            .sum("weight")
            .first()[0]
            == n
        )
        pack_sizes_df = partitioned_dfs.pop().selectExpr(
            "task", "array_size(points) AS n"
        )
        return max(
            n_points for _, n_points in pack_sizes_df.groupBy("task").sum("n").collect()
        )

    assert get_max_points_per_task(1_500_000) < 1.5 * get_max_points_per_task(500_000)
