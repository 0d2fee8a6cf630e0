"""Tests for how spatial searches partition work and how much data they shuffle between tiles."""

import pytest
from pyspark.sql import functions as F

from geocloak.operators import anonymity, knn, ranges
from geocloak.operators.places import Places
from geocloak.plans import boxes, boxes_sql, private_search
from geocloak.plans.inputs import read_pois, read_users
from geocloak.sources.results import read_results
from geocloak.spatial import index, packs, search
from tests import brute
from tests.compare import assert_tables_equal, rows, run_sql
from tests.test_physical_plans import explain_plan, get_task_load_fractions

N_POINTS = 60_000


def scattered(spark, n: int, salt: int):
    x, y = (
        f"pmod(xxhash64(id, {salt}, '{axis}'), 1000000) / 1e5 AS {axis}"
        for axis in "xy"
    )
    return spark.range(n).selectExpr("id", x, y)


@pytest.fixture(autouse=True)
def in_tiles(monkeypatch):
    """Lower the thresholds so that tens of thousands of rows exercise the code paths intended for millions."""
    monkeypatch.setattr(index, "MIN_TASK_WORK", 4096)
    monkeypatch.setattr(index, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def home_visits(monkeypatch):
    """Capture the materialized first-phase output of every search."""
    captured, materialize = [], index.materialize

    def materialize_and_capture(df):
        df = materialize(df)
        captured.extend([df] * ("settled" in df.columns))
        return df

    monkeypatch.setattr(index, "materialize", materialize_and_capture)
    return captured


def count_packed_items(df, column: str) -> int:
    return df.agg(F.sum(F.size(column))).first()[0]


def test_parts_sets_task_count_without_changing_results(
    spark, sample_dir, tmp_path, monkeypatch, home_visits
):
    monkeypatch.setattr(packs, "PACK_ROWS", 8)

    def run_job(parts):
        report = private_search.private_run_report(
            spark, sample_dir, parts=parts, output=f"{tmp_path}/{parts}"
        )
        task_counts = [len(get_task_load_fractions(df)) for df in home_visits]
        home_visits.clear()
        return (
            task_counts,
            rows(report),
            rows(read_results(spark, f"{tmp_path}/{parts}/private_neighbors")),
        )

    (task_counts_2, *results_2), (task_counts_64, *results_64) = run_job(2), run_job(64)
    assert (
        task_counts_2 == [2, 2]
        and task_counts_64 == [64, 64]
        and results_2 == results_64
    )


def test_few_users_with_large_squares_are_partitioned_by_workload(spark):
    squares = spark.range(250, numPartitions=1).selectExpr(
        "id", "4D AS cx", "4D AS cy", "18D AS d2", "0 AS rounds"
    )
    assert (
        max(
            get_task_load_fractions(
                anonymity.find_candidate_places(
                    squares, Places(scattered(spark, 8000, 0), parts=4)
                )
            )
        )
        < 0.7
    )


def test_probe_fanout_stays_low_when_sample_size_is_capped(
    spark, monkeypatch, home_visits
):
    users = scattered(spark, 10_000, 1)
    pois = scattered(spark, N_POINTS, 2)
    results = []
    for max_sample in (1 << 21, 200):
        monkeypatch.setattr(index, "MAX_SAMPLE", max_sample)
        results.append(rows(knn.knn_join(users, pois, 10)))
    baseline_fanout, capped_fanout = (
        1 + count_packed_items(df, "probes") / 10_000 for df in home_visits
    )
    assert (
        1 < baseline_fanout < 1.07
        and 1 < capped_fanout < 1.07
        and results[0] == results[1]
    )


def test_self_join_reshuffles_only_boundary_points(spark, home_visits):
    points = scattered(spark, N_POINTS, 3)
    neighbors_df = knn.knn_self_join(points, 5)
    [first_phase] = home_visits
    assert (
        count_packed_items(first_phase, "probes") < 0.05 * N_POINTS
        and count_packed_items(first_phase, "points") < 0.13 * N_POINTS
    )

    positions = {i: (x, y) for i, x, y in rows(points)}
    boundary_ids = [
        i for (i,) in rows(first_phase.select(F.explode("probes.id")).distinct())
    ][:300]
    expected = brute.neighbors({i: positions[i] for i in boundary_ids}, positions, 5)
    actual = rows(
        neighbors_df.filter(F.col("user_id").isin(boundary_ids)).drop("distance")
    )
    assert actual == [
        (i, rank, neighbor_id)
        for i in boundary_ids
        for rank, neighbor_id in enumerate(expected[i], 1)
    ]


@pytest.mark.parametrize("is_self_join", [True, False])
def test_per_day_join_reshuffles_only_boundary_points(
    spark, monkeypatch, home_visits, is_self_join
):
    # Days 1 and 2 are dense (day 2 is on a grid with many ties), day 3 is sparse, and the sample misses day 0.
    day_expr = "CASE WHEN id < 4 THEN 0 WHEN id < 60 THEN 3 ELSE 1 + id % 2 END AS day"
    points = scattered(spark, N_POINTS, 8).selectExpr("*", day_expr)
    points = points.withColumns(
        {a: F.expr(f"if(day = 2, floor({a} * 32) / 32, {a})") for a in "xy"}
    )

    def join_per_day():
        if is_self_join:
            return knn.knn_self_join(points, 5, include_self=False, within="day")
        return knn.knn_join(
            points.withColumn("x", F.col("x") * 1.01), points, 5, within="day"
        )

    actual = join_per_day()
    [first_phase] = home_visits
    assert 0 < (count_packed_items(first_phase, "points") or 0) < 0.2 * N_POINTS

    monkeypatch.setattr(index, "MAX_BROADCAST_ROWS", N_POINTS)
    sort_keys = [(name, "ascending") for name in actual.columns]
    assert (
        actual.toArrow().sort_by(sort_keys).columns
        == join_per_day().toArrow().sort_by(sort_keys).columns
    )


def test_tiles_shared_across_tasks_emit_boundary_points_once(spark):
    points = scattered(spark, 20_000, 7)
    assert rows(knn.knn_self_join(points, 3, parts=12)) == rows(
        knn.knn_self_join(points, 3, parts=1)
    )


def test_self_join_prunes_and_distributes_skewed_location(spark, home_visits):
    points = scattered(spark, N_POINTS, 4).selectExpr(
        "id", *(f"if(id % 3 = 0, 5D, {axis}) AS {axis}" for axis in "xy")
    )
    hotspot = knn.knn_self_join(points, 2, include_self=False).filter(
        "user_id % 3 = 0 AND user_id > 3"
    )
    assert rows(hotspot.groupBy("nearest_neighbor_id").count()) == [
        (0, N_POINTS // 3 - 2),
        (3, N_POINTS // 3 - 2),
    ]
    assert (
        max(get_task_load_fractions(home_visits[0].select(F.explode("settled")))) < 0.25
    )


@pytest.mark.parametrize(
    ("job", "sql", "exchanges"),
    [
        (boxes.containment_join, boxes_sql.CONTAINMENT_JOIN, 0),
        (boxes.count_in_boxes, boxes_sql.COUNT_IN_BOXES, 1),
    ],
    ids=["pairs", "counts"],
)
def test_small_box_table_uses_map_side_join(
    spark, awkward_dir, monkeypatch, capsys, job, sql, exchanges
):
    monkeypatch.setattr(search, "SCAN_BLOCK_POINTS", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        actual = job(spark, awkward_dir)
        plan = explain_plan(actual, capsys)
        assert_tables_equal(actual, run_sql(sql, awkward_dir))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "pois.parquet" in plan and "ExistingRDD" not in plan
    assert (
        plan.count(") Exchange") == plan.count("hashpartitioning(box_id") == exchanges
    )


@pytest.mark.parametrize("parts", [None, 3])
def test_small_catalogue_is_broadcast_and_matches_tiled_results(
    spark, awkward_dir, monkeypatch, parts
):
    users = read_users(spark, awkward_dir)
    pois = read_pois(spark, awkward_dir)
    monkeypatch.setattr(index, "USUAL_TILE_POINTS", 70)

    def run_searches():
        surrogates = anonymity.assign_surrogates(
            users, Places(pois, parts=parts), 10, seed=5
        )
        return [
            surrogates,
            knn.knn_join(users, pois, 3, parts=parts),
            knn.knn_self_join(pois, 3, parts=parts),
        ]

    tiled_results = run_searches()
    monkeypatch.setattr(index, "MAX_BROADCAST_ROWS", pois.count())
    for actual, expected in zip(run_searches(), tiled_results):
        assert len(get_task_load_fractions(actual)) == (
            parts or spark.sparkContext.defaultParallelism
        )
        assert_tables_equal(actual, expected)


def test_point_scan_rejects_probes_over_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(search, "MAX_BROADCAST_PROBES", 3)
    points = scattered(spark, 50, 5)
    probes = scattered(spark, 4, 6)
    probes = probes.selectExpr(
        "id AS box_id", "0D AS min_x", "0D AS min_y", "x AS max_x", "y AS max_y"
    )
    with pytest.raises(ValueError, match="at most 3 probes"):
        search.PointScan(points).pairs(probes, ranges.Rectangles, ["box_id"])
    assert ranges.count_in_boxes(probes, points).count() == 4
