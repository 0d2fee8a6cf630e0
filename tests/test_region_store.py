"""Tests for region store queries: result correctness and partition pruning."""

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from geocloak.functions.geometry import Box
from geocloak.operators import anonymity, knn, ranges
from geocloak.plans import boxes, neighbors, squares, stores, stores_sql
from geocloak.sources.regions import RegionStore
from geocloak.spatial.index import compute_point_stats, plan_tiles
from tests.compare import assert_tables_equal, rows, run_sql, get_reference_sql
from tests.test_ranges import make_boxes_df
from tests.test_search_phases import scattered

pytestmark = pytest.mark.usefixtures("small_limits")


@pytest.fixture(scope="module")
def country(spark, small_limits, tmp_path_factory):
    """Return POIs spread over 10 x 10 degrees, with every tenth location duplicated, and the path to their store."""
    pois = scattered(spark, 3000, 0)
    pois = pois.union(pois.filter("id % 10 = 0").selectExpr("id + 5000", "x", "y"))
    store_dir = tmp_path_factory.mktemp("country")
    RegionStore(spark, str(store_dir)).write(pois)
    return pois, store_dir


@pytest.fixture
def readable_only(spark, country, tmp_path):
    """Return a factory that copies the store and corrupts regions not matching a predicate, so reading them fails."""

    def copy_store(is_readable) -> RegionStore:
        store = RegionStore(spark, str(shutil.copytree(country[1], tmp_path / "store")))
        readable_by_region = {
            region: is_readable(Box(*bounds))
            for region, _, *bounds in rows(store.manifest())
        }
        assert sum(readable_by_region.values()) < 0.7 * len(readable_by_region)
        for file in tmp_path.glob("store/points/region=*/*.parquet"):
            if not readable_by_region[int(file.parent.name.removeprefix("region="))]:
                file.write_bytes(b"not a table")
        return store

    return copy_store


def distance_to_box(box: Box, x: float, y: float) -> float:
    return float(
        np.hypot(
            max(box.min_x - x, x - box.max_x, 0), max(box.min_y - y, y - box.max_y, 0)
        )
    )


def intersects_boundary(region: Box, box: Box) -> bool:
    (low, high), (box_low, box_high) = np.reshape(region, (2, 2)), np.reshape(
        box, (2, 2)
    )
    return bool(
        ((box_low <= high) & (low <= box_high)).all()
        and not ((box_low < low) & (high < box_high)).all()
    )


@pytest.fixture(scope="module")
def catalogue(spark, tables, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("catalogue"))
    stores.store_poi_catalogue(spark, tables, output=store_dir)
    return store_dir


@pytest.mark.parametrize(
    "job",
    [
        boxes.range_query,
        boxes.range_count,
        boxes.containment_join,
        boxes.count_in_boxes,
        neighbors.knn_query,
        neighbors.knn_join,
        squares.k_anonymous_squares,
    ],
)
def test_store_backed_job_matches_reference_sql(spark, tables, catalogue, job):
    assert_tables_equal(
        job(spark, tables, store=catalogue), run_sql(get_reference_sql(job), tables)
    )


def test_localized_cloaking_prunes_distant_regions_without_changing_surrogates(
    spark, country, readable_only
):
    users = scattered(spark, 80, 1).selectExpr(
        "id", "3.8 + x / 25 AS x", "3.8 + y / 25 AS y"
    )
    store = readable_only(lambda region: distance_to_box(region, 4, 4) < 1.5)
    expected = anonymity.assign_surrogates(users, country[0], 10, seed=5)
    assert_tables_equal(
        anonymity.assign_surrogates(users, store.places(), 10, seed=5), expected
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read().collect()


@pytest.mark.parametrize(
    ("x", "y", "k"), [(4.0, 4.01, 1), (2.5, 7.0, 300), (-50.0, 5.0, 3)]
)
def test_knn_query_prunes_regions_beyond_kth_neighbor(country, readable_only, x, y, k):
    expected = knn.knn_query(country[0], x, y, k, ties="all")
    max_distance = expected.agg(F.max("distance")).first()[0]
    store = readable_only(lambda region: distance_to_box(region, x, y) <= max_distance)
    assert_tables_equal(knn.knn_query(store, x, y, k, ties="all"), expected)


def test_counts_read_only_boundary_regions(spark, country, readable_only):
    box = Box(-1.0, 0.5, 8.5, 11.0)
    store = readable_only(lambda region: intersects_boundary(region, box))
    [(n_inclusive, n_interior)] = rows(ranges.range_count(country[0], box))
    assert (
        rows(ranges.range_count(store, box)) == [(n_inclusive, n_interior)]
        and n_interior > 2000
    )
    assert rows(ranges.count_in_boxes(make_boxes_df(spark, box), store.places())) == [
        (0, n_interior, n_inclusive)
    ]


def test_search_store_reads_only_regions_near_query_boxes(
    spark, country, readable_only, tmp_path
):
    readable_only(lambda region: distance_to_box(region, 6, 2) < 1)
    box = Box(5.75, 1.75, 6.25, 2.25)
    nearest_ids = [
        row.id for row in knn.knn_query(country[0], 6, 2, 5).orderBy("rank").collect()
    ]
    expected = (0, ranges.range_query(country[0], box, "include").count(), nearest_ids)
    assert rows(
        stores.search_store(f"{tmp_path}/store", make_boxes_df(spark, box), 5)
    ) == [expected]


def test_new_session_reuses_store_unmodified_without_nodes_table(
    spark, tables, tmp_path
):
    def get_file_mtimes():
        return {file: file.stat().st_mtime_ns for file in Path(store_dir).rglob("*")}

    store_dir = f"{tmp_path}/store"
    boxes_path = shutil.copy(f"{tables}/query_boxes.parquet", tmp_path)
    stores.search_stored_regions(spark, tables, parts=5, store=store_dir)
    mtimes_before = get_file_mtimes()
    actual = stores.search_stored_regions(
        spark.newSession(), str(Path(boxes_path).parent), store=store_dir
    )
    assert_tables_equal(actual, run_sql(stores_sql.SEARCH_STORED_REGIONS, tables))
    assert get_file_mtimes() == mtimes_before
    with pytest.raises(ValueError, match="without `parts`"):
        anonymity.assign_surrogates(
            scattered(spark, 1, 0), RegionStore(spark, store_dir).places(), 1, seed=5
        )


def test_missing_store_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no points have been stored"):
        RegionStore(spark, str(tmp_path)).places()


def test_many_regions_stay_balanced_for_points_on_perpendicular_lines(spark):
    points = spark.range(200_000).selectExpr(
        "id", "id % 2 * id / 1e4 AS x", "(id + 1) % 2 * id / 1e4 AS y"
    )
    tiling = plan_tiles(
        points,
        "xy",
        compute_point_stats(points.selectExpr("*", "1L AS weight"), "xy")[1],
        regions=4096,
    )
    sizes = Counter(
        tiling.region[
            tiling.boxes[
                tiling.locate(np.array(points.select("x", "y").toArrow().columns))
            ]
        ]
    )
    assert (
        set(sizes) == set(range(4096))
        and max(sizes.values()) <= 1.25 * 200_000 / 4096 + 2
    )
