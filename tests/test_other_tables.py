"""Tests for every job on realistic tables, tables with too few rows to build a square, and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from geocloak.plans.registry import discover_jobs
from tests.awkward import START_TIME, write_tables
from tests.compare import assert_tables_equal, run_sql, get_reference_sql

TABLES = {
    "empty": {},
    "sparse": {
        "nodes": [(1, 1, 1, START_TIME, 1, None, "POINT(1 2)")],
        "pois": [(5, 1.0, 1.0, "shop"), (6, 1.0, 2.0, None), (7, 1.0, 2.0, None)],
        "app_users": [(5, 1.0, 1.0, 2)],
        "location_reports": [(1, 5, START_TIME, START_TIME, 1.0, 1.0, 0.0, 0.0)],
        "friend_links": [(5, 5, None)],
        "query_boxes": [(1, 0.0, 0.0, 3.0, 3.0)],
        "poi_changes": [(1, 5, "delete", START_TIME, None, None, None)],
        "service_areas": [(1, "only", 0.0, 0.0, 3.0, 3.0)],
    },
}

JOBS_REQUIRING_K_POIS = (
    "private_nearest_neighbors",
    "private_neighbor_precision",
    "private_run_report",
)


@pytest.mark.slow
@pytest.mark.parametrize(
    "name", [name for name, job in discover_jobs().items() if get_reference_sql(job)]
)
def test_on_sample_tables(spark, sample_dir, name):
    job = discover_jobs()[name]
    assert_tables_equal(
        job(spark, sample_dir), run_sql(get_reference_sql(job), sample_dir)
    )


@pytest.fixture(
    scope="module", params=["empty", pytest.param("sparse", marks=pytest.mark.slow)]
)
def tiny(request, spark, tmp_path_factory):
    """Yield the data directory and a future for each selected job. Jobs are mostly idle, so they run concurrently."""
    data_dir = write_tables(
        tmp_path_factory.mktemp(request.param), **TABLES[request.param]
    )
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_on_tiny_tables"
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(6) as pool:
        yield data_dir, {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(), discover_jobs()[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", discover_jobs())
def test_on_tiny_tables(tiny, name):
    data_dir, futures = tiny
    if name in JOBS_REQUIRING_K_POIS:
        with pytest.raises(ValueError, match="number of POIs"):
            futures[name].result()
    elif sql := get_reference_sql(discover_jobs()[name]):
        assert_tables_equal(futures[name].result(), run_sql(sql, data_dir))
    else:
        assert futures[name].result().num_rows <= 12
