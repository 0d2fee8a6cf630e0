"""Tests that every deterministic job matches its brute-force reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from geocloak.plans.registry import discover_jobs
from tests.compare import assert_tables_equal, run_sql, get_reference_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a future for each selected job. Jobs run concurrently because they are mostly idle on tiny tables."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_on_awkward_tables"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, tables).toArrow(), JOBS[name])
            for name in (item.callspec.params["name"] for item in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_on_awkward_tables(results, tables, name):
    assert_tables_equal(
        results[name].result(), run_sql(get_reference_sql(JOBS[name]), tables)
    )
