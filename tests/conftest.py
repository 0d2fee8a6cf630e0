import os
from pathlib import Path

import pytest

from geocloak.operators import places, skew
from geocloak.session import get_session
from geocloak.sources import stored
from geocloak.spatial import index, packs, search, tasks
from tests.awkward import write_edge_case_tables

# The test tables are tiny, so the JVM's optimizing JIT compiler would cost more time than it saves.
JAVA_OPTIONS = (
    "-Xmx4g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables-seed", type=int, default=1, help="draws other awkward tables"
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes jobs that use the session time zone for UTC days or hours.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    os.environ.setdefault("_JAVA_OPTIONS", JAVA_OPTIONS)
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the realistic sample dataset with 10,000 POIs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, pytestconfig) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, pytestconfig.getoption("--tables-seed"))
    return str(data_dir)


@pytest.fixture(scope="module")
def small_limits():
    """Lower the size thresholds so that a few hundred rows exercise the code paths meant for billions."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(index, "USUAL_TILE_POINTS", 70)
        patch.setattr(index, "MAX_BROADCAST_ROWS", 5)
        patch.setattr(index, "MIN_TASK_WORK", 60)
        patch.setattr(search, "MAX_BROADCAST_PROBES", 10)
        patch.setattr(search, "SCAN_BLOCK_POINTS", 100)
        patch.setattr(tasks, "MIN_RIM_POINTS", 30)
        patch.setattr(packs, "PACK_ROWS", 4)
        patch.setattr(places, "BUCKET_POINTS", 40)
        patch.setattr(places, "LISTING_BUCKET_POINTS", 10)
        patch.setattr(places, "MAX_BROADCAST_POINTS", 20)
        patch.setattr(skew, "MIN_HOT_ROWS", 10)
        patch.setattr(stored, "MERGE_FAN_IN", 2)
        patch.setattr(stored, "MAX_NAMED_KEYS", 200)
        patch.setattr(stored, "WHOLE_SCAN_BYTES", 0)
        yield


@pytest.fixture(scope="module")
def tables(awkward_dir, small_limits) -> str:
    """Return the directory of the edge-case tables, with limits lowered so they split into many tiles."""
    return awkward_dir


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that tests exercise partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
