"""Tests that the read cost of a micro-batch from one spatial cluster is roughly independent of history elsewhere.

This applies to a running stream. A restart costs more because Spark reloads the entire state store.
"""

import pytest
from pyspark.sql import functions as F

from geocloak.sources import stored
from geocloak.streaming.boxes import BoxAnonymity
from geocloak.streaming.cloaking import PrivateNeighbors
from geocloak.streaming.feeds import Inbox
from geocloak.streaming.homes import with_homes
from geocloak.streaming.positions import SquareExits

POINTS_PER_CLUSTER = 20_000


def make_clustered_points(spark, n_clusters: int, shift: float = 0.0):
    """Generate points in widely separated clusters (the `town` column), with ids interleaved across clusters."""
    x, y = (
        f"pmod(xxhash64(id div {n_clusters}, {axis}), 100000) / 1e6 + {shift}"
        for axis in (1, 2)
    )
    ids = spark.range(0, n_clusters * POINTS_PER_CLUSTER, numPartitions=2).selectExpr(
        "id", f"id % {n_clusters} AS town"
    )
    return ids.selectExpr(
        "id", "town", f"5 * town + 0.05 + {x} AS x", f"0.05 + {y} AS y"
    )


def reports(points, day: int):
    timestamp_expr = f"timestamp_seconds({day * 86400})"
    time_columns = (
        f"{timestamp_expr} AS reported_at",
        f"{timestamp_expr} AS received_at",
    )
    return points.selectExpr(
        f"{day * 10**9}L + id AS report_id", "id AS user_id", *time_columns, "x", "y"
    )


def changes(points, day: int):
    change_columns = (
        f"{day * 10**9}L + id AS change_id",
        f"timestamp_seconds({day * 86400}) AS changed_at",
    )
    return points.selectExpr(
        *change_columns, "id AS poi_id", "'modify' AS change_kind", "x", "y"
    )


def sample_pois(points):
    return points.filter("pmod(hash(y), 10) = 0").drop("town")


def square_exits(spark, output, points):
    return (
        SquareExits(spark, output, points, sample_pois(points), 10),
        "location_reports",
        reports,
    )


def private_neighbors(spark, output, points):
    return (
        PrivateNeighbors(
            spark, output, sample_pois(make_clustered_points(spark, 11)), 10, 5, 5
        ),
        "location_reports",
        reports,
    )


def box_anonymity(spark, output, points):
    boxes = points.selectExpr(
        "id AS box_id",
        "x AS min_x",
        "y AS min_y",
        "x + 0.002 AS max_x",
        "y + 0.002 AS max_y",
    )
    pois = points.selectExpr("id AS poi_id", "x", "y", "'shop' AS category")
    return BoxAnonymity(spark, output, boxes, pois, 10), "poi_changes", changes


def slow(make_job):
    return pytest.param(make_job, marks=pytest.mark.slow)


def get_total_bytes_read(spark) -> int:
    """Return the total bytes this session has read from tables, checkpoints and state files."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


@pytest.fixture
def counted_reads(spark, monkeypatch):
    """Disable small-table full scans and vectored reads; the latter bypass the file system's byte counter."""
    monkeypatch.setattr(stored, "WHOLE_SCAN_BYTES", 0)
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    yield
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


@pytest.mark.parametrize(
    "make_job", [square_exits, *map(slow, (private_neighbors, box_anonymity))]
)
def test_localized_batch_read_cost_is_independent_of_unrelated_history(
    spark, tmp_path, counted_reads, make_job
):
    def measure_bytes_read(n_clusters):
        job, table, make_events = make_job(
            spark, f"{tmp_path}/{n_clusters}", make_clustered_points(spark, n_clusters)
        )
        inbox = Inbox(spark, f"{job.output}.inbox", table)
        inbox.deliver(make_events(make_clustered_points(spark, n_clusters), day=1))
        query = job.start(inbox.stream(), processingTime="0 seconds")
        try:
            query.processAllAvailable()
            previous_result = job.result()
            bytes_before = get_total_bytes_read(spark)
            inbox.deliver(
                make_events(
                    make_clustered_points(spark, n_clusters, shift=0.01).filter(
                        "town = 0"
                    ),
                    day=2,
                ).coalesce(1)
            )
            query.processAllAvailable()
            bytes_read = get_total_bytes_read(spark) - bytes_before
        finally:
            query.stop()
        assert job.result().exceptAll(previous_result).count() > POINTS_PER_CLUSTER / 2
        return bytes_read

    assert measure_bytes_read(11) < 1.2 * measure_bytes_read(2)


def test_with_homes_requires_streaming_dataframe(spark):
    with pytest.raises(ValueError, match="only in a stream"):
        with_homes(
            spark.range(1).select("id", F.lit(0.0).alias("x"), F.lit(0.0).alias("y")),
            "id",
        )
