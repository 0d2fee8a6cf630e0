"""Backfill jobs that replay a table's full history through a streaming job and return its result.

Each job's tables and checkpoint are stored under `output`. Raw rows, which include true positions, land in
the separate `inbox` directory (`<output>.inbox` by default), which can also receive live data afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocloak.plans.inputs import (
    NN,
    SEED,
    K,
    resolve_output_folder,
    read_boxes,
    read_pois,
    read_users,
)
from geocloak.sources.tables import read_table
from geocloak.streaming.boxes import BoxAnonymity
from geocloak.streaming.cloaking import CloakReports, PrivateNeighbors
from geocloak.streaming.feeds import Inbox, backfill
from geocloak.streaming.job import StreamJob
from geocloak.streaming.nodes import NodeIngest
from geocloak.streaming.positions import AreaOccupancy, LatestPositions, SquareExits

BATCHES = 3

# The non-null column that defines each table's replay order.
_ARRIVAL = {
    "nodes": "id",
    "location_reports": "received_at",
    "poi_changes": "change_id",
}


def stream_node_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingests incoming node files into a point table and a quarantine table, loading each node exactly once."""
    return _backfill(
        NodeIngest(spark, resolve_output_folder(spark, output)),
        data_dir,
        "nodes",
        batches,
        inbox,
    )


def stream_latest_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintains each user's latest position. Late-arriving reports never overwrite newer ones."""
    job = LatestPositions(spark, resolve_output_folder(spark, output))
    return _backfill(job, data_dir, "location_reports", batches, inbox)


def stream_cloak_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = K,
    seed: int = SEED,
    batches: int = BATCHES,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Replaces the position in each incoming report with a surrogate POI before it is stored."""
    job = CloakReports(
        spark, resolve_output_folder(spark, output), read_pois(spark, data_dir), k, seed
    )
    return _backfill(job, data_dir, "location_reports", batches, inbox)


def stream_private_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = K,
    nn: int = NN,
    seed: int = SEED,
    batches: int = BATCHES,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Updates each user's private neighbour list as reports arrive."""
    job = PrivateNeighbors(
        spark,
        resolve_output_folder(spark, output),
        read_pois(spark, data_dir),
        k,
        nn,
        seed,
    )
    return _backfill(job, data_dir, "location_reports", batches, inbox)


def stream_area_occupancy(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = K,
    batches: int = BATCHES,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Counts active users per service area and hourly window, and flags windows with fewer than `k`."""
    areas = read_table(spark, data_dir, "service_areas")
    job = AreaOccupancy(spark, resolve_output_folder(spark, output), areas, k)
    return _backfill(job, data_dir, "location_reports", batches, inbox)


def stream_square_exits(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = K,
    batches: int = BATCHES,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Detects when users leave their anonymity square and therefore need a new surrogate."""
    users = read_users(spark, data_dir)
    pois = read_pois(spark, data_dir)
    job = SquareExits(spark, resolve_output_folder(spark, output), users, pois, k)
    return _backfill(job, data_dir, "location_reports", batches, inbox)


def stream_box_anonymity(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = K,
    batches: int = BATCHES,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Updates each box's POI count from the change feed and flags counts that drop below `k`."""
    boxes = read_boxes(spark, data_dir)
    pois = read_table(spark, data_dir, "pois")
    job = BoxAnonymity(spark, resolve_output_folder(spark, output), boxes, pois, k)
    return _backfill(job, data_dir, "poi_changes", batches, inbox)


def _backfill(
    job: StreamJob, data_dir: str, table: str, batches: int, inbox: str | None
) -> DataFrame:
    source = Inbox(job.spark, inbox or f"{job.output.rstrip('/')}.inbox", table)
    backfill(
        job, source, read_table(job.spark, data_dir, table), _ARRIVAL[table], batches
    )
    return job.result()
