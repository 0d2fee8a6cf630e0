"""Tests for streaming jobs with late data, duplicate deliveries and mid-batch failures."""

import math
import shutil
from datetime import timedelta
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from geocloak.operators.anonymity import assign_surrogates, surrogate_lookup
from geocloak.operators.knn import knn_self_join
from geocloak.operators.reports import latest_positions
from geocloak.plans import streams, streams_sql
from geocloak.plans.inputs import read_boxes, read_pois, read_reports, read_users
from geocloak.sources import stored
from geocloak.sources.stored import IncrementalTable
from geocloak.sources.tables import SCHEMAS, read_table
from geocloak.streaming.boxes import BoxAnonymity
from geocloak.streaming.cloaking import CloakReports, PrivateNeighbors
from geocloak.streaming.feeds import Inbox
from geocloak.streaming.nodes import NodeIngest
from geocloak.streaming.positions import AreaOccupancy, LatestPositions, SquareExits
from tests import brute
from tests.awkward import HOTSPOT_POSITION, START_TIME
from tests.compare import assert_tables_equal, rows, run_sql


@pytest.fixture
def rough_ride(spark, tables, tmp_path):
    """Provide a runner that feeds a table to a job in two overlapping, hash-split batches and returns the job.

    The second batch fails right after its first table write, and a new job instance resumes processing.
    """

    def run_with_restart(make_job, table: str):
        history = read_table(spark, tables, table)
        inbox = Inbox(spark, f"{tmp_path}/inbox", table)
        bucket_expr = f"pmod(hash({history.columns[0]}), 10)"
        job = make_job(str(tmp_path))
        inbox.deliver(history.filter(f"{bucket_expr} < 6"))
        job.catch_up(inbox.stream())

        inbox.deliver(history.filter(f"{bucket_expr} > 3"))
        original_write = IncrementalTable._write

        def write_then_fail(*args):
            original_write(*args)
            raise RuntimeError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(IncrementalTable, "_write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="on purpose"):
                job.catch_up(inbox.stream())
        job = make_job(str(tmp_path))
        job.catch_up(inbox.stream())
        return job

    return run_with_restart


def make_reports_df(spark, positions: brute.Points, day: int):
    timestamp = START_TIME + timedelta(days=day)
    reports = [
        (day * 10**12 + user, user, timestamp, timestamp, *pos, 0.0, 0.0)
        for user, pos in positions.items()
    ]
    return spark.createDataFrame(reports, SCHEMAS["location_reports"])


def test_node_ingest(spark, tables, rough_ride):
    job = rough_ride(lambda output: NodeIngest(spark, output), "nodes")
    assert_tables_equal(job.result(), run_sql(streams_sql.STREAM_NODE_INGEST, tables))


def test_latest_positions(spark, tables, tmp_path, rough_ride):
    job = rough_ride(lambda output: LatestPositions(spark, output), "location_reports")
    # State must survive the batch replay, or these stale reports would overwrite newer positions.
    inbox = Inbox(spark, f"{tmp_path}/inbox", "location_reports")
    inbox.deliver(
        read_table(spark, tables, "location_reports").filter(
            "reported_at < '2025-03-04'"
        )
    )
    job.catch_up(inbox.stream())
    assert_tables_equal(
        job.result(), run_sql(streams_sql.STREAM_LATEST_POSITIONS, tables)
    )


def test_area_occupancy(spark, tables, rough_ride):
    areas = read_table(spark, tables, "service_areas")
    job = rough_ride(
        lambda output: AreaOccupancy(spark, output, areas, 10), "location_reports"
    )
    assert_tables_equal(
        job.result(), run_sql(streams_sql.STREAM_AREA_OCCUPANCY, tables)
    )


def test_square_exits(spark, tables, rough_ride):
    users = read_users(spark, tables)
    pois = read_pois(spark, tables)
    job = rough_ride(
        lambda output: SquareExits(spark, output, users, pois, 10), "location_reports"
    )
    assert_tables_equal(job.result(), run_sql(streams_sql.STREAM_SQUARE_EXITS, tables))


def test_box_anonymity(spark, tables, rough_ride):
    boxes = read_boxes(spark, tables)
    pois = read_table(spark, tables, "pois")
    job = rough_ride(
        lambda output: BoxAnonymity(spark, output, boxes, pois, 10), "poi_changes"
    )
    assert_tables_equal(job.result(), run_sql(streams_sql.STREAM_BOX_ANONYMITY, tables))


def test_cloaked_reports_do_not_depend_on_batching(spark, tables, rough_ride):
    pois = read_pois(spark, tables)
    job = rough_ride(
        lambda output: CloakReports(spark, output, pois, 10, 5), "location_reports"
    )
    actual = rows(job.result())
    squares = brute.squares(brute.load(tables, "reports"), brute.load(tables, "points"))
    assert [(report, anchor, n) for report, _, anchor, n, _ in actual] == [
        (report, square.anchor_id, len(square.candidates))
        for report, square in sorted(squares.items())
    ]
    assert all(
        surrogate in squares[report].candidates for report, *_, surrogate in actual
    )
    assert not {"x", "y", "anchor_id"} & set(job.cloaked.read().columns)

    batch_result = assign_surrogates(
        read_reports(spark, tables, "user_id"), pois, 10, 5
    )
    assert rows(batch_result.select("id", *job.result().columns[1:])) == actual


def test_private_neighbors_handle_bulk_and_incremental_updates(spark, tables, tmp_path):
    pois = brute.load(tables, "points")
    latest = rows(run_sql(streams_sql.STREAM_LATEST_POSITIONS, tables))
    users = {user: (x, y) for user, _, _, x, y in latest}

    def assert_matches_brute_force(result):
        actual = rows(result)
        squares = brute.squares(users, pois)
        surrogate_ids = {user: surrogate for user, _, _, surrogate, *_ in actual}
        assert all(surrogate_ids[user] in squares[user].candidates for user in users)
        cloaked = {user: pois[surrogate] for user, surrogate in surrogate_ids.items()}
        assert actual == [
            (
                u,
                rank,
                squares[u].anchor_id,
                surrogate_ids[u],
                v,
                pytest.approx(math.dist(cloaked[u], cloaked[v])),
            )
            for u, neighbor_ids in sorted(brute.neighbors(cloaked, cloaked, 5).items())
            for rank, v in enumerate(neighbor_ids, 1)
        ]

    assert_matches_brute_force(
        streams.stream_private_neighbors(
            spark, tables, batches=2, inbox=f"{tmp_path}/inbox", output=str(tmp_path)
        )
    )

    updates = {
        min(users): (10.0, 20.001),
        max(users): HOTSPOT_POSITION,
        -999: (47.25, -31.5),
        -998: (0.0, 1.0),
    }
    users |= updates
    inbox = Inbox(spark, f"{tmp_path}/inbox", "location_reports")
    inbox.deliver(make_reports_df(spark, updates, day=30))
    job = PrivateNeighbors(spark, str(tmp_path), read_pois(spark, tables), 10, 5, 5)
    job.catch_up(inbox.stream())
    assert_matches_brute_force(job.result())
    assert job.neighbors.written_in(3).count() < job.neighbors.read().count()


def test_private_neighbors_do_not_depend_on_batching(spark, tables, rough_ride):
    pois = read_pois(spark, tables)
    job = rough_ride(
        lambda output: PrivateNeighbors(spark, output, pois, 10, 5, 5),
        "location_reports",
    )
    users = latest_positions(
        read_table(spark, tables, "location_reports")
    ).withColumnRenamed("user_id", "id")
    batch_lookup = surrogate_lookup(assign_surrogates(users, pois, 10, 5)).checkpoint()
    assert_tables_equal(job.neighbors.read(), knn_self_join(batch_lookup, 5))


@pytest.mark.parametrize("whole_scan_bytes", [0, 1 << 20])
def test_user_who_loses_square_is_removed_from_all_neighbor_lists(
    spark, tmp_path, monkeypatch, whole_scan_bytes
):
    monkeypatch.setattr(stored, "WHOLE_SCAN_BYTES", whole_scan_bytes)
    shared_position = (1.0, 1.0)
    pois = brute.to_dataframe(spark, {1: shared_position, 2: shared_position})
    job = PrivateNeighbors(spark, str(tmp_path), pois, k=2, nn=5, seed=1)
    inbox = Inbox(spark, f"{tmp_path}/inbox", "location_reports")
    for day, positions in enumerate(
        [{7: (0.0, 0.0), 8: (2.0, 2.0)}, {7: shared_position}], 1
    ):
        inbox.deliver(make_reports_df(spark, positions, day))
        job.catch_up(inbox.stream())
    assert rows(job.neighbors.read()) == [(8, 1, 8, 0.0)]


def test_backfill_excludes_raw_reports_from_output_and_is_idempotent(
    spark, tables, tmp_path
):
    output = tmp_path / "cloaked"
    inbox = tmp_path / "cloaked.inbox"
    first_result = rows(
        streams.stream_cloak_reports(spark, tables, batches=1, output=str(output))
    )
    assert not any(
        "x" in pq.read_schema(file).names for file in output.rglob("*.parquet")
    )
    delivered_paths = sorted(inbox.iterdir())
    assert (
        rows(streams.stream_cloak_reports(spark, tables, batches=2, output=str(output)))
        == first_result
    )
    assert sorted(inbox.iterdir()) == delivered_paths


def count_scanned_rows(df) -> int:
    """Run the query and return the number of rows output by its Parquet scans. The plan must have no shuffles."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def test_key_lookup_cost_is_independent_of_table_size(spark, small_limits, tmp_path):
    def measure_lookup_cost(n_rows):
        table = IncrementalTable(
            spark, f"{tmp_path}/{n_rows}", "id bigint, value int", key=["id"]
        )
        table.commit(
            0, spark.range(n_rows).selectExpr("id", "1 AS value").repartition(2)
        )
        keys = spark.range(0, n_rows, n_rows // 10)
        assert rows(table.lookup(keys).select("id")) == rows(keys)
        return count_scanned_rows(table.around(keys))

    assert measure_lookup_cost(1_000_000) <= 1.2 * measure_lookup_cost(100_000)


@pytest.mark.parametrize("collected", [1 << 20, 500])
def test_lookup_of_scattered_key_ranges_scans_small_fraction_of_table(
    spark, small_limits, tmp_path, monkeypatch, collected
):
    monkeypatch.setattr(stored, "MAX_COLLECTED_KEYS", collected)
    table = IncrementalTable(spark, str(tmp_path), "id bigint, value int", key=["id"])
    table.commit(
        0, spark.range(-500_000, 500_000).selectExpr("id", "1 AS value").repartition(2)
    )
    keys = spark.range(-500_000, 500_000).filter("pmod(id, 50000) < 1000")
    assert (
        table.lookup(keys).count() == 20_000
        and count_scanned_rows(table.around(keys)) < 80_000
    )


def test_read_before_step_checks_few_folders_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    IncrementalTable(spark, str(tmp_path), "id bigint").commit(
        1, spark.range(1).coalesce(1)
    )
    for step in range(2, 1000):
        for prefix in ("step", "merged")[: 1 + (step % stored.MERGE_FAN_IN == 0)]:
            shutil.copytree(
                tmp_path / "step-0000000001", tmp_path / f"{prefix}-{step:010d}"
            )
    folders_spy = Mock(wraps=stored.complete_folders)
    monkeypatch.setattr(stored, "complete_folders", folders_spy)
    monkeypatch.setattr(stored, "list_paths", Mock(side_effect=AssertionError))
    assert (
        5
        < IncrementalTable(spark, str(tmp_path), "id bigint").read(before=1000).count()
        < folders_spy.call_count
        < 40
    )


def test_localized_report_batch_reads_only_nearby_pois(spark, small_limits, tmp_path):
    clustered_pois = {
        i: (i % 2 * 50 + i // 40 / 100, i // 2 % 20 / 100) for i in range(800)
    }
    CloakReports(
        spark, f"{tmp_path}/job", brute.to_dataframe(spark, clustered_pois), 10, 5
    )
    files = tmp_path.glob("job.pois/points/region=*/*.parquet")
    distant_files = [file for file in files if pq.read_table(file)["x"][0].as_py() > 9]
    for file in distant_files:
        file.write_bytes(b"deliberately corrupted")
    restarted = CloakReports(
        spark, f"{tmp_path}/job", brute.to_dataframe(spark, {}), 10, 5
    )
    restarted.apply(
        restarted.prepare(
            make_reports_df(spark, {7: (0.031, 0.032), 8: (0.05, 0.05)}, day=1)
        ),
        step=1,
    )
    assert distant_files and [
        poi % 2 for (poi,) in rows(restarted.cloaked.read().select("surrogate_id"))
    ] == [0, 0]


def test_small_table_lookup_does_not_evaluate_keys_eagerly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "WHOLE_SCAN_BYTES", 1 << 20)
    table = IncrementalTable(spark, str(tmp_path), "id bigint, value int", key=["id"])
    table.commit(0, spark.range(100).selectExpr("id", "1 AS value"))
    table.commit(1, spark.range(2).selectExpr("id", "2 AS value"))
    assert (
        table.around(
            spark.range(1).selectExpr("bigint(raise_error('computed')) AS id")
        ).count()
        == 100
    )
    assert rows(table.lookup(spark.range(1, 3))) == [(1, 2), (2, 1)]
    assert rows(table.lookup(spark.range(1, 3), before=0)) == []
