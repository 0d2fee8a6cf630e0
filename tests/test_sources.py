"""Tests for file and database sources, published results and incremental tables."""

import random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geocloak.plans import ingest, neighbors
from geocloak.sources import results
from geocloak.sources.nodes_csv import read_nodes_csv, write_nodes_csv
from geocloak.sources.results import read_results, write_results
from geocloak.sources.scratch import get_shared_folder
from geocloak.sources.stored import IncrementalTable
from geocloak.sources.tables import SCHEMAS
from tests import brute
from tests.awkward import INVALID_GEOMETRIES, START_TIME
from tests.compare import assert_tables_equal, rows


def with_failing_filter(df):
    return df.filter("assert_true(id < 0) IS NULL")


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_results_round_trip(spark, tmp_path, format):
    values = [(1, [2, 3], 0.1, 'a,"b'), (2, [], None, "")]
    df = spark.createDataFrame(
        values, "id bigint, others array<bigint>, reach double, name string"
    )
    assert rows(write_results(df, str(tmp_path), format)) == rows(df)


def test_rerun_overwrites_results_only_on_success(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_results(spark, str(tmp_path))
    write_results(spark.range(3), str(tmp_path))
    write_results(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="is not true"):
        write_results(with_failing_filter(spark.range(9)), str(tmp_path))
    assert rows(read_results(spark, str(tmp_path))) == [(0,), (1,)]
    assert (
        rows(spark.read.parquet(str(tmp_path)))
        == rows(pq.read_table(tmp_path))
        == [(0,), (1,)]
    )
    assert rows(write_results(spark.range(1), str(tmp_path))) == [(0,)]


def test_failure_between_renames_preserves_previous_results(
    spark, tmp_path, monkeypatch
):
    write_results(spark.range(2), str(tmp_path))
    move_functions = iter([results.move_folder, Mock(side_effect=OSError)])
    monkeypatch.setattr(
        results, "move_folder", lambda *args: next(move_functions)(*args)
    )
    with pytest.raises(OSError):
        write_results(spark.range(3), str(tmp_path))
    assert rows(read_results(spark, str(tmp_path))) == [(0,), (1,)]


def test_unrelated_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="not a published result"):
        write_results(spark.range(1), str(tmp_path))


def test_pois_are_sorted_by_id(spark, tables, many_partitions):
    ids = [row[0] for row in ingest.pois_in_id_order(spark, tables).collect()]
    assert ids == sorted(brute.load(tables, "points"))


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (ingest.load_nodes_csv, "points", "id"),
        (neighbors.export_neighbor_lists, "lists", "user_id"),
    ],
)
def test_exports_are_sorted_across_files(
    spark, tables, tmp_path, many_partitions, job, table, key
):
    job(spark, tables, output=str(tmp_path))
    files = sorted((tmp_path / table).glob("part-*"))
    keys = [value for file in files for value in pq.read_table(file)[key].to_pylist()]
    assert len(files) > 1 and keys == sorted(set(keys))


def test_strict_validation_fails_after_reporting(spark, tables, tmp_path):
    with pytest.raises(
        ValueError, match=f"{len(INVALID_GEOMETRIES)} nodes are unusable"
    ):
        ingest.quarantine_bad_nodes(spark, tables, strict=True, output=str(tmp_path))
    counts = read_results(spark, f"{tmp_path}/counts").select("accepted", "rejected")
    assert rows(counts) == [
        (len(brute.load(tables, "usable")), len(INVALID_GEOMETRIES))
    ]
    assert {"tags", "tstamp", "reason"} <= set(
        read_results(spark, f"{tmp_path}/quarantine").columns
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(1)

    def make_random_text() -> str:
        return "".join(rng.choices('"",\\\n\r \t#a\ufeff\u2028', k=rng.randint(0, 6)))

    timestamp = START_TIME.replace(microsecond=123456)
    records = [
        (i, 1, None, timestamp, 1, make_random_text(), make_random_text())
        for i in range(5000)
    ]
    nodes = spark.createDataFrame(records, SCHEMAS["nodes"])
    write_nodes_csv(nodes, f"{tmp_path}/export")
    assert_tables_equal(read_nodes_csv(spark, f"{tmp_path}/export"), nodes)


def test_csv_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "nodes.csv").write_text("geom,id\nPOINT(1 2),3\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_nodes_csv(spark, str(tmp_path), "id bigint, geom string").collect()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf = {"spark.checkpoint.dir": "hdfs:///scratch"}
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_incremental_table_upserts_deletes_and_recovers_from_failed_commit(
    spark, tmp_path, small_limits
):
    table = IncrementalTable(spark, str(tmp_path), "id bigint, value int", key=["id"])

    def make_df(id_range, value):
        return spark.range(*id_range).withColumn("value", F.lit(value))

    table.commit(0, make_df((0, 4), 0))
    with pytest.raises(Exception, match="is not true"):
        table.commit(1, with_failing_filter(make_df((0, 9), 99)))
    assert table.steps() == [0]
    table.commit(1, make_df((2, 5), 1))
    table.commit(1, make_df((0, 9), 99))
    table.commit_differences(
        2, table.differences(table.read().filter("id IN (0, 2, 3)"), make_df((3, 4), 2))
    )
    table.commit(3, make_df((2, 3), 3))

    assert rows(table.read()) == [(1, 0), (2, 3), (3, 2), (4, 1)]
    assert rows(table.read(before=3)) == [(1, 0), (3, 2), (4, 1)]
    assert rows(table.read(before=2)) == [(0, 0), (1, 0), (2, 1), (3, 1), (4, 1)]
    assert rows(table.read(before=0)) == []
    assert rows(table.written_in(1, 2)) == [(3, 2), (4, 1)]
    assert len(list(tmp_path.glob("merged-*"))) == 1
