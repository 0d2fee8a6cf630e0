"""Tests for physical plan properties that affect cluster performance but not query results."""

import re

import pytest
from pyspark.sql import functions as F

from geocloak.operators import areas
from geocloak.operators.places import Places
from geocloak.operators.skew import salted_join
from geocloak.plans import boxes, neighbors, squares
from geocloak.spatial.index import PointIndex
from geocloak.spatial.shapes import Balls, Rectangles
from tests.brute import to_dataframe
from tests.compare import rows


@pytest.fixture
def shuffled_joins(spark, many_partitions):
    """Disable automatic broadcast joins so small tables are planned like large ones. Explicit hints still apply."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_task_load_fractions(df) -> list[float]:
    sizes = [
        size
        for _, size in rows(df.groupBy(F.spark_partition_id().alias("task")).count())
    ]
    return [size / sum(sizes) for size in sizes]


def test_range_count_uses_predicate_pushdown_and_column_pruning(spark, tables, capsys):
    plan = explain_plan(boxes.range_count(spark, tables), capsys)
    assert "GreaterThanOrEqual(x,47.25)" in plan and "LessThanOrEqual(y,-31.5)" in plan
    assert "ReadSchema: struct<x:double,y:double>" in plan


@pytest.mark.parametrize(
    "job", [neighbors.knn_join, squares.k_anonymous_squares, boxes.count_in_boxes]
)
def test_search_shuffles_once_by_tile_and_once_to_merge(spark, tables, capsys, job):
    plan = explain_plan(job(spark, tables), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan)


def test_colocated_probes_are_balanced_across_tasks(spark, small_limits):
    index = PointIndex(to_dataframe(spark, {i: (i // 20, i % 20) for i in range(400)}))
    probes = spark.range(3000).selectExpr("id", "3.2D AS x", "3.1D AS y", "1 AS need")
    balanced_fraction = 1 / spark.sparkContext.defaultParallelism
    assert (
        max(get_task_load_fractions(index.pairs(probes, Balls, ["id"])))
        <= 3 * balanced_fraction
    )


def test_colocated_points_are_balanced_across_tasks(spark, small_limits):
    index = PointIndex(to_dataframe(spark, dict.fromkeys(range(1500), (1, 1))))
    box = spark.sql(
        "SELECT 1 AS box_id, 0D AS min_x, 0D AS min_y, 2D AS max_x, 2D AS max_y"
    )
    assert max(get_task_load_fractions(index.pairs(box, Rectangles, ["box_id"]))) < 0.15


def test_salted_join_balances_hot_key_across_tasks(spark, shuffled_joins):
    reports = spark.range(60_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS user_id")
    users = spark.range(50_000).selectExpr("id AS user_id", "-id AS home")
    joined = salted_join(reports, users, "user_id", "left")
    assert max(get_task_load_fractions(joined)) < 0.25
    assert rows(joined) == rows(reports.join(users, "user_id", "left"))


def test_salted_join_splits_each_of_1000_hot_keys(spark, small_limits, shuffled_joins):
    reports = spark.range(40_000).selectExpr("id", "id % 1000 AS user_id")
    joined = salted_join(reports, spark.range(1000).toDF("user_id"), "user_id")
    partitions_per_key = (
        joined.select("user_id", F.spark_partition_id())
        .distinct()
        .groupBy("user_id")
        .count()
    )
    assert partitions_per_key.filter("count > 1").count() == 1000


@pytest.mark.parametrize("weight", [1, 2])
def test_hot_place_lookups_are_balanced_across_tasks(
    spark, small_limits, shuffled_joins, weight
):
    other_pois = dict.fromkeys(range(100, 3100), (9, 9))
    places = Places(
        to_dataframe(spark, dict.fromkeys(range(weight), (1, 1)) | other_pois)
    )
    lookups = spark.range(8000, numPartitions=8).selectExpr(
        "id", "0L AS point_id", f"{weight}L AS point_weight"
    )
    for actual, n_pois in (
        (places.expand(lookups), weight),
        (places.pick(lookups.selectExpr("*", "0L AS slot")), 1),
    ):
        assert max(get_task_load_fractions(actual)) <= 3 / 8
        assert rows(actual.select("id", "point_id")) == [
            (i, poi) for i in range(8000) for poi in range(n_pois)
        ]


def test_hot_area_is_balanced_across_tasks_above_broadcast_limit(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(areas, "MAX_BROADCAST_CELLS", 0)
    area = spark.sql(
        "SELECT 1 AS area_id, 0D AS min_x, 0D AS min_y, 9D AS max_x, 9D AS max_y"
    )
    joined = areas.join_areas(
        spark.range(4000).selectExpr("id", "1D AS x", "1D AS y"), area
    )
    assert joined.count() == 4000 and max(get_task_load_fractions(joined)) < 0.25


def test_samples_are_computed_once_when_shared_places_exceed_broadcast_limit(
    spark, small_limits
):
    places = Places(
        to_dataframe(spark, {0: (1, 1)} | dict.fromkeys(range(100, 130), (9, 9)))
    )
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    samples = spark.range(50).selectExpr(
        "id % 2 * 100 AS point_id", "id % 2 * 29 + 1 AS point_weight", "0L AS slot"
    )
    assert (
        len(rows(places.pick(samples.mapInArrow(count_rows, samples.schema))))
        == row_counter.value
        == 50
    )
