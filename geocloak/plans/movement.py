"""Jobs that project device movement and measure users' distances from home and from their friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocloak.operators import geometry, reports, social
from geocloak.plans.inputs import NN, read_reports, read_users
from geocloak.sources.tables import read_table


def offset_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each report's position one minute ahead, using its speed and heading."""
    return _project_next_positions(spark, data_dir).selectExpr(
        "report_id", "x AS new_x", "y AS new_y"
    )


def movement_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bounding box of each device's projected path in the minute after a report."""
    movements = _project_next_positions(spark, data_dir).drop("speed", "heading")
    return geometry.make_boxes(movements, "start_x", "start_y", "x", "y")


def distances_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planar distance between each report and its user's home position."""
    homes = read_users(spark, data_dir).withColumnRenamed("id", "user_id")
    distances = geometry.pair_distances(
        read_reports(spark, data_dir, "user_id"), homes, "user_id"
    )
    return distances.selectExpr("id AS report_id", "user_id", "distance")


def haversine_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance (`km`) and planar `distance` between linked friends."""
    links = read_table(spark, data_dir, "friend_links")
    return social.friend_distances(links, read_users(spark, data_dir)).drop("d2")


def daily_neighbor_changes(
    spark: SparkSession, data_dir: str, *, nn: int = NN
) -> DataFrame:
    """Compute the neighbour lists for each UTC day, and count the neighbours retained from the previous day."""
    return reports.daily_neighbor_changes(
        read_table(spark, data_dir, "location_reports"), nn
    )


def _project_next_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_reports = (
        read_reports(spark, data_dir, "speed", "heading")
        .filter("abs(speed) < double('inf') AND abs(heading) < double('inf')")
        .selectExpr(
            "id AS report_id",
            "x",
            "y",
            "x AS start_x",
            "y AS start_y",
            "speed",
            "heading",
        )
    )
    return geometry.offset_points(valid_reports, "speed", "heading")
