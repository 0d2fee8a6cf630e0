"""Transformations on device position reports, which may arrive late or be duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.functions.geometry import is_valid_lat_lon
from geocloak.functions.times import utc_date
from geocloak.operators.knn import neighbor_lists
from geocloak.operators.ordering import with_previous
from geocloak.sources.scratch import materialize


def filter_tracked_reports(reports: DataFrame) -> DataFrame:
    """Keep the reports with a user id, a timestamp and valid coordinates. Supports streaming input."""
    return reports.filter("user_id IS NOT NULL AND reported_at IS NOT NULL").filter(
        is_valid_lat_lon()
    )


def latest_positions(reports: DataFrame, *group_columns: str) -> DataFrame:
    """Return each user's latest tracked report by event time, then by report id. Supports streaming input.

    `group_columns` names additional grouping columns, such as a day.
    """
    return (
        filter_tracked_reports(reports)
        .groupBy("user_id", *group_columns)
        .agg(F.expr("max(struct(reported_at, report_id, x, y)) AS last"))
        .select(
            "user_id",
            *group_columns,
            "last.report_id",
            "last.reported_at",
            "last.x",
            "last.y",
        )
    )


def daily_neighbor_changes(reports: DataFrame, nn: int) -> DataFrame:
    """Return each user's `nn` nearest other users at the end of each UTC day, as `neighbor_ids`.

    `n_kept` counts the neighbours retained from the previous day; null if the user has no position for that day.
    """
    reports_with_day = reports.withColumn("day", F.unix_date(utc_date("reported_at")))
    positions = latest_positions(reports_with_day, "day").selectExpr(
        "user_id AS id", "x", "y", "day"
    )
    daily_neighbors = neighbor_lists(materialize(positions), nn, within="day")
    previous_day_window = (
        "PARTITION BY user_id ORDER BY day RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return daily_neighbors.selectExpr(
        "date_from_unix_date(day) AS report_date",
        "user_id",
        "neighbor_ids",
        f"bigint(array_size(array_intersect(neighbor_ids, first(neighbor_ids) OVER ({previous_day_window}))))"
        " AS n_kept",
    )


def square_exits(visits: DataFrame, *columns: str) -> DataFrame:
    """Return the reports where `inside` turned false since the user's previous report, with the extra `columns`."""
    lagged = with_previous(visits, "user_id", ["reported_at", "report_id"])
    return lagged.filter("previous.inside AND NOT inside").selectExpr(
        "report_id",
        "user_id",
        "reported_at",
        "previous.report_id AS previous_report_id",
        *columns,
    )
