"""Parse and validate raw rows into point tables."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocloak.functions.geometry import is_valid_lat_lon
from geocloak.functions.wkt import is_blank, parse_wkt_point
from geocloak.operators.ordering import with_position


def valid_points(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the rows with valid coordinates as a point table, with `key` as `id` and the extra `columns`."""
    return df.filter(is_valid_lat_lon()).selectExpr(f"{key} AS id", "x", "y", *columns)


def points_from_wkt(
    nodes: DataFrame, on_error: Literal["fail", "drop", "null"] = "fail"
) -> DataFrame:
    """Parse the WKT point in `geom` and add its first and second coordinates as `x` and `y`.

    `on_error` controls how malformed values are handled: fail the job, drop the row, or return nulls.
    A number that overflows a double is also an error, except that "null" leaves it infinite.
    """
    x, y = parse_wkt_point("geom")
    parsed = nodes.withColumns({"x": x, "y": y})
    is_finite = F.expr("abs(x) + abs(y) < double('inf')")
    if on_error == "null":
        return parsed
    if on_error == "drop":
        return _filter_without_pushdown(parsed, is_finite)
    if on_error == "fail":
        error = F.raise_error(
            F.expr("concat('node ', id, ' is not a finite two-dimensional point')")
        )
        return _filter_without_pushdown(
            parsed, F.when(is_finite, True).otherwise(error)
        )
    raise ValueError(f"on_error must be 'fail', 'drop' or 'null', not {on_error!r}")


def flip_coordinates(points: DataFrame) -> DataFrame:
    """Swap `x` and `y`. WKT puts longitude first, whereas point tables put latitude first."""
    return points.withColumns({"x": F.col("y"), "y": F.col("x")})


def validate_nodes(nodes: DataFrame) -> DataFrame:
    """Add latitude `x`, longitude `y` and a rejection `reason`, which is null for valid nodes."""
    reason = (
        F.when(is_valid_lat_lon(), None)
        .when(is_blank("geom"), "missing")
        .when(F.isnull("x"), "malformed")
        .otherwise("out_of_range")
    )
    return flip_coordinates(points_from_wkt(nodes, on_error="null")).withColumn(
        "reason", reason
    )


def node_points(nodes: DataFrame, *columns: str) -> DataFrame:
    """Return the valid nodes as a deduplicated point table with the extra `columns`."""
    parsed = points_from_wkt(
        nodes.select("id", "geom", *columns).distinct(), on_error="null"
    )
    return _filter_without_pushdown(
        flip_coordinates(parsed).select("id", "x", "y", *columns), is_valid_lat_lon()
    )


def rejected_nodes(nodes: DataFrame) -> DataFrame:
    """Return the deduplicated invalid nodes with all their columns, the `reason` and the row count as `copies`."""
    rejected = _filter_without_pushdown(
        validate_nodes(nodes).drop("x", "y"), F.isnotnull("reason")
    )
    return rejected.groupBy(*rejected.columns).agg(F.count("*").alias("copies"))


def filter_by_max_id(points: DataFrame, max_id: int | None) -> DataFrame:
    """Keep the points with `id` <= `max_id`. This is an id threshold, not a row count; None means no limit."""
    return points if max_id is None else points.filter(F.col("id") <= max_id)


def id_thresholds(
    points: DataFrame, fractions: Sequence[Fraction]
) -> list[tuple[int | None, int]]:
    """For each positive fraction, find the id threshold that selects that fraction of the points, rounded up.

    Returns (threshold id, number of points selected) pairs, or (None, 0) pairs if there are no points.
    """
    numbered, total = with_position(points.select("id"), ["id"])
    counts = [ceil(total * fraction) for fraction in fractions]
    threshold_rows = numbered.filter(
        F.col("position").isin([count - 1 for count in counts])
    )
    id_by_count = {row.position + 1: row.id for row in threshold_rows.collect()}
    return [(id_by_count.get(count), count) for count in counts]


def shared_locations(points: DataFrame) -> DataFrame:
    """Return the locations with multiple nodes: `n_nodes`, the lowest id as `first_id` and distinct `n_editors`."""
    return (
        points.groupBy("x", "y")
        .agg(
            F.count("*").alias("n_nodes"),
            F.min("id").alias("first_id"),
            F.count_distinct("editor_id").alias("n_editors"),
        )
        .filter("n_nodes > 1")
    )


def _filter_without_pushdown(parsed: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns without predicate pushdown, which would make Spark repeat the parsing."""
    return parsed.select(F.inline(F.when(condition, F.expr("array(struct(*))"))))
