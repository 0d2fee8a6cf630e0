"""Row-wise geometry transformations on DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.functions.geometry import (
    Value,
    as_column,
    great_circle_km,
    planar_distance,
)
from geocloak.operators.skew import HotKeys


def offset_points(points: DataFrame, distance: Value, angle: Value) -> DataFrame:
    """Translate `x` and `y` by `distance` at `angle`, measured in degrees from +x towards +y."""
    distance = as_column(distance)
    angle = F.radians(as_column(angle))
    return points.withColumns(
        {
            "x": F.col("x") + distance * F.cos(angle),
            "y": F.col("y") + distance * F.sin(angle),
        }
    )


def make_boxes(df: DataFrame, x1: str, y1: str, x2: str, y2: str) -> DataFrame:
    """Replace two non-null opposite corners, given in any order, with the box's min/max bounds."""
    return df.select(
        *(name for name in df.columns if name not in (x1, y1, x2, y2)),
        F.least(x1, x2).alias("min_x"),
        F.least(y1, y2).alias("min_y"),
        F.greatest(x1, x2).alias("max_x"),
        F.greatest(y1, y2).alias("max_y"),
    )


def pad_boxes(boxes: DataFrame, margin: Value) -> DataFrame:
    """Expand each box by `margin` on every side."""
    margin = as_column(margin)
    lower_bounds = {name: F.col(name) - margin for name in ("min_x", "min_y")}
    return boxes.withColumns(
        lower_bounds | {name: F.col(name) + margin for name in ("max_x", "max_y")}
    )


def pair_distances(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join two tables of positions and add their planar `distance`.

    The right coordinates become `other_x` and `other_y`. The join keys of `left` may be skewed. Pass
    the hot keys as `hot` if they can be found more cheaply than with an extra scan of `left`.
    """
    renamed_right = right.withColumnsRenamed({"x": "other_x", "y": "other_y"})
    joined = (hot or HotKeys(left, on)).join(left, renamed_right)
    return joined.withColumn(
        "distance", planar_distance("x", "y", "other_x", "other_y")
    )


def haversine_distances(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    lon: str = "y",
    lat: str = "x",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like `pair_distances`, but also add the great-circle `km`. `lon` and `lat` name the coordinate columns."""
    km = great_circle_km(lat, lon, f"other_{lat}", f"other_{lon}")
    return pair_distances(left, right, on, hot).withColumn("km", km)
