"""Distance functions and containment predicates. Arguments can be column names, columns or numbers."""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the spherical Earth model used for all great-circle distances.
EARTH_RADIUS_KM = 6367.0

Value = Column | str | float
Boundary = Literal["include", "exclude"]


class Box(NamedTuple):
    """An axis-aligned bounding box. Fields default to the column names of a box table."""

    min_x: Value = "min_x"
    min_y: Value = "min_y"
    max_x: Value = "max_x"
    max_y: Value = "max_y"


def as_column(value: Value) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def includes_edges(boundary: Boundary) -> bool:
    if boundary not in ("include", "exclude"):
        raise ValueError(f"boundary must be 'include' or 'exclude', not {boundary!r}")
    return boundary == "include"


def in_box(x: Value, y: Value, box: Box, boundary: Boundary) -> Column:
    """Check whether the point is inside the box. Literal bounds allow predicate pushdown."""
    x, y, min_x, min_y, max_x, max_y = map(as_column, (x, y, *box))
    if includes_edges(boundary):
        return x.between(min_x, max_x) & y.between(min_y, max_y)
    return (x > min_x) & (x < max_x) & (y > min_y) & (y < max_y)


def is_valid_lat_lon(x: str = "x", y: str = "y") -> Column:
    """Check whether the columns hold a valid latitude and longitude. Null, NaN and infinity do not pass."""
    return F.expr(f"{x} BETWEEN -90D AND 90D AND {y} BETWEEN -180D AND 180D")


def squared_distance(x1: Value, y1: Value, x2: Value, y2: Value) -> Column:
    """Return dx^2 + dy^2. Used for ranking, because rounding in a square root can introduce ties."""
    dx = as_column(x1) - as_column(x2)
    dy = as_column(y1) - as_column(y2)
    return dx * dx + dy * dy


def planar_distance(x1: Value, y1: Value, x2: Value, y2: Value) -> Column:
    """Return the Euclidean distance in coordinate units, without wrapping at the antimeridian."""
    return F.sqrt(squared_distance(x1, y1, x2, y2))


def great_circle_km(lat1: Value, lon1: Value, lat2: Value, lon2: Value) -> Column:
    """Return the haversine distance in km between points given in degrees; exactly 0 for identical points."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    sin_lat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_lon = F.sin(F.radians(lon2 - lon1) / 2)
    half_chord = F.sqrt(
        sin_lat * sin_lat
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * sin_lon * sin_lon
    )
    # Clamp to 1, since rounding error can push antipodal points just outside the domain of asin.
    return F.asin(F.when(half_chord > 1.0, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_KM
    )


def unit_vector(lat: Value, lon: Value) -> tuple[Column, Column, Column]:
    """Convert a point to a 3D unit vector, so that Euclidean distance ranks the same as great-circle distance."""
    lat = F.radians(as_column(lat))
    lon = F.radians(as_column(lon))
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def half_side(d2: Value = "d2", rounds: Value = "rounds") -> Column:
    """Return half the side length of a square with initial half-diagonal sqrt(d2) after `rounds` area doublings."""
    return F.sqrt(_squared_half_diagonal(d2, rounds) / 2)


def in_square(x: Value, y: Value) -> Column:
    """Check whether the point is strictly inside the square defined by the columns cx, cy, d2 and rounds."""
    dx = as_column(x) - F.col("cx")
    dy = as_column(y) - F.col("cy")
    return F.greatest(dx * dx, dy * dy) * 2 < _squared_half_diagonal("d2", "rounds")


def _squared_half_diagonal(d2: Value, rounds: Value) -> Column:
    return as_column(d2) * F.pow(F.lit(2.0), as_column(rounds))
