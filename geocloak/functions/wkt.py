"""Well-known text (WKT) helpers for points and boxes. WKT puts longitude first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching stays linear on long invalid input.
_NUMBER_PATTERN = r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)"
_POINT_PATTERN = (
    rf"(?i)\A\s*+POINT\s*+\(\s*+{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}\s*+\)\s*+\z"
)


def parse_wkt_point(geom: Column | str) -> tuple[Column, Column]:
    """Parse a 2D WKT point into its coordinates, in the order written. Return nulls for any other input."""
    first, second = (
        F.regexp_extract(geom, _POINT_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return first, second


def is_blank(geom: Column | str) -> Column:
    """Check whether the string is null, empty or only ASCII whitespace."""
    return ~F.coalesce(F.regexp_like(geom, F.lit(r"\S")), F.lit(False))


def point_to_wkt(lat: str, lon: str) -> Column:
    """Format the coordinates as a WKT point."""
    return F.format_string("POINT(%s %s)", lon, lat)


def box_to_wkt() -> Column:
    """Format the row's bounding box as a WKT polygon with anticlockwise winding order."""
    polygon_format = "POLYGON((%1$s %2$s, %3$s %2$s, %3$s %4$s, %1$s %4$s, %1$s %2$s))"
    return F.format_string(polygon_format, "min_y", "min_x", "max_y", "max_x")
