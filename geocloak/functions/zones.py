"""Multi-resolution grid index for looking up stored rows by location.

A row that covers a given radius is indexed under a single zone (grid cell), at the finest level whose cell width
is at least twice that radius. For any point within the radius, that zone is one of the four nearest at that level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells are 2^level degrees wide: roughly neighbourhood, city, country and global scale.
LEVELS = (-7, -2, 3, 10)


def zone(level: int, x: Column | str = "x", y: Column | str = "y") -> Column:
    """Return the id of the grid cell containing the point. Ids are unique across levels."""
    row, column = (F.floor(F.try_multiply(axis, F.lit(2.0**-level))) for axis in (x, y))
    return (level << 48) + row * (1 << 24) + column


def coverage_radius(level: int) -> float:
    """Return the radius that `get_nearby_zones` is guaranteed to cover: just under half a cell width."""
    return 0.49 * 2.0**level


def zone_for_radius(
    radius: Column, x: Column | str = "x", y: Column | str = "y"
) -> Column:
    """Return the zone under which to index a row that covers `radius`. A null radius means unbounded."""
    candidate_zones = (
        F.when(radius <= coverage_radius(level), zone(level, x, y))
        for level in LEVELS[:-1]
    )
    return F.coalesce(*candidate_zones, zone(LEVELS[-1], x, y))


def get_nearby_zones(points_df: DataFrame, levels: Sequence[int] = LEVELS) -> DataFrame:
    """Return the four nearest `zone` ids per level for each point `x`, `y`. The result may contain duplicates."""
    # Points in the same quadrant of a finest-level cell share their zones, so deduplicate on the quadrant centre.
    quadrant_width = 2.0 ** min(levels) / 2
    center_cols = (
        ((F.floor(F.col(axis) / quadrant_width) + 0.5) * quadrant_width).alias(axis)
        for axis in "xy"
    )
    zone_cols = (
        zone(level, F.col("x") + dx * 2.0**level, F.col("y") + dy * 2.0**level)
        for level in levels
        for dx in (-0.5, 0.5)
        for dy in (-0.5, 0.5)
    )
    return (
        points_df.select(*center_cols)
        .distinct()
        .select(F.explode(F.array(*zone_cols)).alias("zone"))
    )
