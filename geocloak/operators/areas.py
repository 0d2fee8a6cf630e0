"""Spatial join between points and large reporting areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.functions.geometry import Box, in_box

CELL_DEGREES = 4
MAX_BROADCAST_CELLS = 500_000
SALTS = 256


def join_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each point to every `area_id` that strictly contains it. `points` may be a streaming DataFrame.

    Areas are few and large, so an equi-join on a coarse grid suits them better than indexing the
    points. Their cells are broadcast if the row count is small enough. Otherwise the join key is salted
    to mitigate skew, because a single cell may contain a major city.
    """

    def cell_expr(column: str) -> str:
        return f"floor(least(greatest({column}, -180), 180) / {CELL_DEGREES})"

    area_cells = areas.filter("min_x < max_x AND min_y < max_y").selectExpr(
        "area_id",
        *Box(),
        *(
            f"explode(sequence({cell_expr(f'min_{axis}')}, {cell_expr(f'max_{axis}')})) AS cell_{axis}"
            for axis in "xy"
        ),
    )
    point_cells = points.withColumns(
        {f"cell_{axis}": F.expr(cell_expr(axis)) for axis in "xy"}
    )
    if area_cells.count() <= MAX_BROADCAST_CELLS:
        joined = point_cells.join(F.broadcast(area_cells), ["cell_x", "cell_y"])
    else:
        salted_cells = area_cells.selectExpr(
            "*", f"explode(sequence(0, {SALTS - 1})) AS salt"
        ).hint("merge")
        joined = point_cells.selectExpr("*", f"pmod(hash(*), {SALTS}) AS salt").join(
            salted_cells, ["cell_x", "cell_y", "salt"]
        )
    matched = joined.filter(in_box("x", "y", Box(), "exclude"))
    return matched.select("area_id", *points.columns)
