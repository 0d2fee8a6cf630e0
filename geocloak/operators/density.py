"""A k-anonymous density map, in which every published count covers at least k people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocloak.sources.scratch import materialize

# Width in degrees of the single level-0 cell, whose origin is (-90, -180). Each level halves the side length.
ROOT_CELL_SIZE = 512.0
FINEST_LEVEL = 24

# Number of levels processed per shuffle, in blocks of at most 4^4 cells.
_LEVELS_PER_PASS = 5


def density_map(points: DataFrame, k: int) -> DataFrame:
    """Return the cells that contain at least `k` points not already counted in a finer published cell.

    Returns `level`, `cell_x`, `cell_y`, the count of those points as `n_points`, and the cell's bounds. Points are
    pre-aggregated at the finest level, so any number of colocated points becomes a single row.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    cell_size = ROOT_CELL_SIZE / 2**FINEST_LEVEL
    cells = points.selectExpr(
        f"floor((x + 90) / {cell_size}D) AS cell_x",
        f"floor((y + 180) / {cell_size}D) AS cell_y",
    )
    pending = cells.groupBy("cell_x", "cell_y").agg(F.count("*").alias("n_points"))
    published = []
    for start_level in range(FINEST_LEVEL, -1, -_LEVELS_PER_PASS):
        aggregated = materialize(_aggregate_levels(pending, start_level, k))
        pending = aggregated.filter("level IS NULL").drop("level")
        published.append(aggregated.filter("level IS NOT NULL"))

    cell_size = F.lit(ROOT_CELL_SIZE) / F.pow(2.0, "level")
    min_x = F.col("cell_x") * cell_size - 90
    min_y = F.col("cell_y") * cell_size - 180
    bounds = {
        "min_x": min_x,
        "min_y": min_y,
        "max_x": min_x + cell_size,
        "max_y": min_y + cell_size,
    }
    return reduce(DataFrame.union, published).withColumns(bounds)


def _aggregate_levels(cells: DataFrame, start_level: int, k: int) -> DataFrame:
    """Return the cells published in one pass, plus the remainder for the next coarser pass with a null `level`."""

    def ancestor_coords(levels_up: int | str) -> list:
        return [
            F.expr(f"shiftright({name}, {levels_up})") for name in ("cell_x", "cell_y")
        ]

    df = cells.withColumn(
        "block", F.xxhash64(*ancestor_coords(_LEVELS_PER_PASS - 1))
    ).repartition("block")
    df = df.withColumn("level", F.lit(None).cast("int"))
    for levels_up in range(_LEVELS_PER_PASS):
        n_unassigned = F.sum(F.when(F.isnull("level"), F.col("n_points"))).over(
            Window.partitionBy("block", *ancestor_coords(levels_up))
        )
        df = df.withColumn(
            "level",
            F.coalesce("level", F.when(n_unassigned >= k, start_level - levels_up)),
        )
    cell_x, cell_y = ancestor_coords(
        f"coalesce({start_level} - level, {_LEVELS_PER_PASS})"
    )
    by_cell = df.groupBy("level", cell_x.alias("cell_x"), cell_y.alias("cell_y"))
    return by_cell.agg(F.sum("n_points").alias("n_points"))
