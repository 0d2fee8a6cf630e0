"""Range queries, counts and sampling over the points in rectangles and discs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.functions.geometry import Boundary, Box, in_box, includes_edges
from geocloak.functions.randomness import random_long
from geocloak.operators.geometry import pad_boxes
from geocloak.operators.places import Places
from geocloak.sources.regions import RegionStore
from geocloak.spatial.index import PointIndex
from geocloak.spatial.merge import (
    add_up,
    truncate_at_cumulative_weight,
    with_empty_parts,
)
from geocloak.spatial.reports import LOCATION_COLUMNS, SumCollector
from geocloak.spatial.search import PointScan
from geocloak.spatial.shapes import ClosedRectangles, Discs, Rectangles


def range_query(
    points: DataFrame | RegionStore, box: Box, boundary: Boundary
) -> DataFrame:
    """Return the points inside one rectangle. `boundary` controls whether its edges are included."""
    points = (
        points.read_box(box).drop("region")
        if isinstance(points, RegionStore)
        else points
    )
    return points.filter(in_box("x", "y", box, boundary))


def range_count(points: DataFrame | RegionStore, box: Box) -> DataFrame:
    """Count the points in a rectangle, returning one row with `n_with_edges` and `n_inside`.

    For a `RegionStore`, only the tiles on the rectangle's edge are read. Interior tiles use their stored counts.
    """
    points, n_covered = (
        points.read_edge(box) if isinstance(points, RegionStore) else (points, 0)
    )
    return range_query(points, box, "include").agg(
        (F.count("*") + n_covered).alias("n_with_edges"),
        (F.count_if(in_box("x", "y", box, "exclude")) + n_covered).alias("n_inside"),
    )


def containment_join(
    boxes: DataFrame, points: DataFrame | Places, boundary: Boundary = "exclude"
) -> DataFrame:
    """Join each box to the points it contains, returning `box_id` and the point's columns."""
    boxes = _select_bounds(boxes)
    shape = ClosedRectangles if includes_edges(boundary) else Rectangles
    if isinstance(points, Places):
        matches, points = (
            points.expand(
                points.index.pairs(boxes, shape, ["box_id"], LOCATION_COLUMNS)
            ),
            points.points,
        )
    else:
        matches = (_try_build_point_scan(boxes, points) or PointIndex(points)).pairs(
            boxes, shape, ["box_id"], points.columns
        )
    return matches.selectExpr(
        "box_id", *(f"point_{name} AS {name}" for name in points.columns)
    )


def count_in_boxes(boxes: DataFrame, points: DataFrame | Places) -> DataFrame:
    """Count the points per `box_id`, including empty boxes: `n_points` strictly inside, and `n_with_edges`."""
    scan = isinstance(points, DataFrame) and _try_build_point_scan(
        _select_bounds(boxes), points.select("id", "x", "y")
    )
    partials = (scan or Places.of(points).index).totals(
        _select_bounds(boxes), ClosedRectangles, ["box_id"]
    )
    return (
        with_empty_parts(partials, boxes.select("box_id"))
        .groupBy("box_id")
        .agg(
            F.expr("sum(weight) FILTER (WHERE grade = 0) AS n_points"),
            F.expr("sum(weight) AS n_with_edges"),
        )
    )


def sum_in_boxes(boxes: DataFrame, points: DataFrame, value_column: str) -> DataFrame:
    """Sum `value_column` over the points strictly inside each `box_id`. Empty boxes are omitted."""
    location_sums = points.groupBy("x", "y").agg(
        F.min("id").alias("id"), F.sum(value_column).alias(value_column)
    )
    partials = PointIndex(location_sums).totals(
        _select_bounds(boxes), Rectangles, ["box_id"], [value_column]
    )
    return partials.groupBy("box_id").agg(F.sum(value_column).alias(value_column))


def estimate_in_boxes(
    boxes: DataFrame, points: DataFrame, tolerance: float
) -> DataFrame:
    """Approximate the point count per `box_id` as `estimate`, using grid counts instead of an index.

    Only points nearer to an edge than `tolerance` times the box's longer side can be miscounted. Each box uses
    the coarsest grid whose snapping error stays within that distance, and sums the cells whose centres it contains.
    The cost per box therefore depends on the tolerance and not on point density.
    """
    if tolerance <= 0:
        raise ValueError(f"the tolerance must be positive, not {tolerance}")
    max_cell_width = F.expr("greatest(max_x - min_x, max_y - min_y)") * (
        1.99 * tolerance
    )
    cell_width = F.pow(4.0, F.floor(F.log(4.0, max_cell_width)))
    boxes_with_width = (
        _select_bounds(boxes)
        .withColumn("width", cell_width)
        .filter("width > 0 AND min_x < max_x AND min_y < max_y")
    )
    # Safe to collect: there is at most one width for each power of four that a double can hold.
    cell_widths = F.lit(
        [row.width for row in boxes_with_width.select("width").distinct().collect()]
    ).cast("array<double>")

    def snap_to_grid(coordinate: str) -> str:
        return f"rint({coordinate} / width) * width"

    def get_block_index(coordinate: str) -> str:
        """Return the SQL for the join key that groups cells into blocks about as large as a box."""
        return f"rint({coordinate} / width / {1 / tolerance}D)"

    def explode_blocks(axis: str) -> str:
        first = get_block_index(f"min_{axis}")
        last = get_block_index(f"max_{axis}")
        return f"explode(array_distinct(transform(sequence(0, int({last} - {first})), i -> {first} + i)))"

    cell_counts = (
        points.select("x", "y", F.explode(cell_widths).alias("width"))
        .groupBy("width", *(F.expr(snap_to_grid(axis)).alias(axis) for axis in "xy"))
        .count()
        .selectExpr("*", *(f"{get_block_index(axis)} AS block_{axis}" for axis in "xy"))
    )
    box_blocks = boxes_with_width.selectExpr(
        "*", *(f"{explode_blocks(axis)} AS block_{axis}" for axis in "xy")
    )
    is_inside = "x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y"
    partials = (
        box_blocks.join(cell_counts, ["width", "block_x", "block_y"])
        .filter(is_inside)
        .select("box_id", "count")
    )
    return (
        partials.union(boxes.selectExpr("box_id", "0L"))
        .groupBy("box_id")
        .agg(F.sum("count").alias("estimate"))
    )


def count_within_radius(
    centres: DataFrame, points: DataFrame | Places, radius2: float
) -> DataFrame:
    """Add `n_points` to each centre: the number of points at a squared distance of at most `radius2`."""
    shape = partial(Discs, radius2=radius2)
    partials = with_empty_parts(
        Places.of(points).index.totals(centres, shape, centres.columns), centres
    )
    return partials.groupBy(*centres.columns).agg(F.sum("weight").alias("n_points"))


def pad_boxes_until(
    boxes: DataFrame,
    points: DataFrame | Places,
    k: int = 10,
    step: float = 0.0001,
    max_steps: int = 10,
) -> DataFrame:
    """Pad each box in increments of `step` until it contains `k` points or `max_steps` is reached.

    Returns `box_id`, `n_steps`, the final bounds, `n_points` strictly inside and `satisfied`.
    A single search counts the points added by each step, so no iteration is needed.
    """
    if k < 1 or step < 0 or max_steps < 0:
        raise ValueError(
            "k must be at least 1, and step and max_steps must not be negative"
        )
    boxes = _select_bounds(boxes)
    shape = partial(
        Rectangles, margins=[n_steps * step for n_steps in range(max_steps + 1)]
    )
    partials = Places.of(points).index.totals(
        boxes.withColumn("need", F.lit(k)), shape, boxes.columns
    )
    boxes_with_steps = (
        truncate_at_cumulative_weight(with_empty_parts(partials, boxes), ["box_id"], k)
        .groupBy(*boxes.columns)
        .agg(F.max("grade").alias("last_step"), F.sum("weight").alias("n_points"))
        .withColumn("satisfied", F.col("n_points") >= k)
        .withColumn("n_steps", F.expr(f"if(satisfied, last_step, {max_steps:d})"))
    )
    padded = pad_boxes(boxes_with_steps, F.col("n_steps") * float(step))
    return padded.select("box_id", "n_steps", *Box(), "n_points", "satisfied")


def random_point_per_box(
    boxes: DataFrame, points: DataFrame | Places, seed: int
) -> DataFrame:
    """Uniformly sample one of the `n_points` strictly inside each box, returning its `id`, `x` and `y`."""
    places = Places.of(points)
    probes = _select_bounds(boxes).withColumn(
        "ticket", random_long("box", seed, "box_id")
    )
    samples = add_up(
        places.index.search(
            probes, Rectangles, ["box_id"], SumCollector(draws=True)
        ).merged(),
        ["box_id"],
    )
    return places.pick(samples).selectExpr(
        "box_id", "weight AS n_points", "point_id AS id", "point_x AS x", "point_y AS y"
    )


def _try_build_point_scan(boxes: DataFrame, points: DataFrame) -> PointScan | None:
    """Return a scan of the points in the boxes' envelope, or None if there are too many boxes to broadcast."""
    envelope = (F.expr(f"{name[:3]}({name})") for name in Box())
    n_boxes, *envelope = boxes.agg(F.count("*"), *envelope).collect()[0]
    return (
        PointScan(range_query(points, Box(*envelope), "include"))
        if PointScan.suits(n_boxes)
        else None
    )


def _select_bounds(boxes: DataFrame) -> DataFrame:
    return boxes.select("box_id", *Box())
