"""Bounding-box queries over the POIs. Boxes do not wrap around the antimeridian."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.functions.geometry import Box, in_box
from geocloak.operators import ranges
from geocloak.operators.range_nearest import possible_nearest
from geocloak.plans.inputs import (
    SEED,
    K,
    open_poi_catalogue,
    open_pois,
    read_boxes,
    read_pois,
)

# Default bounding box for single-box queries.
CAPITAL_QUARTER = Box(47.25, -31.5625, 47.3125, -31.5)


def range_query(
    spark: SparkSession,
    data_dir: str,
    *,
    box: Box = CAPITAL_QUARTER,
    store: str | None = None,
) -> DataFrame:
    """Return the POIs in `box`, including those on its boundary, which are flagged as `on_edge`."""
    matched_pois = ranges.range_query(open_pois(spark, data_dir, store), box, "include")
    return matched_pois.withColumnRenamed("id", "poi_id").withColumn(
        "on_edge", ~in_box("x", "y", box, "exclude")
    )


def range_count(
    spark: SparkSession,
    data_dir: str,
    *,
    box: Box = CAPITAL_QUARTER,
    store: str | None = None,
) -> DataFrame:
    """Count the POIs in `box`, both including and excluding its boundary."""
    return ranges.range_count(open_pois(spark, data_dir, store), box)


def boxes_from_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert corner pairs to boxes with their `area`. Degenerate boxes (lines and points) are kept."""
    return read_boxes(spark, data_dir).selectExpr(
        "*", "(max_x - min_x) * (max_y - min_y) AS area"
    )


def containment_join(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Join each box to the POIs strictly inside it."""
    pairs = ranges.containment_join(
        read_boxes(spark, data_dir), open_poi_catalogue(spark, data_dir, store)
    )
    return pairs.withColumnRenamed("id", "poi_id")


def count_in_boxes(
    spark: SparkSession, data_dir: str, *, k: int = K, store: str | None = None
) -> DataFrame:
    """Count the POIs in each box, and flag boxes with at least `k` strictly inside as `satisfied`."""
    counts = ranges.count_in_boxes(
        read_boxes(spark, data_dir), open_poi_catalogue(spark, data_dir, store)
    )
    return counts.withColumn("satisfied", F.col("n_points") >= k)


def approx_box_counts(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.1
) -> DataFrame:
    """Estimate each box's POI count. Only POIs within `tolerance` times its longer side of an edge can be miscounted."""
    return ranges.estimate_in_boxes(
        read_boxes(spark, data_dir), read_pois(spark, data_dir), tolerance
    )


def pad_boxes_until(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = K,
    step: float = 0.0001,
    max_steps: int = 10,
) -> DataFrame:
    """Pad each box in increments of `step` until it contains at least `k` POIs or reaches `max_steps`."""
    boxes = read_boxes(spark, data_dir)
    pois = read_pois(spark, data_dir)
    return ranges.pad_boxes_until(boxes, pois, k, step, max_steps)


def random_poi_per_box(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Sample one POI from each non-empty box, as the surrogate for a user-defined region."""
    sampled_pois = ranges.random_point_per_box(
        read_boxes(spark, data_dir), read_pois(spark, data_dir), seed
    )
    return sampled_pois.withColumnRenamed("id", "poi_id")


def possible_nearest_pois(
    spark: SparkSession, data_dir: str, *, category: str = "pharmacy"
) -> DataFrame:
    """For each box, return every POI of `category` that is the nearest neighbour of some position in the box.

    A device that sends a box instead of its position can find its exact nearest POI among these candidates.
    """
    targets = read_pois(spark, data_dir, "category").filter(
        F.col("category") == category
    )
    return possible_nearest(read_boxes(spark, data_dir), targets).withColumnRenamed(
        "id", "poi_id"
    )
