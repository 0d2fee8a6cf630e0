"""Seeded random sampling that is deterministic regardless of input order and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.functions.randomness import random_fraction, random_long
from geocloak.operators.ordering import first_per_group, with_position

# Oversampling margin, in standard deviations, for the pre-filter that limits how many rows are sorted.
SAFETY_DEVIATIONS = 8.0


def sample_points(points: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample `n` points without replacement, numbered from 1 in the `draw` column.

    If `n` is not positive, or is at least the number of points, all points are returned in a random order.
    """
    total = points.count()
    n = n if 0 < n < total else total
    with_random_key = points.withColumn("lot", random_fraction("sample", seed, "id"))
    sample_fraction = (n + SAFETY_DEVIATIONS * (math.sqrt(n) + 2)) / max(total, 1)
    ranked, n_candidates = with_position(
        with_random_key.filter(F.col("lot") < sample_fraction), ["lot", "id"]
    )
    if n_candidates < n:
        ranked, _ = with_position(with_random_key, ["lot", "id"])
    return ranked.filter(f"position < {n:d}").selectExpr(
        "position + 1 AS draw", *points.columns
    )


def sample_users(points: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample `n` points with replacement, returning a 0-based `user_id`, the sampled `poi_id`, `x` and `y`."""
    numbered, total = with_position(points.select("id", "x", "y"), ["id"])
    if n < 0 or (n and not total):
        raise ValueError(f"cannot draw {n} users from {total} points")
    position = F.pmod(random_long("user", seed, "id"), F.lit(total)).alias("position")
    samples = points.sparkSession.range(n).select(
        F.col("id").alias("user_id"), position
    )
    return samples.join(numbered, "position").selectExpr(
        "user_id", "id AS poi_id", "x", "y"
    )


def build_location_lookup(sampled_users: DataFrame) -> DataFrame:
    """Map each sampled location to `lookup_poi_id`, the source POI of the highest `user_id` at that location."""
    return sampled_users.groupBy("x", "y").agg(
        F.max_by("poi_id", "user_id").alias("lookup_poi_id")
    )


def pick_random_per_group(df: DataFrame, group: str, item: str, seed: int) -> DataFrame:
    """Uniformly sample one row per group. The `item` column must be unique within each group."""
    return first_per_group(
        df, [group], [random_long("pick", seed, group, item), item], 1
    ).drop("rank")
