"""Merge the per-tile partial aggregates returned by a search."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.functions.geometry import Box
from geocloak.spatial import outlines, quadtree
from geocloak.spatial.kdtree import KdTree
from geocloak.spatial.packs import unpack_rows
from geocloak.spatial.reports import to_numpy_columns

SAMPLE_COLUMNS = ("point_id", "slot", "point_x", "point_y", "point_weight")

# Spark counts a probe as one row even though it has a candidate from every tile it reaches, so batch by candidates.
MAX_CANDIDATES_PER_BATCH = 1 << 15


def with_empty_parts(partial_results: DataFrame, probes: DataFrame) -> DataFrame:
    """Add a zero-weight partial result for every probe, so that probes without matches still produce a row."""
    return partial_results.unionByName(
        probes.selectExpr("*", "0 AS grade", "0L AS weight")
    )


def truncate_at_cumulative_weight(
    partial_results: DataFrame, key: Sequence[str], required_weight: int | str
) -> DataFrame:
    """Keep each probe's partial results through the first grade where cumulative weight reaches `required_weight`."""
    lower_grades_window = f"PARTITION BY {', '.join(key)} ORDER BY grade RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cumulative_df = partial_results.selectExpr(
        "*", f"coalesce(sum(weight) OVER ({lower_grades_window}), 0) AS gathered"
    )
    return cumulative_df.filter(f"gathered < {required_weight}")


def add_up(
    partial_results: DataFrame,
    keep: Sequence[str],
    sum_cols: Sequence[str] = ("weight",),
) -> DataFrame:
    """Aggregate to one row per probe, with its maximum `grade` and the sums of `sum_cols`.

    If the partial results include samples, each tile's last sample is a candidate in a final weighted sample that
    provides the `point_` columns and `slot`. A probe has at most one candidate per tile.
    """
    agg_exprs = [
        F.max("grade").alias("grade"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    if "ticket" not in partial_results.columns:
        return partial_results.groupBy(*keep).agg(*agg_exprs)
    samples_sql = f"collect_list(struct({', '.join(SAMPLE_COLUMNS)}, ticket, pool, next_grade)) AS draws"
    aggregated_df = partial_results.groupBy(*keep).agg(*agg_exprs, F.expr(samples_sql))
    aggregated_df = aggregated_df.withColumn(
        "draws", F.expr("filter(draws, draw -> draw.next_grade > grade)")
    )
    sampled_df = aggregated_df.withColumn(
        "draws",
        F.get("draws", F.arrow_udf(_sample_candidates_in_batches, "int")("draws")),
    )
    return sampled_df.select(
        *keep, "grade", *sum_cols, *(f"draws.{name}" for name in SAMPLE_COLUMNS)
    )


def merge_nearest_on_outline(partial_results: DataFrame) -> DataFrame:
    """Reduce the per-tile nearest neighbours along each `box_id`'s outline to those that are nearest across all tiles."""
    place_struct = F.struct("point_id", "point_x", "point_y", "is_inside")
    candidates_df = partial_results.groupBy("box_id", *Box()).agg(
        F.collect_list(place_struct).alias("places")
    )
    filter_nearest_udf = F.arrow_udf(
        _filter_outline_nearest, candidates_df.schema["places"].dataType.toNullable()
    )
    return candidates_df.select(
        "box_id", F.inline(filter_nearest_udf("places", F.array(*Box())))
    )


def _filter_outline_nearest(places: pa.Array, bounds: pa.Array) -> pa.Array:
    candidates = to_numpy_columns(unpack_rows(places))
    box_idx = np.repeat(np.arange(len(places)), places.value_lengths())
    sides = outlines.get_rectangle_sides(
        *bounds.flatten().to_numpy().reshape(-1, 2, 2).transpose(1, 2, 0)
    )
    side_idx = (box_idx + len(places) * np.arange(4)[:, None]).ravel()
    is_nearest, _ = outlines.find_nearest_along_segments(
        *sides, side_idx, np.tile([candidates["point_x"], candidates["point_y"]], 4)
    )
    is_nearest = is_nearest.reshape(4, -1).any(axis=0)
    offsets = np.searchsorted(box_idx[is_nearest], np.arange(len(places) + 1))
    return pa.ListArray.from_arrays(offsets, places.flatten().filter(is_nearest))


def _sample_candidates_in_batches(finalists: pa.Array) -> pa.Array:
    batch_ids = (
        np.cumsum(finalists.value_lengths().to_numpy()) // MAX_CANDIDATES_PER_BATCH
    )
    batch_offsets = np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
    sampled_chunks = [
        _sample_candidates(finalists[start:stop])
        for start, stop in pairwise(batch_offsets)
    ]
    return pa.chunked_array(sampled_chunks, pa.int32()).combine_chunks()


def _sample_candidates(finalists: pa.Array) -> pa.Array:
    candidates = to_numpy_columns(unpack_rows(finalists))
    counts = finalists.value_lengths().to_numpy()
    offsets = np.cumsum(counts) - counts
    tree = KdTree(
        np.stack([candidates["point_x"], candidates["point_y"]]),
        candidates["point_id"],
        candidates["pool"],
    )
    sampled_idx = quadtree.sample_weighted_points(
        tree,
        candidates["ticket"][offsets],
        counts,
        tree.first_point + np.argsort(tree.order),
    )
    return pa.array(tree.order[sampled_idx] - offsets, pa.int32())
