"""Range nearest-neighbour search, where the query is a rectangle instead of a point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.functions.geometry import Box
from geocloak.operators.places import Places
from geocloak.spatial.merge import merge_nearest_on_outline
from geocloak.spatial.reports import PossibleNearestCollector
from geocloak.spatial.shapes import RangeNearestBoxes


def possible_nearest(boxes: DataFrame, targets: DataFrame | Places) -> DataFrame:
    """Pair each `box_id` with every target (`id`, `x`, `y`) that is nearest, or tied, for some point in the box.

    A device that sends only a rectangle can pick its exact nearest target from these candidates. Boxes include
    their edges, and co-located targets are deduplicated to the lowest id. The distance tolerance for ties is 1e-10.

    The candidates are the targets inside the box and those nearest to some segment of its boundary. Each tile
    computes its local candidates, and only boxes whose search spans several tiles need a merge step.
    """
    probes = boxes.select("box_id", *Box())
    search_result = Places.of(targets).index.search(
        probes.withColumn("need", F.lit(1)),
        RangeNearestBoxes,
        probes.columns,
        PossibleNearestCollector(),
    )

    def merge_candidates(partials: DataFrame) -> DataFrame:
        outside = merge_nearest_on_outline(partials.filter("at_outline")).filter(
            "NOT is_inside"
        )
        return outside.union(partials.filter("is_inside").select(outside.columns))

    return (
        search_result.saved()
        .merged(merge_candidates)
        .selectExpr("box_id", "point_id AS id", "point_x AS x", "point_y AS y")
    )
