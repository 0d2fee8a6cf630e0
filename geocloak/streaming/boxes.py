"""Incrementally maintain per-box POI counts from the POI change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.functions.zones import zone_for_radius, get_nearby_zones
from geocloak.maintenance.catalogue import PoiCatalogue
from geocloak.operators.ordering import first_per_group
from geocloak.operators.points import valid_points
from geocloak.operators.ranges import count_in_boxes, sum_in_boxes
from geocloak.sources.scratch import materialize
from geocloak.streaming.homes import home_cell, split_rows_and_homes, with_homes
from geocloak.streaming.job import StreamJob


class BoxAnonymity(StreamJob):
    """Keeps the number of POIs strictly inside each box current.

    The catalogue is counted once. After that, a batch reads only the POIs that it moved and the boxes near them.
    `pois` is the raw catalogue, since a change may repair a POI whose position was unusable.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        boxes: DataFrame,
        pois: DataFrame,
        k: int,
    ):
        super().__init__(spark, output)
        self._k = k
        bounds_schema = "min_x double, min_y double, max_x double, max_y double"
        self._boxes = self.table(
            "boxes", f"zone bigint, box_id bigint, {bounds_schema}", order=["zone"]
        )
        longest_side = F.expr("greatest(max_x - min_x, max_y - min_y)")
        self._boxes.commit(
            0, boxes.withColumn("zone", zone_for_radius(longest_side, "min_x", "min_y"))
        )
        self.catalogue = PoiCatalogue(spark, f"{output}/catalogue", by_home=True)
        self.catalogue.load(pois.withColumn("home", home_cell()))
        counts_schema = "zone bigint, box_id bigint, n_before bigint, n_after bigint"
        self.counts = self.table("counts", counts_schema, ["zone", "box_id"])
        if not self.counts.has(0):
            initial_counts = count_in_boxes(boxes, valid_points(pois, "poi_id")).join(
                self._boxes.read(), "box_id"
            )
            self.counts.commit(
                0,
                initial_counts.selectExpr(
                    "*", "n_points AS n_before", "n_points AS n_after"
                ),
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_homes(stream, "poi_id", known=self.catalogue.first_load_as_stream())

    def apply(self, batch: DataFrame, step: int) -> None:
        changes, homes = split_rows_and_homes(self.spark, batch, "poi_id")
        latest_changes = first_per_group(
            changes, ["poi_id"], [F.desc("changed_at"), F.desc("change_id")], 1
        )
        self.catalogue.merge(materialize(latest_changes.join(homes, "poi_id")), step)
        moves = materialize(self.catalogue.moves(step, step))
        nearby_boxes = self._boxes.lookup(get_nearby_zones(moves))
        deltas = sum_in_boxes(nearby_boxes, moves, "delta").filter("delta != 0")
        affected_counts = self.counts.around(get_nearby_zones(moves), before=step).join(
            deltas, "box_id"
        )
        self.counts.commit(
            step, affected_counts.withColumn("n_after", F.expr("n_after + delta"))
        )

    def result(self) -> DataFrame:
        """Return each box's initial and current count, with `lost_anonymity` set if the count has dropped below k."""
        lost_anonymity_expr = (
            f"n_before >= {self._k:d} AND n_after < {self._k:d} AS lost_anonymity"
        )
        return self.counts.read().selectExpr("* EXCEPT (zone)", lost_anonymity_expr)
