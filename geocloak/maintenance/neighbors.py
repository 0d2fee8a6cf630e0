"""A persisted k-nearest-neighbour table that is updated incrementally as points move."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.functions.zones import (
    LEVELS,
    coverage_radius,
    zone,
    zone_for_radius,
    get_nearby_zones,
)
from geocloak.operators.knn import (
    to_neighbor_table,
    knn_join,
    knn_self_join,
    within_reach,
)
from geocloak.sources.scratch import materialize
from geocloak.sources.stored import IncrementalTable

_LISTS = (
    "zone bigint, user_id bigint, rank int, nearest_neighbor_id bigint, distance double"
)
_LOCATED = "zone bigint, id bigint, x double, y double"


class NeighborTable:
    """The `nn` nearest neighbours of each point, including itself. Always matches `knn_self_join` on current positions.

    Each step recomputes neighbours only for points that moved and for points whose kNN radius covers the old or new
    position of a moved point. Rows are stored by map zone, so only zones near the moves are read. When most points
    move, nearly every neighbour list is affected, and a full rebuild is much cheaper than identifying which ones.
    """

    def __init__(self, spark: SparkSession, path: str, nn: int):
        self._nn = nn
        self._lists = IncrementalTable(
            spark, f"{path}/neighbors", _LISTS, ["zone", "user_id", "rank"]
        )
        # Spatial indexes: `_residents` stores each point under its zone at every level, and `_watchers` stores it
        # under the single zone sized to its kNN radius (`reach`).
        self._residents = IncrementalTable(
            spark, f"{path}/residents", _LOCATED, ["zone", "id"]
        )
        self._watchers = IncrementalTable(
            spark, f"{path}/watchers", f"{_LOCATED}, reach double", ["zone", "id"]
        )

    def follow(self, moves: DataFrame, step: int) -> None:
        """Apply materialized `moves`: an `id` with `old` and `new` (`x`, `y`) structs, null if the point is absent."""
        old_points, new_points = (
            moves.select("id", f"{side}.x", f"{side}.y").dropna()
            for side in ("old", "new")
        )
        if not self._lists.began_before(
            step
        ) or 2 * moves.count() > self._watchers.stored_rows(step):
            unchanged = (
                self._watchers.read(step)
                .join(moves, "id", "left_anti")
                .select("id", "x", "y")
            )
            self._rebuild(materialize(unchanged.union(new_points)), step)
            return

        self._residents.replace(
            step, _explode_zone_levels(old_points), _explode_zone_levels(new_points)
        )
        affected = materialize(
            self._disturbed(old_points.union(new_points), step).join(
                moves, "id", "left_anti"
            )
        )
        before = materialize(_with_zone(affected.union(old_points)))
        after = _with_zone(affected.union(new_points))
        old_neighbors = materialize(
            self._lists.lookup(before.selectExpr("zone", "id AS user_id"), before=step)
        )
        new_neighbors = self._search(
            after, LEVELS[-1:] if self._residents.is_small(step + 1) else LEVELS, step
        )
        self._lists.replace(step, old_neighbors, new_neighbors)
        self._watchers.replace(
            step,
            self._watching(before, old_neighbors),
            self._watching(after, new_neighbors),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return `user_id`, `rank`, `nearest_neighbor_id` and `distance`, at the latest step or `before` a step."""
        return self._lists.read(before).drop("zone")

    def written_in(self, step: int) -> DataFrame:
        """Return the rows inserted or updated in `step`."""
        return self._lists.written_in(step).drop("zone")

    def _rebuild(self, points: DataFrame, step: int) -> None:
        self._residents.rewrite(step, _explode_zone_levels(points))
        self._lists.rewrite(step, knn_self_join(_with_zone(points), self._nn))
        self._watchers.rewrite(step, self._watching(points, self.read(before=step + 1)))

    def _disturbed(self, changed_positions: DataFrame, step: int) -> DataFrame:
        """Return the points that had fewer than `nn` neighbours or whose kNN radius covered a changed position."""
        candidates = materialize(
            self._watchers.lookup(get_nearby_zones(changed_positions), before=step)
        )
        in_range = candidates.join(
            within_reach(candidates.dropna(), changed_positions), "id", "left_semi"
        )
        return in_range.unionByName(candidates.filter("reach IS NULL")).select(
            "id", "x", "y"
        )

    def _search(self, asking: DataFrame, levels: Sequence[int], step: int) -> DataFrame:
        """Find neighbours of the query points `asking` in nearby zones, retrying unresolved ones at coarser levels."""
        level, *coarser_levels = levels
        candidates = self._residents.around(
            get_nearby_zones(asking, [level]), before=step + 1
        )
        candidates = candidates.filter(F.col("zone") == zone(level)).drop("zone")
        neighbors = materialize(
            to_neighbor_table(knn_join(asking, candidates, self._nn), "zone")
        )
        is_resolved = (F.col("rank") == self._nn) & (
            F.col("distance") <= coverage_radius(level)
        )
        resolved_ids = neighbors.filter(is_resolved).select("user_id")
        unresolved = asking.join(resolved_ids.toDF("id"), "id", "left_anti")
        if not coarser_levels or unresolved.isEmpty():
            return neighbors
        return neighbors.join(resolved_ids, "user_id", "left_semi").union(
            self._search(materialize(unresolved), coarser_levels, step)
        )

    def _watching(self, points: DataFrame, neighbors: DataFrame) -> DataFrame:
        knn_radii = neighbors.filter(F.col("rank") == self._nn).selectExpr(
            "user_id AS id", "distance AS reach"
        )
        return points.join(knn_radii, "id", "left").withColumn(
            "zone", zone_for_radius(F.col("reach"))
        )


def _with_zone(points: DataFrame) -> DataFrame:
    return points.withColumn("zone", zone(LEVELS[0]))


def _explode_zone_levels(points: DataFrame) -> DataFrame:
    return points.withColumn("zone", F.explode(F.array(*map(zone, LEVELS))))
