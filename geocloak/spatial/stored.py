"""Search locations that are stored by tile, pruning the tiles that no probe needs."""

from __future__ import annotations

import copy
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from geocloak.spatial.index import PointIndex
from geocloak.spatial.tiling import Tiling


class StoredIndex(PointIndex):
    """An index loaded from storage, with no need to resample or rewrite the data.

    `read_tiles` returns the locations in the tiles selected by a boolean mask. The `tiling` is exact, and `max_weight`
    is the largest weight of any location. Counts over fully covered tiles come from the tiling, without reading them.
    """

    visited: np.ndarray | None = None

    def __init__(
        self,
        read_tiles: Callable[[np.ndarray], DataFrame],
        tiling: Tiling,
        max_weight: int,
        parts: int | None = None,
    ):
        self._read = read_tiles
        self._columns = ()
        self.tiling = tiling
        self._totals = {
            "rows": int(tiling.known[0]),
            "weight": int(tiling.weight[0]),
            "max_weight": max_weight,
        }
        super().__init__(read_tiles(np.ones(tiling.n_tiles, bool)), parts=parts)

    def with_columns(self, **columns: Column) -> StoredIndex:
        new_index = super().with_columns(**columns)
        new_index._columns += (columns,) if columns else ()
        return new_index

    def recording(self) -> StoredIndex:
        """Return a copy of the index that records in `visited` which tiles its searches reach."""
        new_index = copy.copy(self)
        new_index.visited = np.zeros(self.tiling.n_tiles, bool)
        return new_index

    def _measure(self):
        return self.points, self._totals

    def _plan(self, totals, **layout):
        return self.tiling

    def _points_for(self, is_visited, needs_points):
        if self.visited is not None:
            self.visited |= is_visited
        points = self._read(is_visited if self._columns else needs_points)
        for columns in self._columns:
            points = points.withColumns(columns)
        covered_boxes = self.tiling.boxes[is_visited & ~needs_points]
        if self._columns or not len(
            covered_boxes := covered_boxes[self.tiling.known[covered_boxes] > 0]
        ):
            return points
        # All points in a covered tile have the same grade for each probe, so one representative carries the total weight.
        x, y = self.tiling.member[:, covered_boxes]
        representatives = pa.table(
            {
                "id": covered_boxes,
                "x": x,
                "y": y,
                "weight": self.tiling.weight[covered_boxes],
            }
        )
        return points.unionByName(points.sparkSession.createDataFrame(representatives))
