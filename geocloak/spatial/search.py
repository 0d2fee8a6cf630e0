"""The base class for searching a point table, and a full-scan implementation that needs no index."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from geocloak.sources.scratch import materialize
from geocloak.spatial.packs import Batches, in_blocks
from geocloak.spatial.reports import (
    MatchCollector,
    ResultCollector,
    SumCollector,
    Tile,
    select_fields,
)
from geocloak.spatial.tasks import ShapeFactory, SpatialQuery

# Maximum number of probes to broadcast to scan tasks. Each task runs every probe against each block of its points.
MAX_BROADCAST_PROBES = 1 << 14
SCAN_BLOCK_POINTS = 1 << 18

_RESERVED = {"need", "limit", "level", "ticket", "tile", "work"}


class SearchResult(NamedTuple):
    """Per-tile partial results (`parts`) for some probes, and complete results (`settled`) for the rest."""

    parts: DataFrame | None = None
    settled: DataFrame | None = None

    def saved(self) -> SearchResult:
        """Return a copy with `parts` materialized, for merges that read them more than once."""
        return self._replace(parts=self.parts and materialize(self.parts))

    def merged(
        self, merge: Callable[[DataFrame], DataFrame] = lambda parts: parts
    ) -> DataFrame:
        """Return all results. `merge` combines the partial results and must not add columns."""
        if self.parts is None:
            return self.settled
        merged_df = merge(self.parts)
        return (
            merged_df
            if self.settled is None
            else self.settled.select(merged_df.columns).union(merged_df)
        )


class PointSearch(ABC):
    """Searches a table of distinct rows with a long `id` and finite double coordinates in the `axes` columns.

    The optional long column `weight` is the number of points a row represents: at least 1, and 1 by default.
    Other columns can be returned, or summed if they are numeric and never null.

    Probes are the rows of any DataFrame with the columns that their shape requires. A probe gets a partial
    result from each tile that it reaches. If the probe has a `need`, the partial results together are a
    superset of the final result, and the caller filters them with a window partitioned by the probe's key.
    """

    def __init__(self, points: DataFrame, axes: Sequence[str] = ("x", "y")):
        required_columns = {("id", "bigint"), *((axis, "double") for axis in axes)}
        if not required_columns <= set(points.dtypes):
            raise ValueError(
                f"a point table needs the columns {sorted(required_columns)}, not {points.dtypes}"
            )
        self.points = (
            points
            if "weight" in points.columns
            else points.selectExpr("*", "1L AS weight")
        )
        self.axes = tuple(axes)

    def search(
        self,
        probes: DataFrame,
        shape: ShapeFactory,
        keep: Sequence[str],
        collector: ResultCollector,
    ) -> SearchResult:
        """Run the search and return the probe columns in `keep`, followed by the columns of the `collector`."""
        return self._search(probes, *self._question(probes, shape, keep, collector))

    def pairs(
        self,
        probes: DataFrame,
        shape: ShapeFactory,
        keep: Sequence[str],
        columns: Sequence[str] = ("id", "x", "y"),
    ) -> DataFrame:
        """Return one row per probe and matching point, with the `grade` and the point's `columns` as `point_<name>`."""
        return self.search(probes, shape, keep, MatchCollector(columns)).merged()

    def totals(
        self,
        probes: DataFrame,
        shape: ShapeFactory,
        keep: Sequence[str],
        columns: Sequence[str] = ("weight",),
    ) -> DataFrame:
        """Return partial sums of the points' `columns` by probe and integer `grade`.

        Points are never enumerated, so the cost scales with a region's perimeter rather than its point count.
        """
        return self.search(probes, shape, keep, SumCollector(columns)).merged()

    @abstractmethod
    def _search(
        self, probes: DataFrame, query: SpatialQuery, schema: StructType
    ) -> SearchResult:
        """Execute the query and return results with the given `schema`."""

    def _question(
        self,
        probes: DataFrame,
        shape: ShapeFactory,
        keep: Sequence[str],
        collector: ResultCollector,
    ) -> tuple[SpatialQuery, StructType]:
        fields = collector.fields(self.points.schema)
        if conflicts := {*_RESERVED, *(field.name for field in fields)}.intersection(
            keep
        ):
            raise ValueError(
                f"the search uses the column names {sorted(conflicts)} itself; rename them"
            )
        return SpatialQuery(shape, keep, collector), StructType(
            [*select_fields(probes.schema, keep), *fields]
        )


class PointScan(PointSearch):
    """Evaluates a small set of probes in a single scan, without materializing or shuffling the points."""

    @staticmethod
    def suits(n_probes: int) -> bool:
        return n_probes <= MAX_BROADCAST_PROBES

    def _search(self, probes, query, schema):
        probe_table = probes.limit(MAX_BROADCAST_PROBES + 1).toArrow().combine_chunks()
        axes = self.axes
        if probe_table.num_rows > MAX_BROADCAST_PROBES:
            raise ValueError(
                f"a scan takes at most {MAX_BROADCAST_PROBES} probes; use an index"
            )

        def scan_partition(batches: Batches) -> Batches:
            for block in in_blocks(batches, SCAN_BLOCK_POINTS):
                for probe_batch in probe_table.to_batches():
                    yield from query.answer(Tile(block, axes), probe_batch)

        return SearchResult(self.points.mapInArrow(scan_partition, schema))
