"""Collectors for each probe's results within one tile: all matches, sums with sampling, or nearest neighbours."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from geocloak.spatial import outlines, quadtree
from geocloak.spatial.kdtree import (
    PAIRS_AT_ONCE,
    PROBES_AT_ONCE,
    NodeMatches,
    KdTree,
    concat_ranges,
)
from geocloak.spatial.shapes import ClosedRectangles, Columns, Shape, gather_columns

# Each batch holds the probe index of every output row, and the result columns for those rows.
ResultBatches = Iterator[tuple[np.ndarray, dict]]

LOCATION_COLUMNS = ("id", "x", "y", "weight")


def to_numpy_columns(table: pa.Table | pa.RecordBatch) -> Columns:
    """Convert the fixed-width columns, the only ones a search can use, to NumPy. Numeric nulls become NaN."""
    return {
        name: column.to_numpy(zero_copy_only=False)
        for name, column in zip(table.schema.names, table.columns)
        if pa.types.is_primitive(column.type)
    }


def select_fields(
    schema: StructType, columns: Sequence[str], prefix: str = ""
) -> list[StructField]:
    return [StructField(prefix + name, schema[name].dataType) for name in columns]


class Tile:
    """Points with `id`, `weight` and coordinates, indexed by a k-d `tree`, with `rows` and `columns` in tree order."""

    def __init__(self, points: pa.Table, axes: Sequence[str]):
        arrays = to_numpy_columns(points)
        self.tree = KdTree(
            np.stack([arrays[axis] for axis in axes]), arrays["id"], arrays["weight"]
        )
        [self.rows] = points.take(self.tree.order).combine_chunks().to_batches()
        self.columns = to_numpy_columns(self.rows)
        self._sums = {"weight": self.tree.weight}
        self._derived = {}

    def sums(self, name: str) -> np.ndarray:
        """Return the subtree sum of a column for every tree node."""
        if name not in self._sums:
            self._sums[name] = self.tree.sums(self.columns[name])
        return self._sums[name]

    def derived(self, summarize: Callable[[Tile, str], tuple], name: str) -> tuple:
        """Return a summary of a column, cached across probe batches."""
        if (summarize, name) not in self._derived:
            self._derived[summarize, name] = summarize(self, name)
        return self._derived[summarize, name]

    def hits(self, shape: Shape) -> Iterator[NodeMatches]:
        # Nearby probes visit the same nodes and share sampling pools, so search them together.
        return self.tree.search(shape, np.argsort(shape.centre[0], kind="stable"))

    def points(
        self, shape: Shape
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the probe, row and grade of every match, in memory-bounded chunks that never split a probe."""
        for hits in self.hits(shape):
            yield from map(self.tree.single_points, hits.in_parts(self.tree.size))

    def describe(self, rows: np.ndarray, columns: Sequence[str]) -> dict:
        return {f"point_{name}": self.rows[name].take(rows) for name in columns}


def none_settled(_: Shape, rows: np.ndarray) -> np.ndarray:
    return np.zeros(len(rows), bool)


def all_settled(_: Shape, rows: np.ndarray) -> np.ndarray:
    return np.ones(len(rows), bool)


class TileQuery(NamedTuple):
    """A batch of probes to run against a tile. `is_settled` flags probes whose results depend on no other tile."""

    tile: Tile
    probes: Columns
    shape: Shape
    is_settled: Callable[[Shape, np.ndarray], np.ndarray]


class ResultCollector(ABC):
    # Whether probes from outside a tile need only its boundary points (see `rim`).
    has_rim = False

    @abstractmethod
    def fields(self, points: StructType) -> list[StructField]:
        """Return the fields that this collector adds to the output schema."""

    @abstractmethod
    def answer(self, query: TileQuery) -> ResultBatches:
        """Yield results in batches of probes. A probe's limit must be final by the time it is yielded."""

    def effort(self, n_candidates: np.ndarray, is_covered: np.ndarray) -> np.ndarray:
        """Estimate query costs (1 is a plain lookup) from the number of rows in range and whether all share a grade."""
        return np.ones(len(n_candidates))

    def rim(self, tile: Tile) -> pa.RecordBatch:
        """Return the rows that can affect the result of a probe outside the tile."""
        return tile.rows


@dataclass(frozen=True)
class MatchCollector(ResultCollector):
    """Emits one row per probe and matching point, with the `grade` and the point's `columns`."""

    columns: Sequence[str]

    def fields(self, points):
        return [
            StructField("grade", DoubleType()),
            *select_fields(points, self.columns, "point_"),
        ]

    def answer(self, query):
        for probe, row, grade in query.tile.points(query.shape):
            yield probe, {"grade": grade} | query.tile.describe(row, self.columns)

    def effort(self, n_candidates, is_covered):
        return 1 + n_candidates / 16


@dataclass(frozen=True)
class SumCollector(ResultCollector):
    """Sums `columns` by probe and integer `grade`. A settled probe gets a single row.

    With `draws`, each row also has one unit of weight, identified by a point and a `slot` within it. It is sampled
    from this tile's `pool` of all units up to the row's grade, using the probe's `ticket` as the seed. The sample
    is valid for grades below the tile's `next_grade`.
    """

    columns: Sequence[str] = ("weight",)
    draws: bool = False

    def fields(self, points):
        fields = [
            StructField("grade", IntegerType()),
            *select_fields(points, self.columns),
        ]
        sample_fields = [
            StructField(name, LongType())
            for name in ("slot", "ticket", "pool", "next_grade")
        ]
        return (
            fields + select_fields(points, LOCATION_COLUMNS, "point_") + sample_fields
            if self.draws
            else fields
        )

    def answer(self, query):
        for hits in query.tile.hits(query.shape):
            is_first = np.diff(hits.probe, prepend=-1) != 0
            is_settled = query.is_settled(query.shape, hits.probe[is_first])[
                np.cumsum(is_first) - 1
            ]
            starts = np.flatnonzero(
                is_first | ((np.diff(hits.grade, prepend=-1.0) != 0) & ~is_settled)
            )
            result = {"grade": np.maximum.reduceat(hits.grade, starts).astype(np.int32)}
            result |= {
                name: np.add.reduceat(query.tile.sums(name)[hits.node], starts)
                for name in self.columns
            }
            yield hits.probe[starts], result | (
                self._draw(query, hits, starts, is_first[starts]) if self.draws else {}
            )

    def effort(self, n_candidates, is_covered):
        """Scale the cost with the region's perimeter. Counting a fully covered tile is free, as it needs no points."""
        only_counts = tuple(self.columns) == ("weight",) and not self.draws
        return np.where(
            is_covered, 0.0 if only_counts else 1.0, 1 + np.sqrt(n_candidates) / 16
        )

    @staticmethod
    def _draw(
        query: TileQuery, hits: NodeMatches, starts: np.ndarray, is_first: np.ndarray
    ) -> dict:
        tile = query.tile
        seeds = query.probes["ticket"][hits.probe[starts]]
        pool_starts = np.maximum.accumulate(starts * is_first)
        n_nodes = np.append(starts[1:], len(hits.node)) - pool_starts
        node = hits.node[concat_ranges(pool_starts, n_nodes)]
        row = quadtree.sample_weighted_points(tile.tree, seeds, n_nodes, node)
        slot_hash = quadtree.splitmix64(
            quadtree.splitmix64(seeds) + tile.columns["id"][row].view(np.uint64)
        )
        return tile.describe(row, LOCATION_COLUMNS) | {
            "slot": (slot_hash >> 1).view(np.int64) % tile.columns["weight"][row],
            "ticket": seeds,
            "pool": np.add.reduceat(
                tile.tree.weight[node], np.cumsum(n_nodes) - n_nodes
            ),
            "next_grade": np.roll(
                np.where(is_first, 1 << 31, hits.grade[starts].astype(np.int64)), -1
            ),
        }


@dataclass(frozen=True)
class KnnCollector(ResultCollector):
    """Emits each probe's `k` nearest points, ordered by `grade` and then id, with their `rank` and `columns`.

    With `without_self`, the point with the probe's own `id` is excluded, so the probe's `need` must be one higher.
    """

    k: int
    columns: Sequence[str]
    without_self: bool = False
    has_rim: bool = False

    def fields(self, points):
        return [
            StructField("rank", IntegerType()),
            *MatchCollector(self.columns).fields(points),
        ]

    def answer(self, query):
        for probe, row, grade in query.tile.points(query.shape):
            ids = query.tile.columns["id"][row]
            order = np.lexsort((ids, grade, probe))
            if self.without_self:
                order = order[(ids != query.probes["id"][probe])[order]]
            rank = (
                np.arange(len(order)) - np.searchsorted(probe[order], probe[order]) + 1
            ).astype(np.int32)
            order = order[rank <= self.k]
            rank = rank[rank <= self.k]
            yield probe[order], {
                "rank": rank,
                "grade": grade[order],
            } | query.tile.describe(row[order], self.columns)

    def effort(self, n_candidates, is_covered):
        return np.full(len(n_candidates), 1 + self.k / 16)

    def rim(self, tile):
        return tile.rows.take(outlines.rim(tile.tree, self.k + self.without_self))


class NearestDistinctCollector(ResultCollector):
    """Emits one row per probe: its nearest location with a `grade` above 0, and the `weight_here` at its own position.

    Falls back to a location at grade 0 only if the tile has no such location.
    """

    has_rim = True

    def fields(self, points):
        return [
            StructField("weight_here", LongType()),
            *MatchCollector(LOCATION_COLUMNS[:3]).fields(points),
        ]

    def answer(self, query):
        tile = query.tile
        for probe, row, grade in tile.points(query.shape):
            starts = np.flatnonzero(np.diff(probe, prepend=-1))
            is_colocated = (
                gather_columns(tile.tree.coords, row)
                == gather_columns(query.shape.centre, probe)
            ).all(axis=0)
            best = np.lexsort((tile.columns["id"][row], grade == 0.0, probe))[starts]
            weight_here = np.add.reduceat(
                tile.columns["weight"][row] * is_colocated, starts
            )
            result = {"weight_here": weight_here, "grade": grade[best]}
            yield probe[starts], result | tile.describe(row[best], LOCATION_COLUMNS[:3])

    def rim(self, tile):
        """Return the rim for k=2, or all rows if any coordinate is tiny but nonzero.

        Tiny distances underflow when squared. Without tiny coordinates, at most one location can have grade 0.
        """
        is_tiny = (tile.tree.coords != 0.0) & (np.abs(tile.tree.coords) < 1e-140)
        return (
            tile.rows if is_tiny.any() else tile.rows.take(outlines.rim(tile.tree, 2))
        )


@dataclass(frozen=True)
class NearestWithSquareCollector(NearestDistinctCollector):
    """Also expands a square around the nearest location until its weight reaches the probe's `level`.

    The `square` column holds its `sums`, which are final if the row `is_finished`. Otherwise other tiles can
    affect the result, but only up to grade `square_limit`.
    """

    make_squares: Callable[[Columns], Shape]
    sums: SumCollector

    def fields(self, points):
        square = StructField("square", StructType(self.sums.fields(points)))
        status_fields = [
            StructField("square_limit", DoubleType()),
            StructField("is_finished", BooleanType()),
        ]
        return [*super().fields(points), square, *status_fields]

    def answer(self, query):
        for probe, nearest in super().answer(query):
            nearest, is_nearest_final = to_numpy_columns(
                pa.record_batch(nearest)
            ), query.is_settled(query.shape, probe)
            squares = {
                "cx": nearest["point_x"],
                "cy": nearest["point_y"],
                "d2": nearest["grade"],
            }
            squares |= {
                "rounds": np.zeros_like(probe),
                "need": query.probes["level"][probe],
            }
            squares |= (
                {"ticket": query.probes["ticket"][probe]} if self.sums.draws else {}
            )
            shape = self.make_squares(squares)
            for rows, sums in self.sums.answer(
                TileQuery(query.tile, squares, shape, all_settled)
            ):
                yield probe[rows], {
                    name: values[rows] for name, values in nearest.items()
                } | {
                    "square": pa.record_batch(sums).to_struct_array(),
                    "square_limit": shape.limit[rows],
                    "is_finished": is_nearest_final[rows]
                    & query.is_settled(shape, rows),
                }

    def effort(self, n_candidates, is_covered):
        return np.full(len(n_candidates), 3.0)


class PossibleNearestCollector(ResultCollector):
    """Emits the locations that are nearest, including ties, to any position in each `RangeNearestBoxes` rectangle.

    Each one is inside the rectangle (`is_inside`), nearest to some position on its boundary (`at_outline`), or both.
    """

    def fields(self, points):
        flags = [
            StructField(name, BooleanType()) for name in ("is_inside", "at_outline")
        ]
        return [*flags, *select_fields(points, LOCATION_COLUMNS[:3], "point_")]

    def answer(self, query):
        tile = query.tile
        shape = query.shape
        n = query.tile.rows.num_rows
        for start in range(0, len(shape.limit), PROBES_AT_ONCE):
            batch = np.arange(start, min(start + PROBES_AT_ONCE, len(shape.limit)))
            sides = outlines.get_rectangle_sides(
                gather_columns(shape.low, batch), gather_columns(shape.high, batch)
            )
            side, row = outlines.find_segment_candidates(tile.tree, *sides, k=1)
            is_nearest, max_distance = outlines.find_nearest_along_segments(
                *sides, side, gather_columns(tile.tree.coords, row)
            )
            shape.limit[batch] = np.minimum(
                shape.limit[batch], max_distance.reshape(4, -1).max(axis=0) ** 2
            )

            boundary_keys = outside_keys = np.unique(
                (side % len(batch) * n + row)[is_nearest]
            )
            bounds = {
                name: query.probes[name][batch]
                for name in ("min_x", "min_y", "max_x", "max_y")
            }
            for probe, row, _ in tile.points(ClosedRectangles(bounds)):
                outside_keys = np.setdiff1d(
                    outside_keys, probe * n + row, assume_unique=True
                )
                flags = {
                    "is_inside": np.ones(len(row), bool),
                    "at_outline": np.isin(probe * n + row, boundary_keys),
                }
                yield batch[probe], flags | tile.describe(row, LOCATION_COLUMNS[:3])
            flags = {
                "is_inside": np.zeros(len(outside_keys), bool),
                "at_outline": np.ones(len(outside_keys), bool),
            }
            yield batch[outside_keys // n], flags | tile.describe(
                outside_keys % n, LOCATION_COLUMNS[:3]
            )

    def effort(self, n_candidates, is_covered):
        return 32 + n_candidates / 16
