"""Arrow functions that Spark runs for a spatial search: partition points and probes by tile, then run the queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from geocloak.spatial.packs import (
    Batches,
    get_rows_per_block,
    in_blocks,
    slice_batches,
    pack_rows,
    unpack_rows,
)
from geocloak.spatial.quadtree import splitmix64
from geocloak.spatial.reports import (
    ResultCollector,
    Tile,
    TileQuery,
    all_settled,
    none_settled,
    to_numpy_columns,
)
from geocloak.spatial.shapes import Columns, Shape
from geocloak.spatial.tiling import Tiling

ShapeFactory = Callable[[Columns], Shape]

# Smaller tiles are sent in full, since computing their boundary points would take longer.
MIN_RIM_POINTS = 1 << 11
# Maximum probes per tile query. Spark counts a pack as one row, so one Arrow batch may hold millions of probes.
PROBES_PER_VISIT = 1 << 16


class TileWorkUnit(NamedTuple):
    """A tile (None if empty) and a subset of its probes. `leads` is true for one of the tasks that share the tile."""

    number: int
    tile: Tile | None
    asking: Batches
    leads: bool


@dataclass(frozen=True)
class PointPartitioning:
    """Assigns points to tiles. If `copies` is set, only that many points per location are searched, lowest ids first."""

    tiling: Tiling | None
    axes: Sequence[str]
    copies: int | None = None

    def locate(self, points: pa.RecordBatch) -> pa.RecordBatch:
        """Append a `tile` column with each point's tile id."""
        columns = to_numpy_columns(points)
        salts = (splitmix64(columns["id"]) >> 1).view(np.int64)
        tile_ids = self.tiling.locate(
            np.stack([columns[axis] for axis in self.axes]), salts
        )
        return points.append_column("tile", pa.array(tile_ids))

    def in_blocks(self, batches: Batches) -> Iterator[pa.Table]:
        """Group batches into blocks of rows that are packed together."""
        return in_blocks(batches, get_rows_per_block(self.tiling.n_tiles))

    def pack_points(self, batches: Batches, spare_as_probes: bool = False) -> Batches:
        for block in self.in_blocks(map(self.locate, batches)):
            is_excess = self._is_spare(block)
            yield from pack_rows(block.filter(~is_excess), "points")
            if spare_as_probes:
                yield from pack_rows(block.filter(is_excess), "probes")

    def tiles(self, batches: Batches) -> Iterator[TileWorkUnit]:
        """Yield one work unit per tile in this task. Packs must be sorted by tile, with `points` before `probes`.

        Points in a pack with the `asks` flag are also used as probes.
        """
        for tile_id, runs in groupby(
            _split_by_tile_and_kind(batches), lambda packs: packs["tile"][0].as_py()
        ):
            points, probes = [], []
            for packs in runs:
                if packs["points"].null_count:
                    probes.append(unpack_rows(packs["probes"]))
                    break
                points.append(unpack_rows(packs["points"]))
                probes.append(unpack_rows(packs["points"].filter(packs["asks"])))
            tile = self.tile(pa.Table.from_batches(points)) if points else None
            probe_batches = slice_batches(
                chain(probes, (unpack_rows(run["probes"]) for run in runs)),
                PROBES_PER_VISIT,
            )
            yield TileWorkUnit(tile_id, tile, probe_batches, packs["leads"][0].as_py())

    def tile(self, points: pa.Table) -> Tile:
        return Tile(
            points.filter(~self._is_spare(points)) if self.copies else points, self.axes
        )

    def _is_spare(self, points: pa.Table) -> np.ndarray:
        is_excess = np.zeros(points.num_rows, bool)
        if self.copies:
            columns = to_numpy_columns(points)
            coords = np.stack([columns[axis] + 0.0 for axis in self.axes])
            # Prefilter by hash bucket size so that only a few points need sorting.
            buckets = (
                splitmix64(splitmix64(coords[0]) + coords[1].view(np.uint64))
                % len(is_excess)
            ).view(np.int64)
            candidates = np.flatnonzero(np.bincount(buckets)[buckets] > self.copies)
            order = candidates[
                np.lexsort((columns["id"][candidates], *coords[:, candidates]))
            ]
            current = order[self.copies :]
            lagged = order[: -self.copies]
            is_excess[current] = (coords[:, current] == coords[:, lagged]).all(axis=0)
        return is_excess


@dataclass(frozen=True)
class SpatialQuery:
    """Defines each probe's search region, the probe columns to `keep`, and what to `report` about matching points."""

    make_shape: ShapeFactory
    keep: Sequence[str]
    report: ResultCollector

    def answer(
        self, tile: Tile, probes: pa.RecordBatch, is_settled=none_settled
    ) -> Batches:
        columns = to_numpy_columns(probes)
        for rows, result_columns in self.report.answer(
            TileQuery(tile, columns, self.make_shape(columns), is_settled)
        ):
            yield _take_with_columns(
                probes.select(list(self.keep)), rows, result_columns
            )


@dataclass(frozen=True)
class QueryExecutor:
    """The stages of running a spatial query against partitioned points."""

    placement: PointPartitioning
    question: SpatialQuery

    @property
    def _tiling(self) -> Tiling:
        return self.placement.tiling

    def send_home(self, batches: Batches) -> Batches:
        """Route each probe to its home tile, the one that contains its centre."""

        def route_probes(probes: pa.RecordBatch) -> pa.RecordBatch:
            shape = self.question.make_shape(to_numpy_columns(probes))
            rows = np.arange(probes.num_rows)
            tile_ids = self._tiling.locate(shape.centre, rows)
            n_in_range = np.minimum(
                shape.need, self._tiling.size[self._tiling.boxes[tile_ids]]
            )
            cost = self.question.report.effort(n_in_range, np.zeros(len(rows), bool))
            return _take_with_columns(probes, rows, {"tile": tile_ids, "work": cost})

        for block in self.placement.in_blocks(map(route_probes, batches)):
            yield from pack_rows(block, "probes")

    def send_everywhere(self, batches: Batches) -> Batches:
        """Replicate each probe to every tile within its search limit."""

        def route_probes(probes: pa.RecordBatch) -> Batches:
            shape = self.question.make_shape(to_numpy_columns(probes))
            rows = np.arange(probes.num_rows)
            home_tiles = self._tiling.locate(shape.centre)
            is_local = self._tiling.stays_home(shape, rows, home_tiles) & (
                not self._tiling.is_exact
            )
            for probe_idx, tile_ids in chain(
                [(rows[is_local], home_tiles[is_local])],
                self._tiling.reach(shape, rows[~is_local]),
            ):
                yield self._addressed(probes, shape, probe_idx, tile_ids)

        for block in self.placement.in_blocks(
            chain.from_iterable(map(route_probes, batches))
        ):
            yield from pack_rows(block, "probes")

    def answer(self, batches: Batches) -> Batches:
        """Yield each probe's partial result from the tile it was routed to."""
        for _, tile, probe_batches, _ in self.placement.tiles(batches):
            for probes in probe_batches if tile else ():
                yield from self.question.answer(tile, probes)

    def answer_from(self, points: pa.Table, batches: Batches) -> Batches:
        """Run probes against a table of all points. Results are final for every probe with a `need`."""
        tile = None
        for probes in batches if points.num_rows else ():
            tile = tile or self.placement.tile(points)
            is_settled = all_settled if "need" in probes.column_names else none_settled
            yield from self.question.answer(tile, probes, is_settled)

    def answer_at_home(self, batches: Batches) -> Batches:
        """Run probes against their home tiles, which sets each probe's search limit. Yield four kinds of packs.

        `settled` holds the final results of probes whose limit stays within the home tile. For the other probes,
        `parts` holds the home tile's partial results and `probes` forwards them to other tiles. `points` holds each
        tile's boundary points (its rim), if those are all the collector needs.
        """
        collector = self.question.report
        for tile_id, tile, probe_batches, is_leader in self.placement.tiles(batches):
            for probes in probe_batches:
                yield from self._visit_home(tile_id, tile, probes)
            if tile and is_leader and collector.has_rim:
                boundary = (
                    collector.rim(tile)
                    if tile.rows.num_rows >= MIN_RIM_POINTS
                    else tile.rows
                )
                yield from pack_rows(
                    boundary.append_column(
                        "tile", pa.repeat(tile_id, boundary.num_rows)
                    ),
                    "points",
                )

    def _visit_home(
        self, tile_id: int, tile: Tile | None, probes: pa.RecordBatch
    ) -> Batches:
        columns = to_numpy_columns(probes)
        is_local = partial(self._tiling.stays_home, tile=tile_id)
        shape = self.question.make_shape(columns)
        is_pending = np.ones(probes.num_rows, bool)
        for rows, result_columns in (
            self.question.report.answer(TileQuery(tile, columns, shape, is_local))
            if tile
            else ()
        ):
            matched_rows = rows[np.diff(rows, prepend=-1) != 0]
            is_pending[matched_rows] = ~is_local(shape, matched_rows)
            results = _take_with_columns(
                probes.select(list(self.question.keep)),
                rows,
                result_columns | {"tile": np.zeros_like(rows)},
            )
            yield from pack_rows(results.filter(~is_pending[rows]), "settled")
            yield from pack_rows(results.filter(is_pending[rows]), "parts")
        for probe_idx, targets in self._tiling.reach(shape, np.flatnonzero(is_pending)):
            yield from pack_rows(
                self._addressed(
                    probes,
                    shape,
                    probe_idx[targets != tile_id],
                    targets[targets != tile_id],
                ),
                "probes",
            )

    def _addressed(
        self,
        probes: pa.RecordBatch,
        shape: Shape,
        probe_idx: np.ndarray,
        tile: np.ndarray,
    ) -> pa.RecordBatch:
        box = self._tiling.boxes[tile]
        min_grade, max_grade = self._tiling.span(shape, probe_idx, box)
        cost = self.question.report.effort(
            self._tiling.guess_in_reach(shape, probe_idx, box), min_grade == max_grade
        )
        payload = probes.select(
            [name for name in probes.column_names if name != "limit"]
        )
        return _take_with_columns(
            payload,
            probe_idx,
            {"limit": shape.limit[probe_idx], "tile": tile, "work": cost},
        )


def _split_by_tile_and_kind(batches: Batches) -> Batches:
    """Split batches of packs wherever the tile or the pack kind changes."""
    for packs in batches:
        group_key = 2 * packs["tile"].to_numpy() + packs["points"].is_null().to_numpy(
            zero_copy_only=False
        )
        for start, stop in pairwise(
            np.flatnonzero(np.diff(group_key, prepend=-1, append=-1))
        ):
            yield packs[start:stop]


def _take_with_columns(
    batch: pa.RecordBatch, rows: np.ndarray, columns: dict
) -> pa.RecordBatch:
    selected = batch.take(rows)
    return pa.record_batch(
        {**dict(zip(selected.schema.names, selected.columns)), **columns}
    )
