"""Multi-dimensional range partitioning: split space into boxes small enough for a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from geocloak.spatial.kdtree import concat_ranges
from geocloak.spatial.quadtree import find_first_splits
from geocloak.spatial.shapes import Columns, Shape, gather_columns

MIN_SAMPLE_PER_TILE = 16
# Caps routing memory (a few hundred bytes per probe-tile pair), even if every probe overlaps every tile.
MAX_VISITS_PER_CHUNK = 1 << 16
# Sentinel for an unbounded side. It is finite so that it can be squared and averaged.
FAR_COORDINATE = 1e100
# Quantiles stored per box and axis, used to estimate how many of the box's rows a probe covers.
_NUM_QUANTILES = 5
# One per axis. The fractional parts of their multiples form a low-discrepancy sequence.
_IRRATIONALS = np.sqrt([2.0, 3.0, 5.0, 7.0])


class Split(NamedTuple):
    """A point is above the split if it exceeds `value` on `axis`, or equals it and is >= `tie` on the other axis."""

    axis: int
    value: float
    tie: float = -math.inf


# Takes a box's sample points and its low and high corners. Returns the split, or None for a leaf.
SplitRule = Callable[[np.ndarray, np.ndarray, np.ndarray], Split | None]


@dataclass(frozen=True)
class Tiling:
    """A binary space partitioning tree built from a sample of the points. The leaf boxes cover all of space.

    Dense areas get small boxes and sparse areas large ones. A leaf box is normally one *tile*. No split can
    divide a single location with very many points, so its box may be salted by id into several tiles. Tiles with
    nearby ids are spatially close, and a *region* is a contiguous range of tiles that are stored together.

    Every array has one entry per box along its last axis.

    Attributes:
        axis, value, tie: the box's split.
        lower: index of the child below the split. The child above has the next index. A leaf points to itself.
        n_dealt, first_tile, region: a leaf's tile count, first tile id and region.
        low, high: the box's corners.
        size: estimated row count of each of the box's tiles.
        known, known_low, known_high: the number of rows known to be in the box, and their bounding box.
        quantiles: quantiles of the box's rows along each axis.
        weight, member: if the tiling `is_exact`, the total weight of the box's rows and the position of one row.
        follows_quadtree: whether every tile is a cell of the fixed quadtree, which random sampling requires.
        is_exact: whether the statistics cover all rows rather than a sample.
    """

    axis: np.ndarray
    value: np.ndarray
    tie: np.ndarray
    lower: np.ndarray
    n_dealt: np.ndarray
    first_tile: np.ndarray
    region: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    known: np.ndarray
    known_low: np.ndarray
    known_high: np.ndarray
    quantiles: np.ndarray
    weight: np.ndarray
    member: np.ndarray
    follows_quadtree: bool = False
    is_exact: bool = False

    @classmethod
    def balanced(
        cls,
        sample: np.ndarray,
        sample_rate: float,
        target_size: float,
        max_size: float,
        n_regions: int = 1,
    ) -> Tiling:
        """Build `n_regions` equal-sized regions, split into tiles of about `target_size` points.

        Leaves with more than `max_size` points are salted. `sample` holds a fraction `sample_rate` of the points.
        """

        def choose_split(points: np.ndarray, *_: np.ndarray) -> Split | None:
            return _split_at_gap(
                points, round(points.shape[1] / sample_rate / target_size)
            )

        return cls(
            **_build_split_tree(sample, sample_rate, choose_split, max_size, n_regions)
        )

    @classmethod
    def of_quadtree(
        cls,
        sample: np.ndarray,
        sample_rate: float,
        target_size: float,
        extent: np.ndarray,
    ) -> Tiling:
        """Build tiles from fixed quadtree cells with up to twice `target_size` points. `extent` bounds all points."""

        def choose_split(
            points: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> Split | None:
            if (
                points.shape[1] <= 2 * sample_rate * target_size
                or not np.ptp(points, axis=1).any()
            ):
                return None
            [axis], [value], _ = find_first_splits(
                *np.clip([low, high], *extent)[:, :, None]
            )
            return Split(axis, value)

        tiling = cls(
            **_build_split_tree(sample, sample_rate, choose_split, math.inf, 1),
            follows_quadtree=True,
        )
        sizes = tiling.size[tiling.boxes]
        tiling.region[tiling.boxes] = np.unique(
            (np.cumsum(sizes) - sizes / 2) // target_size, return_inverse=True
        )[1]
        return tiling

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Tiling:
        def decode_column(column: pa.Array):
            if pa.types.is_list(column.type):
                return column.flatten().to_numpy().reshape(len(column), -1).T.copy()
            return (
                column[0].as_py()
                if pa.types.is_boolean(column.type)
                else column.to_numpy()
            )

        table = table.sort_by("box")
        return cls(
            **{
                field.name: decode_column(table[field.name].combine_chunks())
                for field in fields(cls)
            }
        )

    def to_arrow(self) -> pa.Table:
        """Serialize to an Arrow table with one row per `box`."""

        def encode_column(values):
            return (
                list(values.T)
                if np.ndim(values) == 2
                else np.full(len(self.axis), values)
            )

        columns = {
            field.name: encode_column(getattr(self, field.name))
            for field in fields(self)
        }
        return pa.table({"box": np.arange(len(self.axis))} | columns)

    def fitted(self, tile_stats: Columns) -> Tiling:
        """Return the exact tiling, given each non-empty `tile`'s `rows`, `weight`, bounds and one row's `x` and `y`."""
        box, (row_counts, weight) = self.boxes[tile_stats["tile"]], np.zeros(
            (2, len(self.axis)), np.int64
        )
        low = np.full_like(self.low, FAR_COORDINATE)
        high = np.full_like(self.low, -FAR_COORDINATE)
        row_counts[box], weight[box] = tile_stats["rows"], tile_stats["weight"]
        low[:, box], high[:, box] = (tile_stats["min_x"], tile_stats["min_y"]), (
            tile_stats["max_x"],
            tile_stats["max_y"],
        )
        for parent in np.flatnonzero(self.n_dealt == 0)[::-1]:
            children = slice(self.lower[parent], self.lower[parent] + 2)
            row_counts[parent], weight[parent] = (
                row_counts[children].sum(),
                weight[children].sum(),
            )
            low[:, parent], high[:, parent] = low[:, children].min(axis=1), high[
                :, children
            ].max(axis=1)
        member = np.zeros_like(self.low)
        member[:, box] = tile_stats["x"], tile_stats["y"]
        counts = {"size": row_counts, "known": row_counts, "weight": weight}
        return replace(
            self, **counts, known_low=low, known_high=high, member=member, is_exact=True
        )

    @cached_property
    def boxes(self) -> np.ndarray:
        """The leaf box index of each tile."""
        leaves = np.flatnonzero(self.n_dealt)
        leaves = leaves[np.argsort(self.first_tile[leaves])]
        return np.repeat(leaves, self.n_dealt[leaves])

    @property
    def n_tiles(self) -> int:
        return len(self.boxes)

    def locate(self, coords: np.ndarray, salts: np.ndarray | int = 0) -> np.ndarray:
        """Return the *home* tile of each position. Its salt selects among the tiles of a salted box."""
        rows = np.arange(coords.shape[1])
        home_boxes = np.zeros_like(rows)
        box = np.zeros_like(rows)
        while len(active := np.flatnonzero(self.n_dealt[box] == 0)):
            if 2 * len(active) < len(rows):
                rows = rows[active]
                box = box[active]
                coords = gather_columns(coords, active)
            home_boxes[rows] = box = self.lower[box] + _is_above_split(
                coords, self.axis[box], self.value[box], self.tie[box]
            )
        return (self.first_tile[home_boxes] + salts % self.n_dealt[home_boxes]).astype(
            np.int32
        )

    def stays_home(
        self, shape: Shape, rows: np.ndarray, tile: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the probes in `rows` whose search limit excludes every tile except `tile`."""
        box = self.boxes[np.broadcast_to(tile, rows.shape)]
        is_local = self.n_dealt[box] == 1
        for axis in range(len(self.low)):
            for corner, border in ((1, self.low[axis, box]), (0, self.high[axis, box])):
                half_space = np.multiply.outer(
                    [-FAR_COORDINATE, FAR_COORDINATE],
                    np.ones((len(self.low), len(rows))),
                )
                half_space[corner, axis] = border
                is_local &= (np.abs(border) == FAR_COORDINATE) | (
                    shape.span(rows, *half_space)[0] > shape.limit[rows]
                )
        return is_local

    def reach(
        self, shape: Shape, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (probe, tile) pairs for all tiles that may hold a point within the probe's search limit.

        A box with enough known rows to meet a probe's `need` tightens that limit, even for probes in sparse areas.
        """
        pending = [rows]
        while pending:
            rows = pending.pop()
            pairs = self._visits(shape, rows)
            if pairs is None:
                pending += np.array_split(rows, min(len(rows), 4))
            else:
                yield pairs

    def span(
        self, shape: Shape, probe_idx: np.ndarray, box: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds on the grade of any point in each box."""
        low, high = (
            (self.known_low, self.known_high)
            if self.is_exact
            else (self.low, self.high)
        )
        return shape.span(
            probe_idx, gather_columns(low, box), gather_columns(high, box)
        )

    def guess_in_reach(
        self, shape: Shape, probe_idx: np.ndarray, box: np.ndarray
    ) -> np.ndarray:
        """Estimate how many rows of each box are within the probe's limit, using one synthetic point per probe.

        Each estimate is either zero or the full size, but the sum over many probes is approximately correct.
        """
        axis = np.arange(len(self.low))[:, None]
        bin_idx, fraction = np.divmod(
            (probe_idx + 1) * _IRRATIONALS[axis] % 1.0 * (_NUM_QUANTILES - 1), 1.0
        )
        start, end = (
            self.quantiles[_NUM_QUANTILES * axis + bin_idx.astype(int) + offset, box]
            for offset in (0, 1)
        )
        return self.size[box] * (
            shape.grade(probe_idx, start + fraction * (end - start))
            <= shape.limit[probe_idx]
        )

    def _visits(
        self, shape: Shape, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Traverse the tree breadth-first for all probes. Return (probe, tile) pairs, or None if there are too many."""
        probe_idx, box = rows, np.zeros_like(rows)
        leaf_pairs = [(probe_idx[:0], box[:0])]
        n_pairs = 0
        while len(probe_idx):
            if shape.need is not None:
                min_grade, max_grade = shape.span(
                    probe_idx,
                    gather_columns(self.known_low, box),
                    gather_columns(self.known_high, box),
                )
                has_enough_rows = (self.known[box] >= shape.need[probe_idx]) & (
                    min_grade > shape.free_grade
                )
                np.minimum.at(
                    shape.limit, probe_idx, np.where(has_enough_rows, max_grade, np.inf)
                )
            probe_idx, box = self._reached(shape, probe_idx, box)
            is_leaf = self.n_dealt[box] > 0
            leaf_pairs.append((probe_idx[is_leaf], box[is_leaf]))
            n_pairs += self.n_dealt[box].sum()
            probe_idx = probe_idx[~is_leaf]
            lower_child = self.lower[box[~is_leaf]]
            probe_idx = np.tile(probe_idx, 2)
            box = np.concatenate([lower_child, lower_child + 1])
            if n_pairs + len(probe_idx) > MAX_VISITS_PER_CHUNK and len(rows) > 1:
                return None
        probe_idx, box = self._reached(shape, *map(np.concatenate, zip(*leaf_pairs)))
        return np.repeat(probe_idx, self.n_dealt[box]), concat_ranges(
            self.first_tile[box], self.n_dealt[box]
        ).astype(np.int32)

    def _reached(
        self, shape: Shape, probe_idx: np.ndarray, box: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        in_range = np.flatnonzero(
            self.span(shape, probe_idx, box)[0] <= shape.limit[probe_idx]
        )
        return probe_idx[in_range], box[in_range]


def _build_split_tree(
    sample: np.ndarray,
    sample_rate: float,
    split_rule: SplitRule,
    max_size: float,
    n_regions: int,
) -> Columns:
    """Build the tree depth-first, so that tile ids follow the order of the leaves."""
    max_corner = np.full(len(sample), FAR_COORDINATE)
    boxes, n_tiles, stack = (
        [{}],
        0,
        [(0, sample, -max_corner, max_corner, range(n_regions))],
    )
    while stack:
        box_id, points, low, high, regions = stack.pop()
        n, half = points.shape[1], len(regions) // 2
        split = (
            _split_at_rank(points, n * half // len(regions))
            if n and half
            else split_rule(points, low, high)
        )
        n_box_tiles = 0 if split else int(n / sample_rate // max_size) + 1
        boxes[box_id] = {
            **(split or Split(0, math.inf))._asdict(),
            "lower": len(boxes) if split else box_id,
            "n_dealt": n_box_tiles,
            "first_tile": n_tiles,
            "region": regions[0],
            "low": low,
            "high": high,
            "size": n / sample_rate / max(n_box_tiles, 1),
            "known": n,
            "known_low": points.min(axis=1, initial=FAR_COORDINATE),
            "known_high": points.max(axis=1, initial=-FAR_COORDINATE),
            "quantiles": _compute_quantiles(
                points if n and not split else low[:, None]
            ),
            "weight": 0,
            "member": low,
        }
        n_tiles += n_box_tiles
        if split:
            is_above = _is_above_split(points, *split)
            is_split_axis = np.arange(len(sample)) == split.axis
            max_below = (
                np.nextafter(split.value, -math.inf)
                if split.tie == -math.inf
                else split.value
            )
            upper_child = (
                points[:, is_above],
                np.where(is_split_axis, split.value, low),
                high,
                regions[half:],
            )
            lower_child = (
                points[:, ~is_above],
                low,
                np.where(is_split_axis, max_below, high),
                regions[: half or 1],
            )
            stack += [(len(boxes) + 1, *upper_child), (len(boxes), *lower_child)]
            boxes += [{}, {}]
    return {name: np.array([box[name] for box in boxes]).T.copy() for name in boxes[0]}


def _compute_quantiles(points: np.ndarray) -> np.ndarray:
    return np.sort(points)[
        :, np.linspace(0, points.shape[1] - 1, _NUM_QUANTILES).astype(int)
    ].ravel()


def _is_above_split(coords: np.ndarray, axis, value, tie_breaker) -> np.ndarray:
    axis_coords = coords[axis, np.arange(coords.shape[1])]
    return (axis_coords > value) | (
        (axis_coords == value)
        & (np.where(axis == 0, coords[1], coords[0]) >= tie_breaker)
    )


def _split_at_rank(points: np.ndarray, rank: int) -> Split:
    """Split the wider of two axes with `rank` points below, or fewer if that would separate co-located points."""
    axis = int(np.argmax(np.ptp(points, axis=1)))
    pivot = np.lexsort((points[1 - axis], points[axis]))[rank]
    return Split(axis, points[axis, pivot], points[1 - axis, pivot])


def _split_at_gap(points: np.ndarray, n_tiles: int) -> Split | None:
    """Return the split between two distinct coordinates that best balances the points across `n_tiles`, if any."""
    n = points.shape[1]
    if n_tiles > 1:
        for axis in np.argsort(-np.ptp(points, axis=1), kind="stable"):
            values = np.sort(points[axis])
            gaps = np.flatnonzero(np.diff(values) > 0.0) + 1
            gaps = gaps[
                (gaps >= MIN_SAMPLE_PER_TILE) & (gaps <= n - MIN_SAMPLE_PER_TILE)
            ]
            if len(gaps):
                gap = gaps[np.argmin(np.abs(gaps - n * (n_tiles // 2) / n_tiles))]
                below, above = values[gap - 1], values[gap]
                return Split(
                    axis, max((below + above) / 2.0, np.nextafter(below, above))
                )
    return None
