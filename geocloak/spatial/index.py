"""A tile-partitioned point index for spatial joins."""

from __future__ import annotations

import copy
import logging
import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField, StructType

from geocloak.functions.literals import array_literal_sql
from geocloak.session import shuffle_partitions
from geocloak.sources.scratch import (
    is_materialized,
    materialize,
    measure,
    get_materialized_partition_count,
)
from geocloak.spatial.packs import Batches, map_to_packs
from geocloak.spatial.reports import ResultCollector, select_fields
from geocloak.spatial.search import SearchResult, PointSearch
from geocloak.spatial.tasks import (
    ShapeFactory,
    PointPartitioning,
    SpatialQuery,
    QueryExecutor,
)
from geocloak.spatial.tiling import Tiling

# Only a sample is collected to the driver, and only the tile boundaries are sent back to the executors.
# These limits apply regardless of table size.
SAMPLE_PER_TILE = 1024
MAX_SAMPLE = 1 << 21
MAX_BOXES = 1 << 16

# A task holds one tile in memory, at a few hundred bytes per point. Tiles exceed the usual size only when
# MAX_BOXES is reached.
MIN_TILE_POINTS = 1 << 12
USUAL_TILE_POINTS = 1 << 16
MAX_TILE_POINTS = 1 << 22
# An all-numeric table with up to this many rows is broadcast instead of partitioned.
MAX_BROADCAST_ROWS = 1 << 18

# Work is measured in simple lookups. These are the per-task bounds, unless the task count is set explicitly.
# All packs of a task may reach Python in a single batch, so the upper bound also limits memory usage.
MIN_TASK_WORK = 1 << 15
MAX_TASK_WORK = 1 << 19
WORK_PER_POINT = 0.25
# A point is cheaper to process than a probe but uses as much memory, so about this many points also fill a task.
MAX_TASK_POINTS = 1 << 18
# Per-tile work is estimated from a sample that contains this many probes for a minimum-size task.
SAMPLE_PER_TASK = 512

_log = logging.getLogger(__name__)


def compute_point_stats(
    points: DataFrame, axes: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Validate weighted points and return them in a form that is cheap to reread, with their totals and extent."""
    points, stats = measure(
        points,
        rows="count(*)",
        usable=f"count_if(id IS NOT NULL AND abs({' + '.join(axes)}) < double('inf'))",
        weight="coalesce(sum(weight), 0)",
        max_weight="coalesce(max(weight), 0)",
        **{
            f"{agg}_{axis}": f"{agg}({axis})" for agg in ("min", "max") for axis in axes
        },
    )
    if stats["usable"] < stats["rows"]:
        raise ValueError(
            "every point needs an id and finite coordinates; see `valid_points`"
        )
    return points, stats


def plan_tiles(
    points: DataFrame,
    axes: Sequence[str],
    stats: dict,
    quadtree: bool = False,
    dealt: bool = False,
    regions: int = 1,
) -> Tiling:
    """Partition space into tiles. Boundaries depend only on the data, so results are the same on any cluster.

    With `dealt`, a skewed location is split across several tiles. Balancing `regions` requires a sample of
    SAMPLE_PER_TILE points per region.
    """
    n_rows = stats["rows"]
    target_size = max(
        min(max(40 * math.sqrt(n_rows), MIN_TILE_POINTS), USUAL_TILE_POINTS),
        n_rows / MAX_BOXES,
    )
    fraction = min(SAMPLE_PER_TILE / target_size, MAX_SAMPLE / max(n_rows, 1), 0.5)
    if regions > 1:
        fraction = min(max(fraction, SAMPLE_PER_TILE * regions / max(n_rows, 1)), 1.0)
    is_sampled = f"shiftrightunsigned(xxhash64(id, {', '.join(axes)}), 11) < {int(fraction * 2**53)}"
    sample_table = points.filter(is_sampled).select(*axes).toArrow().sort_by(axes[0])
    sample = np.stack([column.to_numpy() for column in sample_table.columns])
    if quadtree:
        extent = np.array(
            [[stats[f"{agg}_{axis}"] for axis in axes] for agg in ("min", "max")], float
        )
        tiling = Tiling.of_quadtree(sample, fraction, target_size, extent)
    else:
        tiling = Tiling.balanced(
            sample,
            fraction,
            target_size,
            min(2 * target_size, MAX_TILE_POINTS) if dealt else math.inf,
            regions,
        )
    _log.info("%d points fall into %d tiles", n_rows, tiling.n_tiles)
    return tiling


def fits_broadcast(rows: int) -> bool:
    return rows <= MAX_BROADCAST_ROWS


def assign_tiles_to_tasks(
    work: np.ndarray, n_tasks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tile's first task and task count, balancing the work across tasks.

    Consecutive light tiles share a task. A heavy tile gets several tasks, and a tile with no work gets none.
    """
    task_shares = work * n_tasks / max(work.sum(), 1.0)
    task_count = np.where(work > 0, np.maximum(np.rint(task_shares), 1), 0).astype(int)
    first_task = np.rint(
        np.cumsum(task_shares) - (task_shares + task_count) / 2
    ).astype(int)
    return np.clip(first_task, 0, n_tasks - task_count), task_count


class PointIndex(PointSearch):
    """Materialized points and their tiling. Build the index once and reuse it across searches.

    Probes with a `need` (the total weight to find) are searched in two phases. The home tile gives each probe a
    search limit and fully resolves most of them. Only probes whose limit crosses the tile boundary are forwarded
    to other tiles and produce partial results to merge.

    A small table has no `tiling`. It is broadcast as a single tile and searched map-side.

    Args:
        distinct: whether every row has a unique location. If so, tiles are quadtree cells and probes can sample.
        copies: how many points per location, lowest ids first, can appear in a result. Defaults to all.
        parts: the number of tasks per search. By default it is derived from the estimated work.
    """

    def __init__(
        self,
        points: DataFrame,
        axes: Sequence[str] = ("x", "y"),
        *,
        distinct: bool = False,
        copies: int | None = None,
        parts: int | None = None,
    ):
        super().__init__(points, axes)
        self.points, stats = self._measure()
        self.rows = stats["rows"]
        self.weight = stats["weight"]
        self.max_weight = stats["max_weight"]
        self.tiling = self._plan(stats, quadtree=distinct, dealt=not copies)
        self._placement = PointPartitioning(self.tiling, self.axes, copies)
        self._parts = parts

    def with_columns(self, **columns: Column) -> PointIndex:
        """Return the index with extra columns to aggregate or return, or with a different `weight`."""
        if not columns:
            return self
        new_index = copy.copy(self)
        new_index.points = self.points.withColumns(columns)
        return new_index

    def search_at_once(
        self,
        probes: DataFrame,
        shape_factory: ShapeFactory,
        keep: Sequence[str],
        collector: ResultCollector,
    ) -> SearchResult:
        """Like `search`, but skip the first phase. Use for probes known to extend beyond their home tile."""
        return self._search_at_once(
            probes, *self._question(probes, shape_factory, keep, collector)
        )

    def search_from_points(
        self,
        shape_factory: ShapeFactory,
        keep: Sequence[str],
        collector: ResultCollector,
        exact: bool = True,
    ) -> SearchResult:
        """Run `search` as a self-join. Each point is shuffled to its home tile once, as both point and probe.

        The points must have a `need` column. If `exact` is false, only the home tile is searched.
        """
        query, schema = self._question(self.points, shape_factory, keep, collector)
        if self.tiling is None:
            return self._search_in_place(self.points, query, schema)
        executor = QueryExecutor(self._placement, query)
        fields = self.points.schema.fields
        pack_points_and_probes = partial(
            self._placement.pack_points, spare_as_probes=True
        )
        packs = map_to_packs(
            self.points, pack_points_and_probes, points=fields, probes=fields
        )
        all_tiles = self._sizes >= 0
        work = 1 + self._sizes * collector.effort(np.zeros(1), np.zeros(1, bool))
        home_packs = self._to_tasks(packs, work, all_tiles, asks=True)
        if not exact or self.tiling.n_tiles == 1:
            return SearchResult(settled=home_packs.mapInArrow(executor.answer, schema))
        return self._search_in_two_phases(
            home_packs, all_tiles, self.points.schema, executor, schema
        )

    @property
    def _sizes(self) -> np.ndarray:
        return self.tiling.size[self.tiling.boxes]

    def _measure(self) -> tuple[DataFrame, dict]:
        return compute_point_stats(self.points, self.axes)

    def _plan(self, stats: dict, **layout: bool) -> Tiling | None:
        if fits_broadcast(self.rows) and all(
            isinstance(f.dataType, NumericType) for f in self.points.schema
        ):
            return None
        return plan_tiles(self.points, self.axes, stats, **layout)

    def _points_for(self, is_visited: np.ndarray, is_scanned: np.ndarray) -> DataFrame:
        """Return at least the points of the visited tiles. Unscanned tiles contribute only their total weight."""
        return self.points

    def _search(self, probes, query, schema):
        if self.tiling is None:
            return self._search_in_place(probes, query, schema)
        if "need" not in probes.columns:
            return self._search_at_once(probes, query, schema)
        executor = QueryExecutor(self._placement, query)
        probe_packs, is_visited, work = self._send(
            probes, executor.send_home, probes.schema.fields
        )
        home_packs = self._meet(probe_packs, is_visited, work)
        return self._search_in_two_phases(
            home_packs, is_visited, probes.schema, executor, schema
        )

    def _search_in_place(
        self, probes: DataFrame, query: SpatialQuery, schema: StructType
    ) -> SearchResult:
        n_cores = probes.sparkSession.sparkContext.defaultParallelism
        # Repartition if cores would sit idle. Without a `need`, a few probes may match most points and cause skew.
        if (
            self._parts
            or "need" not in probes.columns
            or (get_materialized_partition_count(probes) or n_cores) < n_cores / 2
        ):
            probes = probes.repartition(self._parts or n_cores)
        search_fn = partial(
            QueryExecutor(self._placement, query).answer_from, self.points.toArrow()
        )
        return SearchResult(settled=probes.mapInArrow(search_fn, schema))

    def _search_at_once(
        self, probes: DataFrame, query: SpatialQuery, schema: StructType
    ) -> SearchResult:
        executor = QueryExecutor(self._placement, query)
        routed = self._send(
            probes, executor.send_everywhere, _probe_fields_with_limit(probes.schema)
        )
        return SearchResult(self._meet(*routed).mapInArrow(executor.answer, schema))

    def _search_in_two_phases(
        self,
        home_packs: DataFrame,
        is_searched: np.ndarray,
        probes: StructType,
        executor: QueryExecutor,
        schema: StructType,
    ) -> SearchResult:
        pack_schemas = {
            "settled": schema,
            "parts": schema,
            "probes": _probe_fields_with_limit(probes),
            "points": self.points.schema,
        }
        home_results = materialize(
            map_to_packs(home_packs, executor.answer_at_home, **pack_schemas)
        )
        partial_results = home_results.select(F.inline("parts"))
        forwarded_packs = home_results.filter("settled IS NULL AND parts IS NULL")
        if self.tiling.n_tiles > 1:
            is_visited, work = self._loads(forwarded_packs)
            if is_visited.any():
                has_rim = is_searched & executor.question.report.has_rim
                remote_packs = self._meet(
                    forwarded_packs.drop("settled", "parts"), is_visited, work, has_rim
                )
                partial_results = partial_results.union(
                    remote_packs.mapInArrow(executor.answer, schema)
                )
        return SearchResult(partial_results, home_results.select(F.inline("settled")))

    def _send(
        self,
        probes: DataFrame,
        route_fn: Callable[[Batches], Batches],
        fields: Sequence[StructField],
    ) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        """Pack the probes by tile. Also return a mask of the tiles they may visit and the estimated work per tile.

        Large materialized inputs are estimated from a sample. Other inputs are materialized and counted exactly, so
        that an expensive input is computed once and a small one shuffles or reads only the tiles it visits.
        """
        if "ticket" in probes.columns and not self.tiling.follows_quadtree:
            raise ValueError(
                "draws need distinct places in quadtree cells; store them without `parts`"
            )
        if is_materialized(probes) and not self.tiling.is_exact:
            fraction = min(SAMPLE_PER_TASK / MIN_TASK_WORK, 1.0)
            _, work = self._loads(
                map_to_packs(probes.sample(fraction, seed=0), route_fn, probes=fields)
            )
            if work.sum() >= len(work):
                return (
                    map_to_packs(probes, route_fn, probes=fields),
                    np.ones(len(work), bool),
                    np.maximum(work, 1) / fraction,
                )
        probe_packs = materialize(map_to_packs(probes, route_fn, probes=fields))
        return probe_packs, *self._loads(probe_packs)

    def _loads(self, packs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        work_by_tile = (
            packs.filter("probes IS NOT NULL").groupBy("tile").sum("work").toArrow()
        )
        tile_ids, work = (column.to_numpy() for column in work_by_tile.columns)
        return np.bincount(tile_ids, minlength=self.tiling.n_tiles) > 0, np.bincount(
            tile_ids, work, self.tiling.n_tiles
        )

    def _meet(
        self,
        packs: DataFrame,
        is_visited: np.ndarray,
        work: np.ndarray,
        has_rim=np.False_,
    ) -> DataFrame:
        """Add the points of visited tiles with no boundary points (rim) in `packs`, then shuffle all packs to tasks."""
        needs_points = is_visited & ~has_rim
        if needs_points.any() or "points" not in packs.columns:
            required_points = self._points_for(needs_points, needs_points & (work > 0))
            point_packs = map_to_packs(
                required_points, self._placement.pack_points, points=self.points.schema
            )
            point_packs = point_packs.filter(
                f"{array_literal_sql(needs_points.astype(int))}[tile] = 1"
                if needs_points.any()
                else "false"
            )
            packs = point_packs.unionByName(packs, allowMissingColumns=True)
        return self._to_tasks(packs, is_visited + work, needs_points)

    def _to_tasks(
        self,
        packs: DataFrame,
        work: np.ndarray,
        is_whole: np.ndarray,
        asks: bool = False,
    ) -> DataFrame:
        """Replicate each tile's boundary points (all points if `is_whole`) to its tasks, and split its probes among them."""
        n_points = self._sizes * is_whole
        work = work + WORK_PER_POINT * n_points
        # Use several tasks per shuffle partition to avoid stragglers.
        target_tasks = 2 * shuffle_partitions(packs.sparkSession)
        work_per_task = min(MIN_TASK_WORK + work.sum() / target_tasks, MAX_TASK_WORK)
        load = (
            work
            if self._parts
            else np.maximum(
                work, work_per_task * np.minimum(n_points / MAX_TASK_POINTS, 1)
            )
        )
        min_tasks = min(int(np.count_nonzero(self._sizes[is_whole])), target_tasks)
        n_tasks = self._parts or max(
            math.ceil(load.sum() / work_per_task), min_tasks, 2
        )
        _log.info(
            "work of %d lookups in %d tiles takes %d tasks",
            work.sum(),
            np.count_nonzero(work),
            n_tasks,
        )
        first_task_sql, task_count_sql = (
            f"{array_literal_sql(values)}[tile]"
            for values in assign_tiles_to_tasks(load, n_tasks)
        )
        return (
            packs.selectExpr(
                "*", f"{first_task_sql} AS first", f"{task_count_sql} AS count"
            )
            .filter("count > 0")
            .selectExpr("*", "first + pmod(hash(points[0], probes[0]), count) AS own")
            .selectExpr(
                "*",
                "explode(if(points IS NULL, array(own), sequence(first, first + count - 1))) AS task",
            )
            .selectExpr(
                "task",
                "tile",
                "points",
                "probes",
                f"{asks} AND task = own AS asks",
                "task = first AS leads",
            )
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions("tile", F.isnull("points"))
        )


def _probe_fields_with_limit(probes: StructType) -> list[StructField]:
    other_cols = [name for name in probes.names if name != "limit"]
    return [*select_fields(probes, other_cols), StructField("limit", DoubleType())]
