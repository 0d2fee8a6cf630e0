"""Point storage partitioned by map region, so that searches can prune the partitions they do not need."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.functions.geometry import Box, in_box, squared_distance
from geocloak.functions.literals import array_literal_sql
from geocloak.operators.places import Places, group_by_location
from geocloak.operators.skew import salted_join
from geocloak.sources.folders import complete_folders, create_write_once_writer
from geocloak.sources.results import publish, read_results, write_results
from geocloak.sources.scratch import is_materialized, materialize
from geocloak.spatial.index import compute_point_stats, plan_tiles
from geocloak.spatial.reports import to_numpy_columns
from geocloak.spatial.shapes import Balls, ClosedRectangles, Shape
from geocloak.spatial.stored import StoredIndex
from geocloak.spatial.tasks import PointPartitioning
from geocloak.spatial.tiling import Tiling

# `place_id` is the minimum id at a point's location, and `weight` is the number of points at that location.
_STORED_SCHEMA = (
    "id bigint, x double, y double, place_id bigint, weight bigint, tile int"
)
# Spark ignores underscore-prefixed folders, so the splits can sit inside the points folder and share its rename.
_SPLITS_PATH_NAME = "_cuts"


class RegionStore:
    """Point table at `<path>/points`, partitioned by `region`, with sizes and tight bounds in `<path>/manifest`.

    Each region's files are sorted by *tile*, a spatial partition that fits in one task. The splits table stored with
    them holds each tile's exact count and bounds. It is cached, so reopen the store after another writer replaces it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._opened = None

    def exists(self) -> bool:
        return bool(
            complete_folders(self._spark, f"{self._path}/points/{_SPLITS_PATH_NAME}")
        )

    def write(self, points: DataFrame, parts: int | None = None) -> None:
        """Replace the store's contents with `points`, partitioned into at most `parts` balanced regions.

        If `parts` is omitted, each region is a range of consecutive quadtree cells about the size of one tile.
        Only that layout supports random sampling.
        """
        if parts is not None and parts < 1:
            raise ValueError(f"parts must be at least 1, not {parts}")
        weighted, stats = compute_point_stats(
            points.selectExpr("id", "x", "y", "1L AS weight"), ("x", "y")
        )
        tiling = plan_tiles(
            weighted, ("x", "y"), stats, quadtree=not parts, regions=parts or 1
        )
        partitioned = _partition_by_tile(weighted.drop("weight"), tiling)

        def write_points_and_splits(folder: str) -> None:
            create_write_once_writer(partitioned).partitionBy("region").parquet(folder)
            tile_stats = to_numpy_columns(
                _compute_tile_stats(self._load(folder, folder)).toArrow()
            )
            self._opened = tiling.fitted(tile_stats), int(
                tile_stats["max_weight"].max(initial=0)
            )
            splits = self._spark.createDataFrame(self.tiling.to_arrow()).withColumn(
                "max_weight", F.lit(self._opened[1])
            )
            create_write_once_writer(splits.coalesce(1)).parquet(
                f"{folder}/{_SPLITS_PATH_NAME}"
            )

        publish(self._spark, f"{self._path}/points", write_points_and_splits)
        write_results(
            self._spark.createDataFrame(_build_manifest(self.tiling)).coalesce(1),
            f"{self._path}/manifest",
        )

    @property
    def tiling(self) -> Tiling:
        return self._open()[0]

    def manifest(self) -> DataFrame:
        return read_results(self._spark, f"{self._path}/manifest")

    def places(self, parts: int | None = None) -> Places:
        """Return a `Places` view for joins, cloaking squares and sampling that reads only the visited tiles."""

        def read_locations(tile_mask: np.ndarray) -> DataFrame:
            return (
                self.read_tiles(tile_mask)
                .filter("id = place_id")
                .select("id", "x", "y", "weight")
            )

        return _StoredLocations(self, StoredIndex(read_locations, *self._open(), parts))

    def read(self) -> DataFrame:
        """Read all points with their `region`."""
        return self.read_tiles(np.ones(self.tiling.n_tiles, bool)).select(
            "id", "x", "y", "region"
        )

    def read_tiles(self, tile_mask: np.ndarray) -> DataFrame:
        """Read the tiles selected by `tile_mask`. Other regions are not listed, and the tile filter is pushed down."""
        root = f"{self._path}/points"
        boxes = self.tiling.boxes
        if tile_mask.all():
            return self._load(root, root)
        tile_ids = np.flatnonzero(tile_mask & (self.tiling.known[boxes] > 0))
        folders = (
            f"{root}/region={region}"
            for region in np.unique(self.tiling.region[boxes[tile_ids]])
        )
        return self._load(root, *folders).filter(
            f"tile IN ({', '.join(map(str, [-1, *tile_ids]))})"
        )

    def read_box(self, box: Box) -> DataFrame:
        """Read the points in `box` (boundary included) with their `region`, scanning only intersecting regions."""
        intersects, _ = self._tiles_at(box)
        return (
            self.read_tiles(intersects)
            .filter(in_box("x", "y", box, "include"))
            .select("id", "x", "y", "region")
        )

    def read_edge(self, box: Box) -> tuple[DataFrame, int]:
        """Return the points in tiles on the boundary of `box`, and the point count of tiles strictly inside it."""
        intersects, is_inside = self._tiles_at(box)
        return self.read_tiles(intersects & ~is_inside), int(
            self.tiling.weight[self.tiling.boxes[is_inside]].sum()
        )

    def read_nearest(self, x: float, y: float, k: int) -> DataFrame:
        """Return a superset of the `k` points nearest to (`x`, `y`), including all ties with the k-th.

        Tiles are read nearest first, and those farther than the k-th point are pruned. Each iteration batches all
        tiles that must be read regardless of what the nearer tiles contain.
        """
        min_d2, _ = self._span(
            Balls({"x": np.array([x], float), "y": np.array([y], float)})
        )
        weights = self.tiling.weight[self.tiling.boxes]
        visited = np.zeros(len(min_d2), bool)
        pending = np.argsort(min_d2)[: np.count_nonzero(weights)]
        top_k = np.zeros(0)
        while True:
            max_nearer = (
                np.searchsorted(top_k, min_d2[pending])
                + np.cumsum(weights[pending])
                - weights[pending]
            )
            batch = np.isin(np.arange(len(min_d2)), pending[max_nearer < k])
            pending = pending[max_nearer >= k]
            visited |= batch
            if not (batch.any() and len(pending)):
                return self.read_tiles(visited).select("id", "x", "y")
            distances = self.read_tiles(batch).select(
                squared_distance("x", "y", float(x), float(y)).alias("d2")
            )
            top_k = np.sort(
                np.append(top_k, distances.orderBy("d2").limit(k).toArrow()["d2"])
            )[:k]

    def _open(self) -> tuple[Tiling, int]:
        if self._opened is None:
            if not self.exists():
                raise ValueError(f"no points have been stored at {self._path}")
            splits = self._spark.read.parquet(
                f"{self._path}/points/{_SPLITS_PATH_NAME}/*.parquet"
            ).toArrow()
            self._opened = Tiling.from_arrow(splits), splits["max_weight"][0].as_py()
        return self._opened

    def _load(self, root: str, *folders: str) -> DataFrame:
        return (
            self._spark.read.schema(f"{_STORED_SCHEMA}, region int")
            .option("basePath", root)
            .parquet(*folders)
        )

    def _tiles_at(self, box: Box) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the tiles that intersect `box` and of those strictly inside it."""
        lower, upper = self._span(
            ClosedRectangles(
                {name: np.array([value], float) for name, value in zip(Box(), box)}
            )
        )
        return lower <= 1, upper == 0

    def _span(self, shape: Shape) -> tuple[np.ndarray, np.ndarray]:
        return self.tiling.span(
            shape, np.zeros(self.tiling.n_tiles, int), self.tiling.boxes
        )


class _StoredLocations(Places):
    def __init__(self, store: RegionStore, index: StoredIndex):
        super().__init__(store.read(), index)
        self._store = store

    def for_one_search(self) -> Places:
        return _StoredLocations(self._store, self.index.recording())

    def _shared_points(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        tiling = self.index.tiling
        tile_mask = np.ones(tiling.n_tiles, bool)
        if self.index.visited is not None:
            tile_mask = self.index.visited
        elif tiling.region.any() and "point_x" in queries.columns:
            queries = queries if is_materialized(queries) else materialize(queries)
            locations = queries.filter("point_weight > 1").selectExpr(
                "point_id AS id", "point_x AS x", "point_y AS y"
            )
            tiles = _with_tile(locations, tiling).select("tile").distinct().toArrow()
            tile_mask = np.isin(np.arange(tiling.n_tiles), tiles["tile"])
        colocated = self._store.read_tiles(tile_mask).filter("weight > 1")
        return queries, colocated.selectExpr(
            "place_id AS point_id", "id AS member_id", "weight"
        )


def _with_tile(points: DataFrame, tiling: Tiling) -> DataFrame:
    assign_tiles = PointPartitioning(tiling, ("x", "y")).locate
    return points.mapInArrow(
        lambda batches: map(assign_tiles, batches),
        points.selectExpr("*", "0 AS tile").schema,
    )


def _partition_by_tile(points: DataFrame, tiling: Tiling) -> DataFrame:
    shared_locations = (
        group_by_location(points)
        .filter("weight > 1")
        .withColumnRenamed("id", "place_id")
    )
    with_place_ids = salted_join(
        points, shared_locations, ["x", "y"], "left"
    ).selectExpr(
        "id",
        "x",
        "y",
        "coalesce(place_id, id) AS place_id",
        "coalesce(weight, 1) AS weight",
    )
    tiled = _with_tile(with_place_ids, tiling).selectExpr(
        "*", f"{array_literal_sql(tiling.region[tiling.boxes])}[tile] AS region"
    )
    # A hot location may have far too many rows for one task; the rebalance hint splits the skewed partition.
    return tiled.hint("rebalance", "tile").sortWithinPartitions(
        "region", "tile", "x", "y"
    )


def _compute_tile_stats(points: DataFrame) -> DataFrame:
    counts = [
        "count_if(id = place_id) AS rows",
        "count(*) AS weight",
        "max(weight) AS max_weight",
    ]
    bounds = [
        f"{agg}({axis}) AS {agg}_{axis}" for agg in ("min", "max") for axis in "xy"
    ]
    return points.groupBy("tile").agg(
        *map(F.expr, [*counts, *bounds, "min_by(x, id) AS x", "min_by(y, id) AS y"])
    )


def _build_manifest(tiling: Tiling) -> pa.Table:
    box_ids = tiling.boxes[tiling.known[tiling.boxes] > 0]
    bounds = dict(
        zip(Box(), [*tiling.known_low[:, box_ids], *tiling.known_high[:, box_ids]])
    )
    tiles = pa.table(
        {
            "region": tiling.region[box_ids].astype(np.int32),
            "size": tiling.weight[box_ids],
        }
        | bounds
    )
    regions = tiles.group_by("region").aggregate(
        [("size", "sum"), *((name, name[:3]) for name in bounds)]
    )
    return regions.rename_columns(["region", "region_size", *bounds])
