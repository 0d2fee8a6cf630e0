"""k-nearest-neighbour (kNN) joins and queries that need no search radius."""

from __future__ import annotations

from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocloak.functions.geometry import great_circle_km, squared_distance, unit_vector
from geocloak.operators.ordering import first_per_group
from geocloak.operators.places import Places
from geocloak.sources.regions import RegionStore
from geocloak.sources.scratch import materialize
from geocloak.spatial.index import PointIndex
from geocloak.spatial.reports import KnnCollector
from geocloak.spatial.shapes import Balls, ChebyshevBalls
from geocloak.spatial.tiling import MIN_SAMPLE_PER_TILE

Metric = Literal["euclidean", "chebyshev", "great_circle"]
Ties = Literal["id", "all"]

_SHAPE_BY_METRIC = {
    "euclidean": Balls,
    "chebyshev": ChebyshevBalls,
    "great_circle": Balls,
}

# Groups are spaced this far apart along an extra axis so that rows never match across groups.
_GROUP_AXIS_SPACING = 2.0**100


def knn_join(
    queries: DataFrame,
    targets: DataFrame | Places,
    k: int,
    metric: Metric = "euclidean",
    ties: Ties = "id",
    include_self: bool = True,
    within: str | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Find the exact `k` nearest targets of each query point, or all targets if there are fewer.

    Returns `query_id`, the query's extra columns, `target_id`, the target's `x` and `y`, its extra
    columns as `target_<name>`, `distance`, the squared distance `d2`, and a 1-based `rank`. Queries may
    share an id if their extra columns make them unique.

    Args:
        metric: "great_circle" treats x as latitude and returns kilometres; the others are planar.
        ties: "id" breaks ties by lowest target id. "all" keeps every target with fewer than `k`
            strictly nearer targets, and assigns equal ranks to equal distances.
        include_self: whether the target with the query's own id is eligible.
        within: an integer grouping column of both tables. Only rows in the same group can be neighbours,
            so many independent searches, such as one per day, run as a single job.
        parts: the number of tasks used to search a point table. By default it scales with the workload.
    """
    _validate_knn_args(k, ties)
    if metric not in _SHAPE_BY_METRIC:
        raise ValueError(
            f"metric must be one of {sorted(_SHAPE_BY_METRIC)}, not {metric!r}"
        )
    if ties == "id" and isinstance(targets, DataFrame):
        return _find_nearest_points(
            queries, targets, k, metric, include_self, within, parts
        )
    if (
        within
        or metric == "great_circle"
        or (isinstance(targets, DataFrame) and _get_extra_columns(targets))
    ):
        raise ValueError(
            "ties='all' and `Places` need a planar metric and targets with only id, x and y"
        )

    places = targets if isinstance(targets, Places) else Places(targets, parts=parts)
    search_k = k + (not include_self)
    expanded = places.expand(
        nearest_locations(queries, places, search_k, metric),
        at_most=search_k if ties == "id" else None,
    )
    candidates = _rename_target_columns(expanded.drop("point_weight")).selectExpr(
        "*", "sqrt(d2) AS distance"
    )
    if ties == "all" and include_self:
        return candidates
    eligible = (
        candidates if include_self else candidates.filter("query_id != target_id")
    )
    query_window = Window.partitionBy("query_id", *_get_extra_columns(queries))
    rank = F.rank().over(
        query_window.orderBy("d2", "target_id")
        if ties == "id"
        else query_window.orderBy("d2")
    )
    return eligible.withColumn("rank", rank).filter(f"rank <= {k:d}")


def nearest_locations(
    queries: DataFrame, places: Places, k: int, metric: Metric = "euclidean"
) -> DataFrame:
    """Find the locations of each query's `k` nearest points, including ties at the k-th distance.

    The result has only a few rows per query, however many points share a location. Returns
    `query_id`, the query's extra columns, `point_id`, `point_x`, `point_y`, `point_weight`, `d2`
    and the `rank` shared by the location's points.
    """
    probes = queries.withColumnRenamed("id", "query_id").withColumn("need", F.lit(k))
    query_key = ["query_id", *_get_extra_columns(queries)]
    candidates = places.index.pairs(
        probes, _SHAPE_BY_METRIC[metric], query_key, ("id", "x", "y", "weight")
    )
    distance_window = Window.partitionBy(*query_key).orderBy("grade")
    weight_sum = F.sum("point_weight")
    n_nearer = weight_sum.over(distance_window) - weight_sum.over(
        distance_window.rangeBetween(0, 0)
    )
    ranked = candidates.withColumn("rank", n_nearer + 1).filter(f"rank <= {k:d}")
    return ranked.withColumn("rank", F.expr("int(rank)")).withColumnRenamed(
        "grade", "d2"
    )


def knn_self_join(
    points: DataFrame,
    k: int,
    include_self: bool = True,
    ties: Ties = "id",
    within: str | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Build the neighbour table of a set of points, with the query point's extra columns appended.

    A point is its own neighbour, at distance 0, unless `include_self` is false.

    Each point is shuffled to its tile once, as both query and target. Tiles then exchange only boundary points:
    queries whose k-th distance crosses a tile boundary, and targets that can be neighbours of points in other tiles.
    """
    _validate_knn_args(k, ties)
    if ties == "id":
        return _find_self_neighbors(points, k, include_self, within, parts)
    targets = points.select("id", "x", "y", *_as_column_list(within))
    pairs = knn_join(
        points,
        targets,
        k,
        ties=ties,
        include_self=include_self,
        within=within,
        parts=parts,
    )
    return to_neighbor_table(pairs, *_get_extra_columns(points))


def approximate_self_join(points: DataFrame, k: int) -> DataFrame:
    """Approximate `knn_self_join` by searching only each point's own tile, with one shuffle and no merge.

    Only points near a tile boundary can miss a neighbour. Tiles hold thousands of points or more, so
    for a small `k` over 95% of the rows are within the true k-th distance. Points in a tile too small
    to supply `k` neighbours fall back to the exact search.
    """
    _validate_knn_args(k, "id")
    all_points = materialize(points.select("id", "x", "y"))
    neighbors = _find_self_neighbors(all_points, k, exact=False)
    if k <= MIN_SAMPLE_PER_TILE:
        return neighbors
    neighbors = materialize(neighbors)
    complete_ids = neighbors.filter(F.col("rank") == k).select("user_id")
    fallback_queries = all_points.join(complete_ids.toDF("id"), "id", "left_anti")
    return neighbors.join(complete_ids, "user_id", "left_semi").unionByName(
        to_neighbor_table(knn_join(fallback_queries, all_points, k))
    )


def to_neighbor_table(pairs: DataFrame, *columns: str) -> DataFrame:
    """Convert a `knn_join` result to a neighbour table, keeping the extra `columns`."""
    return pairs.selectExpr(
        "query_id AS user_id",
        "rank",
        "target_id AS nearest_neighbor_id",
        "distance",
        *columns,
    )


def neighbor_lists(points: DataFrame, k: int, within: str | None = None) -> DataFrame:
    """Return one row per point with `user_id`, `neighbor_ids` and `reach`.

    `neighbor_ids` lists the `k` nearest other points in rank order. `reach` is the distance to the
    last of them, or null if the list is empty.
    """
    # Include self in the search so that a point with no neighbours still gets a row.
    neighbors = knn_self_join(
        points.select("id", "x", "y", *_as_column_list(within)), k + 1, within=within
    )
    neighbor_expr = "if(nearest_neighbor_id != user_id, struct(rank, nearest_neighbor_id, distance), NULL)"
    return (
        neighbors.groupBy("user_id", *_as_column_list(within))
        .agg(
            F.expr(
                f"slice(sort_array(collect_list({neighbor_expr})), 1, {k:d}) AS others"
            )
        )
        .selectExpr(
            "* EXCEPT (others)",
            "others.nearest_neighbor_id AS neighbor_ids",
            "array_max(others.distance) AS reach",
        )
    )


def within_reach(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the `id` of each query that has a target at a planar distance of at most its `reach`."""
    # The limit only prunes the search, so keep it loose: squaring a rounded square root can underestimate d2.
    probes = queries.selectExpr(
        "id", "x", "y", "reach", "1 AS need", "2 * reach * reach AS limit"
    )
    candidates = Places(targets).index.pairs(probes, Balls, ["id", "reach"], [])
    return candidates.filter("sqrt(grade) <= reach").select("id").distinct()


def knn_query(
    points: DataFrame | RegionStore, x: float, y: float, k: int, ties: Ties = "id"
) -> DataFrame:
    """Return the `k` points nearest to one location, with `distance` and `rank`.

    A DataFrame is scanned without an index. For a `RegionStore`, only tiles within the k-th distance are read.
    """
    _validate_knn_args(k, ties)
    points = points.read_nearest(x, y, k) if isinstance(points, RegionStore) else points
    with_distance = points.withColumn(
        "d2", squared_distance("x", "y", float(x), float(y))
    )
    # The limit leaves at most k rows, so they can be ranked in a single array.
    nearest = with_distance.orderBy("d2", "id").limit(k)
    collected = nearest.agg(
        F.expr("sort_array(collect_list(struct(d2, id, struct(*) AS row))) AS rows")
    )
    ranked = collected.selectExpr("posexplode(rows)").selectExpr(
        "col.row.*", "pos + 1 AS rank"
    )
    if ties == "all":
        ranked = with_distance.join(
            F.broadcast(ranked.groupBy("d2").agg(F.min("rank").alias("rank"))), "d2"
        )
    return ranked.select(*points.columns, F.sqrt("d2").alias("distance"), "rank")


def drop_zero_distance(pairs: DataFrame) -> DataFrame:
    """Drop the `knn_join` pairs that share a location, regardless of their ids."""
    return pairs.filter("d2 > 0")


def _find_nearest_points(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    metric: Metric,
    include_self: bool,
    within: str | None,
    parts: int | None,
) -> DataFrame:
    axes = _build_axis_columns(metric, within)
    search_k = k + (not include_self)
    key = ["id", *_get_extra_columns(queries)]
    target_renames = {
        name: f"target_{name}" for name in _get_extra_columns(targets) if name != within
    }
    index = PointIndex(
        targets.withColumns(axes).withColumnsRenamed(target_renames),
        list(axes),
        copies=search_k,
        parts=parts,
    )
    probes = queries.withColumns(axes | _build_probe_columns(search_k, within))
    shape = partial(_SHAPE_BY_METRIC[metric], centre=list(axes))
    collector = KnnCollector(
        k,
        ["id", "x", "y", *target_renames.values()],
        not include_self,
        metric == "euclidean",
    )
    if metric == "great_circle":
        km = great_circle_km("x", "y", "point_x", "point_y")
        candidates = index.search(probes, shape, [*key, "x", "y"], collector).merged()
        ranked = _rank_top_k(
            candidates.withColumn("grade", km * km).drop("x", "y"), key, k
        )
    else:
        ranked = index.search(probes, shape, key, collector).merged(
            partial(_rank_top_k, key=key, k=k)
        )
    renamed = _rename_target_columns(ranked.withColumnRenamed("id", "query_id"))
    return renamed.selectExpr("* EXCEPT (rank)", "sqrt(d2) AS distance", "rank")


def _find_self_neighbors(
    points: DataFrame,
    k: int,
    include_self: bool = True,
    within: str | None = None,
    parts: int | None = None,
    exact: bool = True,
) -> DataFrame:
    axes = _build_axis_columns("euclidean", within)
    search_k = k + (not include_self)
    extra_columns = [
        F.col(name).alias(f"own_{name}") for name in _get_extra_columns(points)
    ]
    probes = points.select(
        "id",
        *extra_columns,
        *(
            value.alias(name)
            for name, value in (axes | _build_probe_columns(search_k, within)).items()
        ),
    )
    key = probes.columns[: 1 + len(extra_columns)]
    collector = KnnCollector(k, ["id"], not include_self, has_rim=True)
    index = PointIndex(probes, list(axes), copies=search_k, parts=parts)
    search_result = index.search_from_points(
        partial(Balls, centre=list(axes)), key, collector, exact
    )
    return search_result.merged(partial(_rank_top_k, key=key, k=k)).selectExpr(
        "id AS user_id",
        "rank",
        "point_id AS nearest_neighbor_id",
        "sqrt(grade) AS distance",
        *(f"own_{name} AS {name}" for name in _get_extra_columns(points)),
    )


def _build_axis_columns(metric: Metric, within: str | None) -> dict[str, Column]:
    axes = {"x": F.col("x"), "y": F.col("y")}
    if metric == "great_circle":
        axes = dict(zip(("sphere_x", "sphere_y", "sphere_z"), unit_vector("x", "y")))
    return axes | (
        {"layer_axis": F.col(within) * _GROUP_AXIS_SPACING} if within else {}
    )


def _build_probe_columns(search_k: int, within: str | None) -> dict[str, Column]:
    return {"need": F.lit(search_k)} | (
        {"limit": F.lit((_GROUP_AXIS_SPACING / 4) ** 2)} if within else {}
    )


def _rank_top_k(parts: DataFrame, key: list[str], k: int) -> DataFrame:
    # Each tile has already applied its top-k limit. Repartition first so Spark skips a redundant map-side limit.
    return first_per_group(parts.repartition("id"), key, ["grade", "point_id"], k)


def _rename_target_columns(pairs: DataFrame) -> DataFrame:
    extra_renames = {
        name: name.removeprefix("point_")
        for name in pairs.columns
        if name.startswith("point_target_")
    }
    base_renames = {
        "grade": "d2",
        "point_id": "target_id",
        "point_x": "x",
        "point_y": "y",
    }
    return pairs.withColumnsRenamed(base_renames | extra_renames)


def _get_extra_columns(points: DataFrame) -> list[str]:
    return [name for name in points.columns if name not in ("id", "x", "y")]


def _as_column_list(column: str | None) -> list[str]:
    return [column] if column else []


def _validate_knn_args(k: int, ties: str) -> None:
    if k < 1:
        raise ValueError(f"the number of neighbours must be at least 1, not {k}")
    if ties not in ("id", "all"):
        raise ValueError(f"ties must be 'id' or 'all', not {ties!r}")
