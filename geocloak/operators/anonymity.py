"""Location cloaking: replacing a user's position with a point of interest (POI).

1. The user's *anchor* is the nearest POI at another location, at squared distance `d2`.
2. A *square* with half-diagonal sqrt(d2) is centred on the anchor (`cx`, `cy`). Its area doubles,
   `rounds` times, until at least k POIs lie strictly inside. Those are the *candidates*.
3. The *surrogate* is one candidate, sampled uniformly. It replaces the user's position downstream.

k counts POI rows, not people or distinct locations, and the true position may be among the candidates.
Users are a point table, and their extra columns pass through every step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocloak.functions.geometry import (
    Boundary,
    Value,
    as_column,
    half_side,
    in_square,
    includes_edges,
)
from geocloak.functions.randomness import random_long
from geocloak.operators.places import Places
from geocloak.sources.scratch import materialize
from geocloak.spatial.index import PointIndex
from geocloak.spatial.merge import (
    SAMPLE_COLUMNS,
    add_up,
    truncate_at_cumulative_weight,
    with_empty_parts,
)
from geocloak.spatial.reports import (
    LOCATION_COLUMNS,
    NearestDistinctCollector,
    NearestWithSquareCollector,
    SumCollector,
)
from geocloak.spatial.search import SearchResult
from geocloak.spatial.shapes import PuncturedBalls, Squares

ColocatedPolicy = Literal["skip", "drop"]

# The columns that define a square exactly. Its rounded bounds are only for display.
SQUARE = ("cx", "cy", "d2", "rounds")


def validate_k(k: int, pois: Places) -> None:
    """Raise ValueError unless `k` is between 1 and the number of POIs."""
    if not 1 <= k <= pois.n_points:
        raise ValueError(
            f"k must be between 1 and the number of POIs ({pois.n_points}), not {k}"
        )


def nearest_distinct_poi(
    users: DataFrame, pois: DataFrame | Places, colocated: ColocatedPolicy = "skip"
) -> DataFrame:
    """Add each user's anchor as `anchor_id`, `cx`, `cy` and `d2`, breaking ties by lowest id.

    `n_at_position` counts the POIs exactly at the user's position. With `colocated="skip"` the search
    ignores all of them. With "drop", users colocated with more than one POI are dropped.
    Users with no POI at any other location are always dropped.
    """
    probes = users.withColumn("need", F.lit(1))
    result = Places.of(pois).index.search(
        probes, PuncturedBalls, users.columns, NearestDistinctCollector()
    )
    return _build_anchors(
        result.merged(partial(_select_nearest_across_tiles, keep=users.columns)),
        users.columns,
        colocated,
    )


def pairs_to_anchors(pairs: DataFrame) -> DataFrame:
    """Convert `knn_join` pairs to anchors. Expects one pair per user, at a positive distance."""
    return pairs.selectExpr(
        "query_id AS id", "target_id AS anchor_id", "x AS cx", "y AS cy", "d2"
    )


def with_bounds(squares: DataFrame) -> DataFrame:
    """Add `min_x`, `min_y`, `max_x` and `max_y`, without clipping or wrapping."""
    cx = F.col("cx")
    cy = F.col("cy")
    half = half_side()
    return squares.withColumns(
        {"min_x": cx - half, "min_y": cy - half, "max_x": cx + half, "max_y": cy + half}
    )


def bounding_squares(anchors: DataFrame) -> DataFrame:
    """Return the initial square around each anchor, with its bounds."""
    return with_bounds(anchors.withColumn("rounds", F.lit(0)))


def expand_squares(squares: DataFrame, rounds: Value = 1) -> DataFrame:
    """Double the area of each square `rounds` times, keeping its centre fixed."""
    return with_bounds(
        squares.withColumn("rounds", F.col("rounds") + as_column(rounds))
    )


def union_squares(*batches: DataFrame) -> DataFrame:
    """Union batches of squares by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def count_in_squares(squares: DataFrame, points: DataFrame | Places) -> DataFrame:
    """Add `n_points`, the number of points strictly inside each square, which may be 0."""
    squares = materialize(squares)
    parts = Places.of(points).index.totals(
        to_current_size_probes(squares), Squares, squares.columns
    )
    parts = with_empty_parts(parts, squares)
    return parts.groupBy(*squares.columns).agg(F.sum("weight").alias("n_points"))


def check_anonymity(squares: DataFrame, pois: DataFrame | Places, k: int) -> DataFrame:
    """Add `n_points` and a `satisfied` flag for squares that contain at least `k` POIs."""
    return count_in_squares(squares, pois).withColumn(
        "satisfied", F.col("n_points") >= k
    )


def k_anonymous_squares(
    anchors: DataFrame, pois: DataFrame | Places, k: int | str, **sums: Column
) -> DataFrame:
    """Add the minimum `rounds` at which each square contains `k` POIs, and their count `n_candidates`.

    `k` may be a column name, for per-user anonymity levels. Users whose k exceeds the POI count are dropped.
    Squares that already have `rounds` resume from that size. Each of `sums` is an expression over a POI's
    `x` and `y`, and becomes a column with its sum over the candidates.

    A user's squares are concentric, so one search finds the round that first includes each POI without iterating.
    """
    index = _with_sums(Places.of(pois).index, sums)
    return _grow_to_k(
        _filter_satisfiable_users(anchors, k, index.weight),
        index.search,
        k,
        SumCollector(("weight", *sums)),
    )


def squares_for(
    users: DataFrame, pois: DataFrame | Places, k: int | str, **sums: Column
) -> DataFrame:
    """Compute each user's anchor and final square (steps 1 and 2)."""
    return _compute_cloaking_squares(
        users,
        _with_sums(Places.of(pois).index, sums),
        k,
        SumCollector(("weight", *sums)),
    )


def grow_squares_until(
    anchors: DataFrame, pois: DataFrame | Places, k: int | str, last_round: int
) -> DataFrame:
    """Like `k_anonymous_squares`, but stop at `last_round` and flag the squares that reached `k` as `satisfied`."""
    pois = Places.of(pois)
    squares = _filter_satisfiable_users(anchors, k, pois.n_points)
    return (
        _grow_to_k(
            squares,
            pois.index.search,
            k,
            limit=F.greatest(last_round - F.col("rounds"), F.lit(0.0)),
        )
        .withColumn("satisfied", F.col("n_candidates") >= as_column(k))
        .withColumn(
            "rounds", F.expr(f"if(satisfied, rounds, greatest(rounds, {last_round:d}))")
        )
    )


def grow_to_k_distinct_places(
    anchors: DataFrame, pois: DataFrame | Places, k: int
) -> DataFrame:
    """Expand squares until they contain `k` distinct locations. Adds `rounds`, `n_places` and `n_points`."""
    index = Places.of(pois).index.with_columns(
        n_points=F.col("weight"), weight=F.expr("1L")
    )
    expanded = _grow_to_k(
        _filter_satisfiable_users(anchors, k, index.rows),
        index.search,
        k,
        SumCollector(("weight", "n_points")),
    )
    return expanded.withColumnRenamed("n_candidates", "n_places")


def grow_to_min_users(
    squares: DataFrame, users: DataFrame | Places, min_users: int
) -> DataFrame:
    """Expand squares until they contain their own user and at least `min_users` users in total. Adds `n_users`.

    A square with many POIs but no other users still identifies its user.
    """
    expanded = squares.select("id", "x", "y", *SQUARE)
    # A square contains its own user after at most two doublings.
    for _ in range(2):
        expanded = expanded.withColumn(
            "rounds", F.col("rounds") + (~in_square("x", "y")).cast("int")
        )
    return k_anonymous_squares(expanded, users, min_users).withColumnRenamed(
        "n_candidates", "n_users"
    )


def find_candidate_places(
    squares: DataFrame,
    pois: DataFrame | Places,
    columns: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Return one row per square and location inside it, with the location's `columns` as `point_<name>`.

    The columns of `squares` that do not define the square itself come first.
    """
    keep = [name for name in squares.columns if name not in SQUARE]
    return (
        Places.of(pois)
        .index.pairs(to_current_size_probes(squares), Squares, keep, columns)
        .drop("grade")
    )


def anonymity_sets(squares: DataFrame, pois: DataFrame | Places) -> DataFrame:
    """Return one row per `user_id` and candidate `poi_id`, with the POI's `x` and `y`."""
    pois = Places.of(pois)
    candidates = pois.expand(find_candidate_places(squares.select("id", *SQUARE), pois))
    return candidates.selectExpr(
        "id AS user_id", "point_id AS poi_id", "point_x AS x", "point_y AS y"
    )


def assign_surrogates(
    users: DataFrame,
    pois: DataFrame | Places,
    k: int | str,
    seed: int,
    colocated: ColocatedPolicy = "skip",
    boundary: Boundary = "exclude",
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute each user's anchor, square, `surrogate_id`, `surrogate_x` and `surrogate_y` (steps 1 to 3).

    Sampling descends a fixed quadtree, weighted by counts, during the search and never enumerates the candidates.
    The result depends only on the seed, the user's id, k and the candidates. Keep the seed secret: anyone who knows
    it can reproduce the samples. `sums` names additional location columns to sum over the candidates.
    """
    pois = Places.of(pois).for_one_search()
    ticket = random_long("surrogate", seed, "id", as_column(k))
    sampled = _compute_cloaking_squares(
        users,
        pois.index,
        k,
        SumCollector(("weight", *sums), draws=True),
        colocated,
        boundary,
        ticket=ticket,
    )
    return pois.pick(sampled).withColumnsRenamed(
        {f"point_{c}": f"surrogate_{c}" for c in ("id", "x", "y")}
    )


def surrogate_lookup(surrogates: DataFrame, *columns: str) -> DataFrame:
    """Return a point table of the users at their surrogate positions, with the extra `columns`."""
    return surrogates.selectExpr("id", "surrogate_x AS x", "surrogate_y AS y", *columns)


def to_current_size_probes(squares: DataFrame) -> DataFrame:
    """Convert squares to search probes limited to their current size."""
    return squares.withColumn("limit", F.lit(0.0))


def _with_sums(index: PointIndex, sums: dict[str, Column]) -> PointIndex:
    return index.with_columns(
        **{name: F.col("weight") * value for name, value in sums.items()}
    )


def _filter_satisfiable_users(
    users: DataFrame, k: int | str, n_available: int
) -> DataFrame:
    """Keep the users whose k is between 1 and `n_available`."""
    if isinstance(k, int) and k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    return users.filter(f"{k} BETWEEN 1 AND {n_available:d}")


def _select_nearest_across_tiles(
    parts: DataFrame, keep: Sequence[str], more: Sequence[str] = ()
) -> DataFrame:
    """Reduce per-tile results to each user's nearest distinct location, with the extra columns in `more`."""
    struct_fields = ", ".join(["grade", "point_id", "point_x", "point_y", *more])
    nearest = F.expr(f"min(struct({struct_fields})) FILTER (WHERE grade > 0) AS best")
    aggregated = parts.groupBy(*keep).agg(
        nearest, F.expr("sum(weight_here) AS weight_here")
    )
    return aggregated.selectExpr(*keep, "best.*", "weight_here")


def _build_anchors(
    nearest: DataFrame, keep: Sequence[str], colocated: ColocatedPolicy, *more: str
) -> DataFrame:
    if colocated not in ("skip", "drop"):
        raise ValueError(f"colocated must be 'skip' or 'drop', not {colocated!r}")
    anchor_exprs = (
        "point_id AS anchor_id",
        "point_x AS cx",
        "point_y AS cy",
        "grade AS d2",
        "weight_here AS n_at_position",
    )
    valid = nearest.filter(
        "grade > 0 AND weight_here <= 1" if colocated == "drop" else "grade > 0"
    )
    return valid.selectExpr(*keep, *anchor_exprs, *more)


def _compute_cloaking_squares(
    users: DataFrame,
    index: PointIndex,
    k: int | str,
    sums: SumCollector,
    colocated: ColocatedPolicy = "skip",
    boundary: Boundary = "exclude",
    **ticket: Column,
) -> DataFrame:
    """Compute anchors and final squares, in one pass over the user's own tile unless either reaches its border."""
    keep = users.columns
    collector = NearestWithSquareCollector(
        partial(Squares, with_edges=includes_edges(boundary)), sums
    )
    probes = _filter_satisfiable_users(users, k, index.weight).withColumns(
        {"need": F.lit(1), "level": as_column(k), **ticket}
    )
    parts, single_tile_results = index.search(probes, PuncturedBalls, keep, collector)
    square_fields = (
        f"square.{name}"
        for name in ("grade", *sums.columns, *SAMPLE_COLUMNS * sums.draws)
    )
    interior = _with_final_rounds(
        _build_anchors(
            single_tile_results.filter("is_finished"),
            keep,
            colocated,
            "0 AS rounds",
            *square_fields,
        )
    )
    if parts is None:
        return interior

    unfinished = SearchResult(parts, single_tile_results.filter("NOT is_finished"))
    nearest = unfinished.merged(
        partial(_select_nearest_across_tiles, keep=keep, more=["square_limit"])
    )
    border = _build_anchors(nearest, keep, colocated, "square_limit")
    border = _grow_to_k(
        border,
        index.search_at_once,
        k,
        sums,
        boundary,
        limit=F.col("square_limit"),
        **ticket,
    )
    return interior.unionByName(border.drop("square_limit"))


def _grow_to_k(
    squares: DataFrame,
    search: Callable[..., SearchResult],
    k: int | str,
    sums: SumCollector = SumCollector(),
    boundary: Boundary = "exclude",
    **probe_columns: Column,
) -> DataFrame:
    """Count the points added by each doubling and aggregate through the first round whose total reaches `k`."""
    squares = (
        squares
        if "rounds" in squares.columns
        else squares.selectExpr("*", "0 AS rounds")
    )
    probes = squares.withColumns({"need": as_column(k), **probe_columns})
    key_columns = ["id", *[k] * isinstance(k, str)]
    result = search(
        probes,
        partial(Squares, with_edges=includes_edges(boundary)),
        squares.columns,
        sums,
    )
    expanded = result.merged(
        lambda parts: add_up(
            truncate_at_cumulative_weight(parts, key_columns, k),
            squares.columns,
            sums.columns,
        )
    )
    return _with_final_rounds(expanded)


def _with_final_rounds(expanded: DataFrame) -> DataFrame:
    overrides = {
        "rounds": "rounds + grade AS rounds",
        "weight": "weight AS n_candidates",
    }
    return expanded.selectExpr(
        *(overrides.get(name, name) for name in expanded.columns if name != "grade")
    )
