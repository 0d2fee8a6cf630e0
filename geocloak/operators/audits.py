"""Privacy metrics for anonymity squares, computed over all possible surrogates.

Users and POIs are grouped by location, so colocated rows on either side do not multiply the work. Only the
displacement metric evaluates every pair of locations; the other audits work on the boundaries of the squares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.functions.geometry import great_circle_km, half_side, in_square
from geocloak.operators.anonymity import (
    SQUARE,
    to_current_size_probes,
    find_candidate_places,
    count_in_squares,
    squares_for,
)
from geocloak.operators.areas import join_areas
from geocloak.operators.ordering import lower_median
from geocloak.operators.places import Places, group_by_location
from geocloak.operators.skew import salted_join
from geocloak.sources.scratch import materialize
from geocloak.spatial.index import PointIndex
from geocloak.spatial.shapes import Squares
from geocloak.spatial.tallies import PerPointSums, ValueCounts

# A quantile's rank error is at most the number of users divided by this value.
QUANTILE_ACCURACY = 10_000


def expansion_profile(squares: DataFrame) -> DataFrame:
    """For every `round` up to the last, count the squares `finished` in it and still `pending` after it."""
    return (
        squares.groupBy("rounds")
        .count()
        .selectExpr("*", "explode(sequence(0, rounds)) AS round")
        .groupBy("round")
        .agg(
            F.expr("sum(if(rounds = round, count, 0)) AS finished"),
            F.expr("sum(if(rounds > round, count, 0)) AS pending"),
        )
    )


def size_quantiles(squares: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return the approximate `half_side` of the squares at each percentile `pct`, with the exact `n_users`."""
    sizes = F.percentile_approx(
        half_side(), [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    summary = squares.agg(F.count("*").alias("n_users"), sizes.alias("sizes")).filter(
        "n_users > 0"
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "sizes"))
    return summary.select(by_percentile.alias("pct", "half_side"), "n_users").select(
        "pct", "n_users", "half_side"
    )


def with_exposure(squares: DataFrame) -> DataFrame:
    """Restrict `n_at_position` to the candidates and add `exposure`, the probability of sampling one of those."""
    n_colocated_candidates = F.when(
        in_square("x", "y"), F.col("n_at_position")
    ).otherwise(0)
    return squares.withColumn("n_at_position", n_colocated_candidates).selectExpr(
        "*", "n_at_position / n_candidates AS exposure"
    )


def users_per_square(squares: DataFrame, users: DataFrame) -> DataFrame:
    """Count the other users in each `user_id`'s square as `n_others`, with `inside_own` and `alone` flags."""
    flagged_squares = squares.select(
        "id", *SQUARE, in_square("x", "y").alias("inside_own")
    )
    return (
        count_in_squares(flagged_squares, users)
        .selectExpr(
            "id AS user_id", "n_points - int(inside_own) AS n_others", "inside_own"
        )
        .selectExpr("*", "n_others = 0 AS alone")
    )


def expected_displacement(
    users: DataFrame, pois: DataFrame | Places, k: int
) -> DataFrame:
    """Return the minimum, mean and maximum great-circle distance from each `user_id` to their candidates."""
    pois = Places.of(pois)
    distance_km = great_circle_km("x", "y", "point_x", "point_y")
    location_metrics = (
        find_candidate_places(
            _compute_squares_by_location(users, pois, k).select(
                "id", "x", "y", *SQUARE
            ),
            pois,
        )
        .withColumn("km", distance_km)
        .groupBy("id", "x", "y")
        .agg(
            F.min("km").alias("min_km"),
            F.expr("sum(km * point_weight) / sum(point_weight) AS mean_km"),
            F.max("km").alias("max_km"),
        )
        .withColumn("mean_km", F.expr("least(greatest(mean_km, min_km), max_km)"))
    )
    return _join_to_users(users, location_metrics)


def category_diversity(users: DataFrame, pois: DataFrame, k: int) -> DataFrame:
    """Return `n_categories`, `top_category` and its `top_share` among the candidates of each `user_id`.

    `pois` must have a `category` column. Null is not a category, but its POIs count towards the share's denominator.
    Each square sums the category counts of the tree nodes inside it. A location may have any number of categories.
    """
    categories = pois.groupBy("x", "y", "category").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")
    )
    categories = PointIndex(categories)
    locations = categories.points.groupBy("x", "y").agg(
        F.min("id").alias("id"), F.sum("weight").alias("weight")
    )
    squares = to_current_size_probes(
        _compute_squares_by_location(users, Places(pois, locations), k)
    )
    location_metrics = (
        categories.search(squares, Squares, ["id", "x", "y"], ValueCounts("category"))
        .merged()
        .groupBy("id", "x", "y", F.col("point_category").alias("category"))
        .agg(F.sum("weight").alias("n"))
        .groupBy("id", "x", "y")
        .agg(
            F.count("category").alias("n_categories"),
            F.expr(
                "min(if(category IS NULL, NULL, struct(-n, category))).category AS top_category"
            ),
            F.expr("max(if(category IS NULL, NULL, n)) / sum(n) AS top_share"),
        )
    )
    return _join_to_users(users, location_metrics)


def reidentification_risk(
    users: DataFrame, pois: DataFrame | Places, k: int
) -> DataFrame:
    """For each candidate `poi_id`, compute how confidently an informed adversary can identify its sender.

    `n_users` counts the users who could send it and `expected_senders` sums their probabilities.
    `likeliest_user_id` has the highest probability, and `confidence` is that probability divided by the sum.

    Each square adds its users to the tree nodes inside it, and the node totals are propagated down to the POIs.
    """
    pois = Places.of(pois)
    squares = _compute_squares_by_location(users, pois, k).withColumn(
        "senders", F.expr("n_users / n_candidates")
    )
    collector = PerPointSums(
        ("id", "weight"), sums=("n_users", "senders"), order=("n_candidates", "id")
    )
    location_metrics = (
        pois.index.search(
            to_current_size_probes(squares), Squares, collector.order, collector
        )
        .merged()
        .groupBy("point_id", "point_weight")
        .agg(
            F.expr("bigint(sum(n_users)) AS n_users"),
            F.expr("sum(senders) AS expected_senders"),
            F.expr("min(struct(n_candidates, id)) AS likeliest"),
        )
    )
    return pois.expand(location_metrics).selectExpr(
        "point_id AS poi_id",
        "n_users",
        "expected_senders",
        "likeliest.id AS likeliest_user_id",
        "1 / likeliest.n_candidates / expected_senders AS confidence",
    )


def repeated_report_leakage(
    reports: DataFrame, pois: DataFrame | Places, k: int
) -> DataFrame:
    """Measure the leakage per `user_id` when each row of the point table `reports` is cloaked independently.

    `expected_reveals` is the expected number of surrogates at the true position. `averaging_error` is
    the planar distance between the mean expected surrogate and the mean true position.
    """
    squares = squares_for(reports, pois, k, sum_x=F.col("x"), sum_y=F.col("y"))
    bias_x, bias_y = (f"avg(sum_{axis} / n_candidates - {axis})" for axis in "xy")
    return (
        with_exposure(squares)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_reports"),
            F.sum("exposure").alias("expected_reveals"),
            F.expr(f"hypot({bias_x}, {bias_y}) AS averaging_error"),
        )
    )


def area_privacy_report(squares: DataFrame, areas: DataFrame) -> DataFrame:
    """Summarise the squares of the users strictly inside each `area_id`, keeping empty areas."""
    users = with_exposure(squares).withColumn("half_side", half_side())
    area_users = materialize(
        join_areas(users, areas).select(
            "area_id", "id", "rounds", "half_side", "n_candidates", "exposure"
        )
    )
    totals = area_users.groupBy("area_id").agg(
        F.count("*").alias("n_users"),
        F.avg("rounds").alias("mean_rounds"),
        F.max("n_candidates").alias("max_candidates"),
        F.expr("count_if(exposure > 0) AS n_exposed"),
    )
    area_metrics = totals.join(
        lower_median(area_users, "area_id", "half_side", "id"), "area_id"
    )
    return areas.join(area_metrics, "area_id", "left").selectExpr(
        "area_id",
        "coalesce(n_users, 0) AS n_users",
        "mean_rounds",
        "half_side AS median_half_side",
        "max_candidates",
        "coalesce(n_exposed, 0) AS n_exposed",
    )


def _compute_squares_by_location(users: DataFrame, pois: Places, k: int) -> DataFrame:
    """Compute one square per distinct user location, with its `n_users` and their lowest `id`."""
    user_locations = group_by_location(users).withColumnRenamed("weight", "n_users")
    return squares_for(user_locations, pois, k).select(
        *user_locations.columns, "n_candidates", *SQUARE
    )


def _join_to_users(users: DataFrame, location_metrics: DataFrame) -> DataFrame:
    user_positions = users.selectExpr("id AS user_id", "x", "y")
    return salted_join(user_positions, location_metrics.drop("id"), ["x", "y"]).drop(
        "x", "y"
    )
