"""Location inference attack that estimates users' true locations from cloaked reports.

The attacker has all cloaked reports, the friend links and the true locations of some users.
*Candidate* locations are generated for every user: the centroids of the user's surrogate clusters at
several grid resolutions, and the centroid of the user's friends in each region. A regression trained on
the known users predicts each candidate's distance error, and the one with the lowest prediction is selected.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocloak.functions.geometry import great_circle_km
from geocloak.learning.regression import fit_ridge_regression, prediction_column
from geocloak.operators.skew import HotKeys, salted_join
from geocloak.sources.scratch import materialize

# Cell widths in degrees. None is a multiple of another, so the grid boundaries do not align.
CLUSTER_CELL_DEGREES = (0.0007, 0.0017, 0.0043, 0.011)
REGION_DEGREES = 0.37

# Distance errors below this many kilometres are treated as roughly equivalent.
RESOLUTION_KM = 0.005

# Coordinates are summed as integer multiples of this value so that sums do not depend on row order.
_COORDINATE_PRECISION = 1e-7

_USER_REGION_KEYS = ["user_id", "region"]

FEATURES = {
    "own_reports": "ln(1 + n)",
    "own_share": "n / greatest(n_reports, 1)",
    "is_single": "double(n = 1)",
    "is_hearsay": "double(n = 0)",
    "spread": "ln(1 + extent / 0.001)",
    "friend_share": "friends_here / greatest(n_friends, 1)",
    "has_friends_here": "double(friends_here > 0)",
}


def generate_location_candidates(
    cloaked_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return candidate locations `x`, `y` per `user_id`, with their `FEATURES` and the user's `n_reports`.

    `cloaked_df` has one row per report, with the `user_id` and the surrogate's `x` and `y`.
    """
    clusters_df = materialize(_cluster_user_surrogates(cloaked_df))
    friend_regions_df = materialize(_aggregate_friends_by_region(clusters_df, links_df))
    user_totals_df = (
        cloaked_df.selectExpr("user_id", "1 AS reports", "0 AS friends_here")
        .unionByName(
            friend_regions_df.selectExpr("user_id", "0 AS reports", "friends_here")
        )
        .groupBy("user_id")
        .agg(
            F.sum("reports").alias("n_reports"),
            F.sum("friends_here").alias("n_friends"),
        )
    )
    candidates_df = (
        salted_join(
            clusters_df.select("*", _region_column()),
            friend_regions_df.drop("x", "y"),
            _USER_REGION_KEYS,
            "left",
        )
        .unionByName(friend_regions_df, allowMissingColumns=True)
        .fillna(0, ["n", "extent", "friends_here"])
    )
    feature_exprs = (f"{sql} AS {name}" for name, sql in FEATURES.items())
    enriched_df = HotKeys(clusters_df, "user_id").join(candidates_df, user_totals_df)
    return enriched_df.selectExpr("user_id", "x", "y", "n_reports", *feature_exprs)


def train(candidates_df: DataFrame, known_users_df: DataFrame) -> PipelineModel | None:
    """Fit a model of log distance error on the known users' candidates. Return None if there are none."""
    train_df = with_distance_error(candidates_df, known_users_df).withColumn(
        "label", F.log(F.col("miss_km") + RESOLUTION_KM)
    )
    train_df = materialize(train_df.select(*FEATURES, "label"))
    return (
        None
        if train_df.isEmpty()
        else fit_ridge_regression(train_df, list(FEATURES), "label")
    )


def select_best_candidates(
    model: PipelineModel | None, candidates_df: DataFrame
) -> DataFrame:
    """Select each user's candidate with the lowest predicted error, or their largest cluster if `model` is None."""
    predicted_error = (
        -F.col("own_reports") if model is None else prediction_column(model)
    )
    best_candidate = F.min(
        F.struct(predicted_error.alias("expected_miss"), "x", "y")
    ).alias("best")
    selected_df = candidates_df.groupBy("user_id", "n_reports").agg(best_candidate)
    return materialize(selected_df.select("user_id", "n_reports", "best.x", "best.y"))


def estimate_mean_locations(cloaked_df: DataFrame) -> DataFrame:
    """Return the centroid of each user's surrogates, as a baseline that needs no training."""
    return materialize(cloaked_df.groupBy("user_id").agg(*_centroid_columns()))


def with_distance_error(candidates_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Keep the candidates for users in `users_df` and add their distance from the true location as `miss_km`."""
    ground_truth_df = users_df.selectExpr("id AS user_id", "x AS true_x", "y AS true_y")
    error_km = great_circle_km("x", "y", "true_x", "true_y").alias("miss_km")
    return salted_join(candidates_df, ground_truth_df, "user_id").select(
        *candidates_df.columns, error_km
    )


def _cluster_user_surrogates(cloaked_df: DataFrame) -> DataFrame:
    """Compute the centroid, count `n` and `extent` of each user's surrogates per grid cell at each resolution."""
    widths_sql = ", ".join(f"{width}D" for width in CLUSTER_CELL_DEGREES)
    return (
        cloaked_df.selectExpr("*", f"explode(array({widths_sql})) AS width")
        .groupBy(
            "user_id", "width", F.expr("floor(x / width)"), F.expr("floor(y / width)")
        )
        .agg(
            F.count("*").alias("n"),
            *_centroid_columns(),
            F.expr("max(x) - min(x) + max(y) - min(y) AS extent"),
        )
        .select("user_id", "x", "y", "n", "extent")
    )


def _aggregate_friends_by_region(
    clusters_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Compute the count and centroid of each user's friends per region, locating each at their largest cluster."""
    largest_clusters_df = (
        clusters_df.groupBy(F.col("user_id").alias("friend_id"))
        .agg(F.expr("max(struct(n, -extent, x, y)) AS haunt"))
        .select("friend_id", "haunt.x", "haunt.y")
    )
    friend_pairs_df = (
        links_df.filter("user_id != friend_id")
        .select("user_id", "friend_id")
        .distinct()
    )
    friend_locations_df = HotKeys(links_df, "friend_id").join(
        friend_pairs_df, largest_clusters_df
    )
    return friend_locations_df.groupBy("user_id", _region_column()).agg(
        F.count("*").alias("friends_here"), *_centroid_columns()
    )


def _centroid_columns() -> list[Column]:
    return [
        F.expr(
            f"avg(rint({axis} / {_COORDINATE_PRECISION})) * {_COORDINATE_PRECISION} AS {axis}"
        )
        for axis in "xy"
    ]


def _region_column() -> Column:
    return F.expr(
        f"floor(x / {REGION_DEGREES}D) * 10000 + floor(y / {REGION_DEGREES}D) AS region"
    )
