"""Predict how many doublings a user's anonymity square needs, from the POI density around its anchor."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.learning.regression import fit_ridge_regression, prediction_column
from geocloak.operators.places import Places
from geocloak.operators.skew import salted_join
from geocloak.sources.scratch import materialize

# Users with equal values in these columns share the same initial square, and therefore the same final square.
INITIAL_SQUARE_COLUMNS = ["cx", "cy", "d2"]

# POIs are counted in grids whose cells are 2^level degrees wide, from about 0.4 m to 7,000 km.
GRID_LEVELS = range(-18, 7, 2)

# Each feature estimates density from the smallest cell containing at least this multiple of k POIs.
FEATURES = {"by_block": 0.5, "by_street": 1.0, "by_quarter": 3.0, "by_district": 10.0}


def build_square_features(users_df: DataFrame, pois: Places, k: int) -> DataFrame:
    """Return one row per distinct `INITIAL_SQUARE_COLUMNS` key, with its `FEATURES` and `known_rounds`, if any.

    Each feature is the number of doublings needed if POIs were uniformly distributed at one of the densities
    measured around the anchor. Features are computed from grid counts, without expanding any squares.
    """
    initial_squares_df = materialize(
        users_df.groupBy(*INITIAL_SQUARE_COLUMNS).agg(
            F.min("known_rounds").alias("known_rounds")
        )
    )
    cell_counts_df = (
        _explode_grid_levels(pois.index.points, "x", "y")
        .groupBy("level", "cell")
        .agg(F.sum("weight").alias("n"))
        .filter(F.col("n") >= k * min(FEATURES.values()))
    )

    def build_doublings_sql(multiplier: float) -> str:
        log_area_per_poi = (
            f"min_by(2 * level - log2(n), level) FILTER (WHERE n >= {k * multiplier})"
        )
        log_area = f"coalesce({log_area_per_poi}, {2 * GRID_LEVELS[-1]}) + log2({k:d})"
        return f"greatest({log_area} - log2(2 * d2), 0D)"

    return (
        salted_join(
            _explode_grid_levels(initial_squares_df, "cx", "cy"),
            cell_counts_df,
            ["level", "cell"],
            "left",
        )
        .groupBy(*initial_squares_df.columns)
        .agg(
            *(
                F.expr(build_doublings_sql(multiplier)).alias(name)
                for name, multiplier in FEATURES.items()
            )
        )
    )


def train(features_df: DataFrame) -> PipelineModel | None:
    """Fit a regression on `known_rounds`. Return None if there are no labelled rows."""
    train_df = features_df.filter("known_rounds IS NOT NULL")
    return (
        None
        if train_df.isEmpty()
        else fit_ridge_regression(train_df, list(FEATURES), "known_rounds")
    )


def predict_rounds(
    model: PipelineModel | None, features_df: DataFrame, users_df: DataFrame
) -> DataFrame:
    """Add `predicted_rounds` to `users_df`, falling back to the local density estimate if `model` is None."""
    prediction = F.greatest(
        F.col("by_street") if model is None else prediction_column(model), F.lit(0.0)
    )
    predictions_df = features_df.select(
        *INITIAL_SQUARE_COLUMNS, prediction.alias("predicted_rounds")
    )
    return salted_join(users_df, predictions_df, INITIAL_SQUARE_COLUMNS)


def _explode_grid_levels(df: DataFrame, x: str, y: str) -> DataFrame:
    """Explode each row into one row per grid `level`, with the `cell` containing its coordinates."""
    levels_sql = ", ".join(
        f"struct({level} AS level, {2.0**-level}D AS scale)" for level in GRID_LEVELS
    )
    cell_sql = f"shiftleft(floor({x} * scale), 32) + floor({y} * scale) AS cell"
    return df.selectExpr("*", f"inline(array({levels_sql}))").selectExpr("*", cell_sql)
