"""Machine learning jobs.

Jobs with a held-out set write their evaluation metrics to `<output>/score`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.learning import categories, is_held_out, location_attack, square_growth
from geocloak.learning.regression import save_model
from geocloak.operators import anonymity
from geocloak.operators.clustering import cloaking_groups
from geocloak.operators.places import Places
from geocloak.plans.inputs import (
    SEED,
    K,
    resolve_output_folder,
    read_pois,
    read_reports,
    read_users,
)
from geocloak.sources.results import write_results
from geocloak.sources.scratch import materialize
from geocloak.sources.tables import read_table


def learn_poi_categories(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict the category of unlabelled and `held_out` POIs from their neighbours."""
    pois = read_pois(spark, data_dir, "category")
    is_training = F.isnotnull("category") & ~is_held_out()
    predictions, decay = categories.predict_categories(
        pois.filter(is_training), pois.filter(~is_training)
    )
    predictions = materialize(predictions.drop("x", "y"))
    metrics = predictions.filter("category IS NOT NULL").selectExpr(
        f"{decay}D AS decay",
        "count(*) AS n_held_out",
        "avg(int(category <=> predicted_category)) AS accuracy",
    )
    write_results(metrics, f"{resolve_output_folder(spark, output)}/score")
    return predictions.selectExpr(
        "id AS poi_id", "category IS NOT NULL AS held_out", "predicted_category"
    )


def learn_expansion_rounds(
    spark: SparkSession, data_dir: str, *, k: int = K, output: str | None = None
) -> DataFrame:
    """Predict the expansion rounds of the held-out users' squares, and save the model to `<output>/model`."""
    output = resolve_output_folder(spark, output)
    pois = Places(read_pois(spark, data_dir))
    users = materialize(anonymity.squares_for(read_users(spark, data_dir), pois, k))
    masked_squares = users.select(
        *square_growth.INITIAL_SQUARE_COLUMNS,
        F.when(~is_held_out(), users.rounds).alias("known_rounds"),
    )
    features = materialize(square_growth.build_square_features(masked_squares, pois, k))
    model = square_growth.train(features)
    if model:
        save_model(spark, model, f"{output}/model")

    predictions = square_growth.predict_rounds(
        model, features, users.filter(is_held_out())
    )
    mae_expr = "avg(abs(predicted_rounds - rounds)) AS mean_absolute_error"
    write_results(
        predictions.selectExpr("count(*) AS n_held_out", mae_expr), f"{output}/score"
    )
    return predictions.selectExpr("id AS user_id", "rounds", "predicted_rounds")


def learn_cloaking_groups(
    spark: SparkSession, data_dir: str, *, k: int = K
) -> DataFrame:
    """Cluster the users into compact groups of at least `k`, whose members all report the group's centre."""
    return cloaking_groups(read_users(spark, data_dir), k)


def learn_location_attack(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = K,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Train a location inference attack on cloaked reports, and evaluate it on the held-out users.

    Returns one row per held-out user who has reports, or friends with reports. `miss_km` is the prediction
    error, and `averaging_miss_km` is the error of a baseline that averages the user's surrogates. The model
    is saved to `<output>/model`.
    """
    output = resolve_output_folder(spark, output)
    users = read_users(spark, data_dir)
    reports = read_reports(spark, data_dir, "user_id").filter("user_id IS NOT NULL")
    surrogates = anonymity.assign_surrogates(
        reports, read_pois(spark, data_dir), k, seed
    )
    cloaked_reports = materialize(anonymity.surrogate_lookup(surrogates, "user_id"))

    links = read_table(spark, data_dir, "friend_links")
    candidates = materialize(
        location_attack.generate_location_candidates(cloaked_reports, links)
    )
    model = location_attack.train(candidates, users.filter(~is_held_out()))
    if model:
        save_model(spark, model, f"{output}/model")

    is_test_user = is_held_out("user_id")
    predictions = location_attack.with_distance_error(
        location_attack.select_best_candidates(model, candidates.filter(is_test_user)),
        users,
    )
    baseline = location_attack.with_distance_error(
        location_attack.estimate_mean_locations(cloaked_reports.filter(is_test_user)),
        users,
    )
    prediction_errors = materialize(
        predictions.withColumnsRenamed({"x": "guess_x", "y": "guess_y"}).join(
            baseline.selectExpr("user_id", "miss_km AS averaging_miss_km"),
            "user_id",
            "left",
        )
    )
    metrics = prediction_errors.groupBy(F.expr("n_reports > 0 AS has_reports")).agg(
        F.count("*").alias("n_held_out"),
        F.percentile_approx("miss_km", 0.5).alias("median_miss_km"),
        F.percentile_approx("averaging_miss_km", 0.5).alias("median_averaging_miss_km"),
        F.expr("avg(int(miss_km <= 0.1)) AS share_within_100_m"),
    )
    write_results(metrics, f"{output}/score")
    return prediction_errors
