"""POI category prediction using a weighted k-nearest-neighbour classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.operators.knn import knn_join
from geocloak.sources.scratch import materialize_and_aggregate

NUM_NEIGHBORS = 7

# Candidate decay rates for vote weighting: each neighbour's weight is this fraction of the previous rank's.
DECAY_RATES = {
    "nearest_decides": 0.5,
    "steep": 0.7,
    "gentle": 0.85,
    "nearly_equal": 0.97,
}


def predict_categories(
    labelled_df: DataFrame, unlabelled_df: DataFrame
) -> tuple[DataFrame, float]:
    """Return `unlabelled_df` with a `predicted_category` column, along with the selected decay rate.

    A single kNN join produces predictions for all `DECAY_RATES`, for both labelled and unlabelled POIs.
    The rate with the best leave-one-out accuracy on the labelled POIs' `category` is used for the
    unlabelled ones. Predictions are null if there are no labelled POIs.
    """
    train_df = labelled_df.select("id", "x", "y", "category")
    queries_df = train_df.unionByName(
        unlabelled_df.select("id", "x", "y"), allowMissingColumns=True
    )

    # Use integer weights so that the sums do not depend on row order.
    vote_aggs = (
        F.expr(f"sum(bigint(1e6 * pow({decay}, rank))) AS {name}")
        for name, decay in DECAY_RATES.items()
    )
    prediction_aggs = (
        F.expr(f"max_by(target_category, struct({name}, -rank)) AS {name}")
        for name in DECAY_RATES
    )
    all_predictions_df, correct_counts = materialize_and_aggregate(
        knn_join(queries_df, train_df, NUM_NEIGHBORS, include_self=False)
        .groupBy("query_id", "category", "target_category")
        .agg(F.min("rank").alias("rank"), *vote_aggs)
        .groupBy("query_id", "category")
        .agg(*prediction_aggs),
        **{name: f"count_if({name} = category)" for name in DECAY_RATES},
    )
    best_decay_name = max(DECAY_RATES, key=correct_counts.get)
    predictions_df = all_predictions_df.selectExpr(
        "query_id AS id", f"{best_decay_name} AS predicted_category"
    )
    return (
        unlabelled_df.join(predictions_df, "id", "left"),
        DECAY_RATES[best_decay_name],
    )
