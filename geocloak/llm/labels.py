"""Train the quality and toxicity classifiers from the `labels` table, which covers a subset of the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocloak.llm.quality import QualityModel, fit_quality_model
from geocloak.llm.tables import sample_n_rows, join_narrow, saved
from geocloak.llm.toxicity import ToxicityModel, fit_toxicity_model


def is_held_out() -> Column:
    """Return true for the 25% of `doc_id`s in the holdout set, which must not be trained on. Null ids give false."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
) -> ToxicityModel:
    """Train on up to `max_confirmed` toxic documents and `max_unlabelled` documents sampled regardless of label.

    Non-toxic labels are only used to estimate the class prior, which is computed over all training labels.
    """
    train_labels = _training_labels(labels, "toxic")
    prior = train_labels.agg(F.avg(F.col("label").cast("int"))).first()[0] or 0.0
    confirmed = _draw(train_labels.filter("label"), "confirmed", max_confirmed)
    unlabelled = _draw(docs.filter(~is_held_out()), "unlabelled", max_unlabelled)
    sampled_ids = saved(confirmed.join(unlabelled, "doc_id", "full"))
    texts = join_narrow(docs.select("doc_id", "text"), sampled_ids, "doc_id")
    # Deduplicate by id so that repeated ids cannot push the sample over its size limit.
    return fit_toxicity_model(
        texts.groupBy(sampled_ids.columns).agg(F.min("text").alias("text")), prior
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on all labelled documents outside the holdout set."""
    train_labels = saved(
        _training_labels(labels, "quality").withColumnRenamed("label", "good")
    )
    return fit_quality_model(
        join_narrow(docs.select("doc_id", "text"), train_labels, "doc_id")
    )


def _training_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one boolean `label` per training id, dropping null labels and ids with conflicting labels."""
    eligible = labels.filter(F.col("doc_id").isNotNull() & ~is_held_out())
    votes = eligible.groupBy("doc_id").agg(F.avg(column).alias("vote"))
    return votes.filter("vote IN (0, 1)").selectExpr("doc_id", "vote = 1 AS label")


def _draw(df: DataFrame, flag_col: str, n: int) -> DataFrame:
    return sample_n_rows(
        df.select("doc_id").dropna().distinct(), n, flag_col
    ).withColumn(flag_col, F.lit(True))
