"""Linear regression helpers shared by the numeric models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.sources.results import publish

# Training aggregates partitions in nondeterministic order. Rounding the weights keeps predictions reproducible.
_ROUNDING_DIGITS = 6


def fit_ridge_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a ridge regression by solving the normal equations, in a single pass over the data."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = LinearRegression(labelCol=label_col, solver="normal", regParam=0.001)
    return Pipeline(stages=[assembler, regression]).fit(train_df)


def prediction_column(model: PipelineModel) -> Column:
    """Return the model's prediction as a native expression over its feature columns."""
    assembler, regression = model.stages
    terms = zip(
        ["1", *assembler.getInputCols()],
        [regression.intercept, *regression.coefficients],
    )
    return F.expr(
        " + ".join(f"{name} * {weight:.{_ROUNDING_DIGITS}f}D" for name, weight in terms)
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Publish the model to `path`, where it can be loaded with `PipelineModel.load`."""
    publish(spark, path, model.save)
