"""Checkpointing of intermediate results to the cluster's shared storage, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        if not folder and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="geocloak-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def is_materialized(df: DataFrame) -> bool:
    """Return whether `df` only filters and projects a file scan or checkpoint, and so is cheap to re-read."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() in ("LogicalRelation", "LogicalRDD")


def get_materialized_partition_count(df: DataFrame) -> int | None:
    """Return the partition count of `df`, or None if it is not materialized, as that would trigger a Spark job."""
    return (
        df._jdf.queryExecution().toRdd().getNumPartitions()
        if is_materialized(df)
        else None
    )


def materialize_and_aggregate(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `df` and evaluate the named SQL aggregates in the same pass."""
    observation = Observation()
    agg_exprs = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return materialize(df.observe(observation, *agg_exprs)), observation.get


def measure(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Like `materialize_and_aggregate`, but skip the checkpoint if `df` is already materialized."""
    if not is_materialized(df):
        return materialize_and_aggregate(df, **aggregates)
    return (
        df,
        df.selectExpr(*(f"{sql} AS {name}" for name, sql in aggregates.items()))
        .collect()[0]
        .asDict(),
    )


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized, metrics = materialize_and_aggregate(df, rows="count(*)")
    return materialized, metrics["rows"]
