"""Assign each key in a stream a stable grid cell, used to cluster and look up its stored rows.

Ids are not correlated with location, so even a regional batch needs a full scan of a table sorted by id.
Instead, each key is assigned the *home* cell in which it was first seen, and its rows are sorted by that cell.
Spark's state store holds the home cells and is queried only for the keys in a batch. A cell is about 25 km wide,
and exact positions are never written to the state.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.functions.geometry import is_valid_lat_lon
from geocloak.sources.scratch import materialize

_CELLS_PER_DEGREE = 4
_GRID_ROW_STRIDE = 1 << 11
_NUM_HOME_CELLS = _GRID_ROW_STRIDE**2


def home_cell() -> Column:
    """Return the id of the grid cell containing `x`, `y`, or 0 for an invalid position."""
    row, column = (F.floor((F.col(axis) + 180) * _CELLS_PER_DEGREE) for axis in "xy")
    return F.when(is_valid_lat_lon(), row * _GRID_ROW_STRIDE + column).otherwise(0)


def with_homes(
    stream: DataFrame, key: str, known: DataFrame | None = None
) -> DataFrame:
    """Append one row per distinct key to each batch, with only `key` and `home` set. Requires update output mode.

    `known` is a second stream of keys with a preassigned `home`. All of its rows must arrive in the first batch.
    """
    if not stream.isStreaming:
        raise ValueError("homes last from batch to batch only in a stream")
    # Pick the earliest batch, then the lowest cell id, so a retried batch produces the same home cells.
    candidates = stream.select(
        key, (_step(key) * _NUM_HOME_CELLS + home_cell()).alias("seen")
    )
    if known is not None:
        candidates = candidates.union(known.select(key, "home"))
    homes = candidates.groupBy(key).agg((F.min("seen") % _NUM_HOME_CELLS).alias("home"))
    return stream.unionByName(homes, allowMissingColumns=True)


def split_rows_and_homes(
    spark: SparkSession, batch: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a `with_homes` batch into input rows and home cells. Materializes the batch, which updates the state."""
    batch = _rebind_to_session(spark, materialize(batch))
    return batch.filter("home IS NULL").drop("home"), batch.filter(
        "home IS NOT NULL"
    ).select("home", key)


def _rebind_to_session(spark: SparkSession, materialized_df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to `spark`. Batch processing needs AQE, which a stateful stream's own session disables."""
    view_name = f"batch_{uuid.uuid4().hex}"
    materialized_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _step(key: str) -> Column:
    """Return the 1-based number of the current batch. The UDF is nested so executors do not need this package."""

    @F.arrow_udf("long")
    def get_step(keys: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")) + 1,
            len(keys),
        )

    return get_step(key)
