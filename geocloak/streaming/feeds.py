"""File-based streaming sources, and backfilling historical data through them."""

from __future__ import annotations

import math
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.sources.folders import (
    complete_folders,
    list_paths,
    create_write_once_writer,
)
from geocloak.sources.nodes_csv import READ_OPTIONS, write_nodes_csv
from geocloak.sources.tables import SCHEMAS
from geocloak.streaming.job import StreamJob

# A larger backlog is split across several micro-batches.
MAX_BATCH_BYTES = 1 << 32


class Inbox:
    """A landing directory for one of the service's tables, with one subdirectory per delivery.

    Nodes arrive as gzip CSV and all other tables as Parquet.
    """

    def __init__(self, spark: SparkSession, path: str, table: str):
        self._spark = spark
        self._path = path
        self._table = table

    def stream(self) -> DataFrame:
        """Read the delivered files as a stream with the table's declared schema."""
        reader = self._spark.readStream.schema(SCHEMAS[self._table])
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        if self._table == "nodes":
            return reader.options(**READ_OPTIONS).csv(f"{self._path}/*")
        return reader.parquet(f"{self._path}/*")

    def has(self, name: str) -> bool:
        """Return whether a completed delivery with this name exists."""
        return bool(complete_folders(self._spark, f"{self._path}/{name}-*"))

    def deliver(self, df: DataFrame, name: str = "delivery") -> None:
        delivery_path = (
            f"{self._path}/{name}-{len(list_paths(self._spark, f'{self._path}/*')):06d}"
        )
        if self._table == "nodes":
            write_nodes_csv(df, delivery_path)
        else:
            create_write_once_writer(df).parquet(delivery_path)


def backfill(
    job: StreamJob, inbox: Inbox, history: DataFrame, arrival_col: str, n_batches: int
) -> None:
    """Replay historical data through a job in roughly equal batches, ordered by `arrival_col`.

    The job stops after each delivery and resumes from its checkpoint, as it does under a scheduler.
    It can then continue with live deliveries to the same inbox. The batch boundaries are persisted,
    so a restarted backfill delivers only the missing batches.
    """
    sort_key = F.col(arrival_col).cast("double")
    boundaries_table = job.table("backfill_cuts", "cut double")
    if not boundaries_table.has(0):
        probabilities = [i / n_batches for i in range(1, n_batches)]
        quantiles = (
            history.select(sort_key.alias("order")).approxQuantile(
                "order", probabilities, 0.01
            )
            if probabilities
            else []
        )
        boundaries_table.commit(
            0,
            job.spark.createDataFrame(
                pa.table({"cut": [-math.inf, *quantiles, math.inf]})
            ),
        )
    boundaries = sorted({boundary for (boundary,) in boundaries_table.read().collect()})
    for batch_idx, (start, end) in enumerate(pairwise(boundaries)):
        if not inbox.has(name := f"backfill-{batch_idx:06d}"):
            inbox.deliver(history.filter((sort_key > start) & (sort_key <= end)), name)
        job.catch_up(inbox.stream())
