"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geocloak.sources.scratch import materialize
from geocloak.sources.stored import IncrementalTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one `output` directory.

    Batch n is committed as step n + 1 of the job's tables, and step 0 is their initial state. After a restart,
    Spark replays the unfinished batch, and tables that have already committed that step skip it.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, step: int) -> None:
        """Write one prepared batch to the tables. Must be idempotent, since a step may be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all batches processed so far."""

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the job. `trigger_options` are passed to `DataStreamWriter.trigger`."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(lambda batch, batch_id: self.apply(batch, batch_id + 1))
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def table(
        self, name: str, schema: str, key: Sequence[str] = (), order: Sequence[str] = ()
    ) -> IncrementalTable:
        return IncrementalTable(self.spark, f"{self.output}/{name}", schema, key, order)


def select_new_rows(
    batch: DataFrame,
    key: Sequence[str],
    step: int,
    *tables: IncrementalTable,
    is_cheap: bool = False,
) -> DataFrame:
    """Deduplicate a batch and drop rows whose `key` existed in any of the tables before this step.

    The batch is read several times, so it is materialized first unless `is_cheap` marks it as cheap to recompute.
    """
    batch = batch if is_cheap else materialize(batch.distinct())
    new_rows = batch.distinct() if is_cheap else batch
    for table in tables:
        new_rows = new_rows.join(
            table.around(batch.select(*key), before=step), list(key), "left_anti"
        )
    return new_rows
