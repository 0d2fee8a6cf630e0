"""Streaming ingestion of node files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocloak.operators.points import validate_nodes
from geocloak.sources.scratch import materialize
from geocloak.sources.tables import SCHEMAS
from geocloak.streaming.job import StreamJob, select_new_rows


class NodeIngest(StreamJob):
    """Appends each node once: valid nodes to `points`, invalid ones to `quarantine` with the rejection reason."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.points = self.table("points", "id bigint, x double, y double")
        self.quarantine = self.table("quarantine", f"{SCHEMAS['nodes']}, reason string")

    def apply(self, batch: DataFrame, step: int) -> None:
        validated = materialize(
            validate_nodes(
                select_new_rows(batch, ["id"], step, self.points, self.quarantine)
            )
        )
        self.points.commit(step, validated.filter("reason IS NULL"))
        self.quarantine.commit(step, validated.filter("reason IS NOT NULL"))

    def result(self) -> DataFrame:
        """Return each node's `id` and `accepted` flag, plus `x` and `y` for accepted nodes."""
        accepted = self.points.read().selectExpr("id", "true AS accepted", "x", "y")
        rejected = self.quarantine.read().selectExpr("id", "false AS accepted")
        return accepted.unionByName(rejected, allowMissingColumns=True)
