"""SparkSession factory with defaults tuned for the jobs. The jobs also run on a user-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Checkpoints contain true positions, so clean them up as soon as they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The latest-positions stream keeps per-user state, which may not fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Disable the byte limit so Spark skips the per-row Arrow batch size check. The row limit still applies.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Rows are small but expensive to process, so even small partitions are worth a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Omit `master` when it is set by `spark-submit`."""
    builder = SparkSession.builder.appName("geocloak").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
