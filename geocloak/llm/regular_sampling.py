"""Exact global ranking using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

1. Sort each partition locally into a *run*.
2. Sample every run at regular intervals, then pick splitters at regular intervals of the sorted sample.
3. Split each run at the splitters, and shuffle each segment as a single row to the task that merges it.
4. Compute each row's rank as its position after the merge plus the row count of all preceding tasks.

No task receives more than about twice the average number of rows, regardless of key skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from geocloak.llm.arrays import lengths_to_offsets, find_run_starts
from geocloak.session import shuffle_partitions
from geocloak.sources.scratch import materialize

# Target rows per merge task. A task merges at most about twice this many.
MERGE_ROWS = 1 << 21
# Samples with more rows than this are ranked recursively instead of being collected to the driver.
MAX_COLLECTED_SAMPLE = 1 << 18

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_RUN_ROWS = 1 << 33
_SIGN_BIT = np.uint64(1 << 63)


def with_rank(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based `rank` column, sorting ascending by the non-null integer expressions in `order`.

    Wrap an expression in `bitwise_not` to sort descending. Ties and duplicates get consecutive ranks. An existing
    `rank` column is replaced. `rows` is read twice, so it should be materialized, and its rows should be narrow.
    """
    keyed_df = rows.select(
        F.array(*order).cast("array<bigint>").alias("key"), F.struct("*").alias("row")
    )
    return (
        _rank_by_key(keyed_df)
        .select(F.col("row").withField("rank", F.col("rank")).alias("row"))
        .select("row.*")
    )


def _rank_by_key(keyed_df: DataFrame) -> DataFrame:
    """Rank rows by `key`, appending a unique row id to the key as a tiebreaker."""
    n_rows = keyed_df.count()
    n_partitions = shuffle_partitions(keyed_df.sparkSession)
    # The sample size is quadratic in the number of tasks, and must stay well below the table size.
    n_tasks = max(
        min(max(n_partitions, n_rows // MERGE_ROWS + 1), math.isqrt(n_rows // 4)), 1
    )
    row_id = F.monotonically_increasing_id()
    runs_df = (
        keyed_df.coalesce(n_tasks)
        .sortWithinPartitions("key")
        .withColumn("key", F.concat("key", F.array(row_id)))
    )
    runs_df = materialize(runs_df)

    stride = max(n_rows // n_tasks**2, 1)
    sample_df = runs_df.filter(
        F.element_at("key", -1) % _RUN_ROWS % stride == stride // 2
    ).select("key")
    segments_df = _split_sorted_runs(runs_df, _select_splitters(sample_df, n_tasks))
    task_sizes = segments_df.groupBy("task").agg(F.sum(F.size("rows"))).toArrow()
    rank_offsets = lengths_to_offsets(
        np.bincount(task_sizes[0].to_numpy(), task_sizes[1].to_numpy(), n_tasks).astype(
            np.int64
        )
    )

    def merge_segments(batches):
        if batches := list(batches):
            segments = pa.Table.from_batches(batches)
            rows = pa.RecordBatch.from_struct_array(
                segments["rows"].combine_chunks().flatten()
            )
            # NumPy's stable sort uses timsort for strings, which detects the presorted segments and only merges them.
            merged = rows.take(
                np.argsort(_to_sortable_bytes(rows["key"]), kind="stable")
            )
            first_rank = rank_offsets[segments["task"][0].as_py()] + 1
            yield merged.append_column(
                "rank", pa.array(first_rank + np.arange(merged.num_rows))
            )

    schema = StructType([*runs_df.schema.toNullable(), StructField("rank", LongType())])
    return segments_df.repartitionById(n_tasks, "task").mapInArrow(
        merge_segments, schema
    )


def _select_splitters(sample_df: DataFrame, n_tasks: int) -> np.ndarray:
    """Return the boundary keys that split the sorted sample into `n_tasks` equal-sized ranges."""
    sample_size = sample_df.count()
    if sample_size <= MAX_COLLECTED_SAMPLE:
        keys = np.sort(_to_sortable_bytes(sample_df.toArrow()["key"].combine_chunks()))
        return keys[np.arange(sample_size) * n_tasks % max(sample_size, 1) < n_tasks][
            1:
        ]
    is_range_start = (F.col("rank") - 1) * n_tasks % sample_size < n_tasks
    range_starts_df = (
        _rank_by_key(sample_df)
        .filter(is_range_start)
        .select(F.slice("key", 1, F.size("key") - 1))
    )
    return np.sort(_to_sortable_bytes(range_starts_df.toArrow()[0].combine_chunks()))[
        1:
    ]


def _split_sorted_runs(runs_df: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Split runs at the splitters, returning one row per segment with its `rows` and the `task` that merges them."""

    def split_batches(batches):
        for batch in batches:
            task_ids = np.searchsorted(
                splitters, _to_sortable_bytes(batch["key"]), "right"
            ).astype(np.int32)
            starts = find_run_starts(task_ids)
            rows = pa.ListArray.from_arrays(
                np.append(starts, len(task_ids)), batch.to_struct_array()
            )
            yield pa.record_batch({"task": task_ids[starts], "rows": rows})

    schema = (
        StructType()
        .add("task", IntegerType())
        .add("rows", ArrayType(runs_df.schema.toNullable()))
    )
    return runs_df.mapInArrow(split_batches, schema)


def _to_sortable_bytes(keys: pa.ListArray) -> np.ndarray:
    """Encode equal-length integer lists as byte strings with the same sort order."""
    unsigned = keys.flatten().to_numpy().view(np.uint64) ^ _SIGN_BIT
    return unsigned.astype(">u8").view(f"S{8 * len(keys[0]) if len(keys) else 8}")
