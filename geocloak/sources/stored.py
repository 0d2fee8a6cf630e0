"""Parquet tables that long-running jobs update incrementally in numbered steps."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from geocloak.sources.folders import (
    complete_folders,
    folder_bytes,
    list_paths,
    create_write_once_writer,
)

# Tiered compaction merges this many steps into one folder, then this many compacted folders, and so on. This keeps
# both the number of folders to read and the write amplification low, however long the job runs.
MERGE_FAN_IN = 8

# Maximum number of key ranges that a lookup pushes down to the Parquet reader. Ranges are split at the widest gaps.
MAX_KEY_RANGES = 1 << 6
# Each range slows the reader down, so gaps are absorbed while they widen the ranges by at most this total fraction.
NEGLIGIBLE_GAPS = 0.05
# Maximum number of keys listed in an additional IN filter, and collected to the driver to find the gaps.
MAX_NAMED_KEYS = 1 << 13
MAX_COLLECTED_KEYS = 1 << 20

# Tables up to this size get a full scan, which is faster than collecting the keys first.
WHOLE_SCAN_BYTES = 1 << 22

# The reader skips data page by page, so looking up a key reads about this many rows per folder.
PAGE_ROWS = 1 << 10
# Reading any page of a column loads its entire dictionary, so the dictionary must not be much larger than a page.
DICTIONARY_BYTES = 1 << 13

# Tables whose leading sort column is one of these spatial cell columns are also range-partitioned by it.
_MAP_CELLS = ("zone", "home")

# Folder name suffix that marks a full snapshot, which supersedes all earlier folders.
_WHOLE = "-whole"

_log = logging.getLogger(__name__)


class IncrementalTable:
    """A single-writer table. Each step adds a folder with only the changed rows, or a full snapshot for `rewrite`.

    Commits are atomic and idempotent. A job that derives step n from the tables as they were
    `before` n can therefore be interrupted at any point and safely rerun the step.
    With a `key`, rows are upserted; without one, the table is append-only.

    Each file is sorted by the `order` columns, falling back to the key or the first column, so that `lookup`
    can skip most of the data. A read `before` a step resolves its few folders by name, so it does not
    slow down as steps accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._order = list(order or key)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _step bigint, _deleted boolean"
        )
        self.columns = self._stored_schema.names[:-2]
        # Committed folders are immutable, so their paths and sizes are safe to cache.
        self._complete: dict[tuple[str, int], str] = {}
        self._bytes = cache(partial(folder_bytes, spark))

    def steps(self) -> list[int]:
        """Return the committed steps in order."""
        return list(filter(self.has, self._begun_steps()))

    def next_step(self) -> int:
        return self._last_step(None) + 1

    def has(self, step: int) -> bool:
        return self._folder("step", step) is not None

    def began_before(self, step: int) -> bool:
        return self._last_step(step) >= 0

    def is_small(self, before: int | None = None) -> bool:
        """Return whether the table is small enough that lookups always use a full scan."""
        return sum(map(self._bytes, self._live_folders(before))) <= WHOLE_SCAN_BYTES

    def stored_rows(self, before: int | None = None) -> int:
        """Return an upper bound on the row count, using only Parquet footers. Superseded rows are included."""
        return self._load(self._live_folders(before)).count()

    def commit(self, step: int, rows: DataFrame) -> None:
        """Upsert `rows`, or append them if the table has no key. Does nothing if the step is already committed."""
        self._commit(step, rows.selectExpr(*self.columns, "false AS _deleted"))

    def rewrite(self, step: int, rows: DataFrame) -> None:
        """Like `commit`, but write `rows` as a full snapshot. This avoids computing a diff when most rows change."""
        self._commit(
            step, rows.selectExpr(*self.columns, "false AS _deleted"), is_whole=True
        )

    def differences(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the keys whose rows differ, with `old` and `new` structs that are null for a missing row."""
        row_struct = f"struct({', '.join(self.columns)})"
        old_df = old_df.selectExpr(*self._key, f"{row_struct} AS old")
        new_df = new_df.selectExpr(*self._key, f"{row_struct} AS new")
        return old_df.join(new_df, self._key, "full").filter("NOT old <=> new")

    def commit_differences(self, step: int, diff_df: DataFrame) -> None:
        """Like `commit`, but upsert the `new` rows of a diff and delete the keys where `new` is null."""
        select_exprs = (
            name if name in self._key else f"new.{name}" for name in self.columns
        )
        self._commit(step, diff_df.selectExpr(*select_exprs, "new IS NULL AS _deleted"))

    def replace(self, step: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows `old_df` with `new_df`, writing only the diff."""
        self.commit_differences(step, self.differences(old_df, new_df))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given step."""
        return self._current(self._live_folders(before))

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Semi-join the table with `keys` on all columns of `keys`, which must be integers or timestamps.

        `keys` is evaluated several times, so it should be cheap to compute or materialized.
        """
        return (
            self.around(keys, before)
            .join(keys.distinct(), keys.columns, "left_semi")
            .select(*self.columns)
        )

    def around(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of `lookup` using only predicate pushdown. With no join, skewed keys are safe."""
        df = self.read(before)
        return (
            df
            if self.is_small(before)
            else df.filter(
                " AND ".join(_build_pushdown_predicate(keys, c) for c in keys.columns)
            )
        )

    def written_in(self, first_step: int, last_step: int | None = None) -> DataFrame:
        """Return the rows inserted or updated by one step, or by `first_step` through `last_step` combined."""
        step_range = range(
            first_step, (first_step if last_step is None else last_step) + 1
        )
        folders = [self._folder("step", step) for step in step_range if self.has(step)]
        start = max(
            (i for i, folder in enumerate(folders) if _is_full_snapshot(folder)),
            default=0,
        )
        return self._live_rows(self._newest(folders[start:]))

    def changed_in(self, step: int) -> DataFrame:
        """Return the `differences` introduced by a committed step, including deletes."""
        if _is_full_snapshot(self._folder("step", step)):
            return self.differences(self.read(before=step), self.written_in(step))
        changed_keys = self._load([self._folder("step", step)]).select(*self._key)
        return self.differences(
            self.lookup(changed_keys, before=step), self.written_in(step)
        )

    def first_load_as_stream(self) -> DataFrame:
        """Stream the initial load (step 0, which must be committed) as a single micro-batch."""
        return self._live_rows(
            self._spark.readStream.schema(self._stored_schema).parquet(
                self._folder("step", 0)
            )
        )

    def _commit(self, step: int, changes_df: DataFrame, is_whole: bool = False) -> None:
        if not self.has(step):
            self._write("step", step, changes_df, is_whole)
            if (num_steps := _num_steps_to_compact(step)) > 1 and not is_whole:
                folders = self._live_folders(step + 1, step - num_steps)
                self._write(
                    "merged",
                    step,
                    self._newest(folders).drop("_step"),
                    _is_full_snapshot(folders[0]),
                )

    def _write(self, kind: str, step: int, rows: DataFrame, is_whole: bool) -> None:
        # Each attempt writes to its own folder, so partial output from a failed attempt cannot block a retry.
        folder = (
            f"{self._path}/{kind}-{step:010d}/{uuid.uuid4().hex}{_WHOLE * is_whole}"
        )
        sort_cols = self._order or self.columns[:1]
        if sort_cols[0] in _MAP_CELLS:
            # Otherwise reading a region would touch a page of every file. The extra columns split skewed cells or keys.
            rows = rows.repartitionByRange(
                *list(dict.fromkeys(sort_cols + self.columns))[:3]
            )
        sorted_df = rows.selectExpr("*", f"{step:d}L AS _step").sortWithinPartitions(
            sort_cols
        )
        page_options = {
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.dictionary.page.size": DICTIONARY_BYTES,
        }
        create_write_once_writer(sorted_df).options(**page_options).parquet(folder)
        _log.info("stored %s", folder)

    def _folder(self, kind: str, step: int) -> str | None:
        if (kind, step) not in self._complete:
            for attempt_folder in complete_folders(
                self._spark, f"{self._path}/{kind}-{step:010d}/*"
            ):
                self._complete[kind, step] = attempt_folder
        return self._complete.get((kind, step))

    def _begun_steps(self) -> list[int]:
        return [
            int(folder.rpartition("-")[2])
            for folder in list_paths(self._spark, f"{self._path}/step-*")
        ]

    def _last_step(self, before: int | None) -> int:
        """Return the last committed step before `before`, or -1. Given a bound, lists all steps only after a gap."""
        if before is not None and (before <= 1 or self.has(before - 1)):
            return before - 1 if before > 0 and self.has(before - 1) else -1
        earlier_steps = (
            step
            for step in reversed(self._begun_steps())
            if before is None or step < before
        )
        return next(filter(self.has, earlier_steps), -1)

    def _live_folders(self, before: int | None, after: int = -1) -> list[str]:
        """Return the fewest folders that cover the steps between the two exclusive bounds, oldest first."""
        folders = []
        while (step := self._last_step(before)) > after:
            compacted_folder = _num_steps_to_compact(step) > 1 and self._folder(
                "merged", step
            )
            folders.insert(0, compacted_folder or self._folder("step", step))
            if _is_full_snapshot(folders[0]):
                break
            before = step + 1 - (_num_steps_to_compact(step) if compacted_folder else 1)
        return folders

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._stored_schema).limit(0)
        return self._spark.read.schema(self._stored_schema).parquet(*folders)

    def _current(self, folders: list[str]) -> DataFrame:
        if not self._key or len(folders) <= 1:
            return self._live_rows(self._load(folders))
        unchanged_df = self._load(folders[:1]).join(
            self._load(folders[1:]), self._key, "left_anti"
        )
        return self._live_rows(unchanged_df.unionByName(self._newest(folders[1:])))

    def _newest(self, folders: list[str]) -> DataFrame:
        df = self._load(folders)
        if not self._key or len(folders) <= 1:
            return df
        last_step = F.max("_step").over(Window.partitionBy(*self._key))
        return df.withColumn("_last", last_step).filter("_step = _last").drop("_last")

    def _live_rows(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter("NOT _deleted").select(*self.columns)


def _is_full_snapshot(folder: str) -> bool:
    return folder.endswith(_WHOLE)


def _num_steps_to_compact(step: int) -> int:
    """Return how many steps to compact, ending with this one. Step 0, the initial load, is never rewritten."""
    num_steps = 1
    while step and step % (num_steps * MERGE_FAN_IN) == 0:
        num_steps *= MERGE_FAN_IN
    return num_steps


def _build_pushdown_predicate(keys: DataFrame, column: str) -> str:
    """Build a SQL predicate that matches all non-null keys in a column and can be pushed down to Parquet."""
    is_timestamp = isinstance(keys.schema[column].dataType, TimestampType)
    values_df = keys.select(
        (F.unix_micros(column) if is_timestamp else F.col(column)).alias("number")
    ).dropna()
    to_literal = ("timestamp_micros({:d}L)" if is_timestamp else "{:d}L").format
    for shift in range(0, 64, 8):
        [buckets] = (
            values_df.select(F.shiftright("number", shift))
            .distinct()
            .limit(MAX_COLLECTED_KEYS + 1)
            .toArrow()
        )
        if len(buckets) <= MAX_COLLECTED_KEYS:
            break
    if not len(buckets := np.sort(buckets)):
        return "false"
    breaks = _find_range_breaks(buckets)
    starts = buckets[np.append(0, breaks + 1)] << shift
    ends = buckets[np.append(breaks, -1)] << shift | (1 << shift) - 1
    predicate = _build_range_predicate(
        column,
        [(to_literal(start), to_literal(end)) for start, end in zip(starts, ends)],
    )
    if shift or not len(starts) < len(buckets) <= MAX_NAMED_KEYS:
        return f"({predicate})"
    return f"({predicate}) AND {column} IN ({', '.join(map(to_literal, buckets))})"


def _find_range_breaks(sorted_values: np.ndarray) -> np.ndarray:
    """Return the indices in `sorted_values` after which a range should end."""
    gap_widths = np.diff(sorted_values.astype(np.uint64)).astype(float) - 1
    widest_gaps = np.argsort(gap_widths)[1 - MAX_KEY_RANGES :]
    covered_width = len(sorted_values) + np.delete(gap_widths, widest_gaps).sum()
    return np.sort(
        widest_gaps[
            np.cumsum(gap_widths[widest_gaps]) > NEGLIGIBLE_GAPS * covered_width
        ]
    )


def _build_range_predicate(column: str, ranges: Sequence[tuple[str, str]]) -> str:
    """Build a SQL predicate matching any of the sorted ranges, nested as a binary search to limit comparisons."""

    def bisect_ranges(subranges: Sequence[tuple[str, str]]) -> str:
        if len(subranges) == 1:
            return "true"
        lower = subranges[: len(subranges) // 2]
        upper = subranges[len(subranges) // 2 :]
        lower_predicate = f"{column} <= {lower[-1][1]} AND {bisect_ranges(lower)}"
        return f"({lower_predicate} OR {column} >= {upper[0][0]} AND {bisect_ranges(upper)})"

    return f"{column} >= {ranges[0][0]} AND {column} <= {ranges[-1][1]} AND {bisect_ranges(ranges)}"
