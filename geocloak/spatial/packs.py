"""Group rows by destination tile before a shuffle.

Spark's cost of checkpointing, shuffling and transferring data to Python is mostly per row, so searches
shuffle *packs*: rows with a `tile`, the estimated `work` on that tile, and a short array of structs.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

PACK_ROWS = 256
# Expensive probes go into smaller packs, so that even a few of them can be distributed across tasks.
PACK_WORK = 1 << 13
# A task buffers enough rows to fill one pack per tile, within these bounds. Packing copies the rows several times.
MIN_BLOCK_ROWS = 1 << 16
MAX_BLOCK_ROWS = 1 << 18

Batches = Iterator[pa.RecordBatch]


def get_rows_per_block(n_tiles: int) -> int:
    """Return the number of rows to buffer before packing."""
    return min(max(PACK_ROWS * n_tiles, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)


def slice_batches(batches: Batches, rows: int) -> Batches:
    """Split batches into slices of at most `rows` rows, dropping empty batches."""
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, batch.num_rows, rows)
    )


def in_blocks(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """Concatenate batches into tables of at least `rows` rows. The last table may be smaller."""
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(block)
            block, size = [], 0
    if size:
        yield pa.Table.from_batches(block)


def pack_rows(rows: pa.Table | pa.RecordBatch, array_column: str) -> Batches:
    """Group rows with a `tile` and optional `work` into packs, nesting the other columns in `array_column`."""
    if not rows.num_rows:
        return
    rows = pa.table(rows).sort_by("tile")
    tile = rows["tile"].to_numpy()
    work = (
        rows["work"].to_numpy() if "work" in rows.column_names else np.zeros(len(tile))
    )
    is_first = (np.arange(len(tile)) - np.searchsorted(tile, tile)) % PACK_ROWS == 0
    starts = np.flatnonzero(
        is_first | (np.diff(np.cumsum(work) // PACK_WORK, prepend=0) > 0)
    )
    payload = rows.select(
        [column for column in rows.column_names if column not in ("tile", "work")]
    )
    lists = pa.ListArray.from_arrays(
        np.append(starts, len(tile)), payload.to_struct_array().combine_chunks()
    )
    yield pa.record_batch(
        {
            "tile": tile[starts],
            "work": np.add.reduceat(work, starts),
            array_column: lists,
        }
    )


def unpack_rows(packs: pa.ListArray) -> pa.RecordBatch:
    """Flatten an array-of-structs column into rows, skipping null arrays."""
    return pa.RecordBatch.from_struct_array(packs.flatten())


def map_to_packs(
    df: DataFrame, func: Callable[[Batches], Batches], **kinds: Sequence[StructField]
) -> DataFrame:
    """Apply a function that yields packs of several `kinds`. Each kind is a column that is null for the other kinds."""
    schema = StructType().add("tile", IntegerType()).add("work", DoubleType())
    for name, fields in kinds.items():
        schema.add(name, ArrayType(StructType(list(fields)).toNullable()))
    arrow_schema = to_arrow_schema(schema)

    def align_to_schema(packs: pa.RecordBatch) -> pa.RecordBatch:
        columns = dict(zip(packs.column_names, packs.columns))
        return pa.record_batch(
            [
                columns.get(f.name) or pa.nulls(packs.num_rows, f.type)
                for f in arrow_schema
            ],
            arrow_schema,
        )

    return df.mapInArrow(lambda batches: map(align_to_schema, func(batches)), schema)
