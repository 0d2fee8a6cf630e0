"""A blocked Bloom filter built from Spark expressions, used to identify non-matching rows before a shuffle.

The filter is a table of bitmaps. A key's hash selects one bitmap and three bits in it, so a membership test is one
lookup in a size-bounded broadcast (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocloak.sources.scratch import materialize

# Gives a false positive rate of about 1 in 200.
BITS_PER_KEY = 16
# Cap the filter at 128 MB. It stays useful down to four bits per key, a false positive rate of about 1 in 7.
MAX_BITS = 1 << 30
MAX_KEYS = MAX_BITS // 4

# `bitmap_construct_agg` produces bitmaps of 2^_POSITION_BITS bits.
_POSITION_BITS = 15
_PROBES = 3


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `keys`, using the join keys `on`.

    `n_keys` is the number of keys and determines the filter size. Neither output is shuffled. Every row
    appears in exactly one output, including duplicate rows and rows with null keys.
    """
    key_schema = rows.select(*on).union(keys.select(*on)).schema
    digest = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    n_blocks = max(min(n_keys * BITS_PER_KEY, MAX_BITS) >> _POSITION_BITS, 1)
    block_id = F.pmod(
        F.shiftrightunsigned(digest, _PROBES * _POSITION_BITS), F.lit(n_blocks)
    )

    # Repartition by block before aggregating. Otherwise every task would build and shuffle a full-size filter.
    hashes_df = keys.select(
        block_id.alias("block"), digest.alias("digest")
    ).repartition("block")
    positions_df = hashes_df.select(
        "block", F.explode(F.array(*_bit_positions(F.col("digest")))).alias("position")
    )
    blocks_df = materialize(
        positions_df.groupBy("block")
        .agg(F.bitmap_construct_agg("position"))
        .toDF("_block", "_bitmap")
    )

    join_conditions = [
        block_id == blocks_df["_block"],
        *(_is_bit_set(blocks_df["_bitmap"], pos) for pos in _bit_positions(digest)),
    ]
    return rows.join(F.broadcast(blocks_df), join_conditions, "semi"), rows.join(
        F.broadcast(blocks_df), join_conditions, "anti"
    )


def _bit_positions(digest: Column) -> list[Column]:
    shifted = (
        F.shiftrightunsigned(digest, probe * _POSITION_BITS) for probe in range(_PROBES)
    )
    return [bits.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int") for bits in shifted]


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap, F.shiftright(position, 3) + 1, 1)), 16, 10
    ).cast("int")
    return F.getbit(byte, position.bitwiseAND(7)) == 1
