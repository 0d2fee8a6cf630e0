"""Represent conversations as rows of prefix hashes, split into segments of bounded length.

Each prefix hash is chained from the previous one, except at the end of a full segment. There it is derived from
the segment's base prefix (`trunk`, the hash before its first turn) and a digest of all its turns. The base prefixes
of a very long conversation therefore take one sequential step per segment, and its turns are then hashed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geocloak.llm.tables import join_narrow, saved, sanitize_text
from geocloak.llm.texts import WordSpans, map_texts
from geocloak.llm.z_fast_trie import Path
from geocloak.operators.ordering import with_position_in_group

SEGMENT_KEYS = ["conv_id", "segment"]

# A row can hold a full segment, so limit how many rows are converted to Python objects at once.
MAX_BATCH_ROWS = 1 << 10

_HASH_BYTES = 16
ROOT_PATH = Path([bytes(_HASH_BYTES)], [0])

_PATHS_SCHEMA = pa.schema(
    dict.fromkeys(SEGMENT_KEYS, pa.int64())
    | {"prefixes": pa.list_(pa.binary()), "words": pa.list_(pa.int64())}
)


def build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None, turns_per_segment: int
) -> DataFrame:
    """Return one row per `conv_id` and zero-based `segment`, with the `Path` fields and the last prefix as `node_id`.

    Every path starts at the root. Each later prefix covers all turns so far, including those of earlier segments.
    """
    if turns_per_segment < 1:
        raise ValueError("segment_turns must be at least 1")
    hashed_turns = saved(_prepare_turns(turns, conversations))
    long_convs = saved(
        hashed_turns.groupBy("conv_id")
        .agg(F.count_if("is_turn").alias("n"))
        .where(F.col("n") > turns_per_segment)
    )
    short_conv_turns = join_narrow(
        hashed_turns, long_convs, "conv_id", "anti"
    ).selectExpr("*", "0L AS segment")
    segments = _collect_segment_turns(short_conv_turns, turns_per_segment).withColumn(
        "trunk", F.lit(ROOT_PATH.prefixes[0])
    )
    if not long_convs.isEmpty():
        long_conv_turns = join_narrow(
            hashed_turns.where("is_turn"), long_convs, "conv_id", "semi"
        )
        segments = segments.unionByName(
            _segment_long_conversations(long_conv_turns, turns_per_segment)
        )
    paths = segments.select(
        *SEGMENT_KEYS, "trunk", "whole", "said.digest", "said.words"
    )
    return paths.mapInArrow(
        _compute_prefixes, from_arrow_schema(_PATHS_SCHEMA)
    ).withColumn("node_id", F.element_at("prefixes", -1))


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, MAX_BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), MAX_BATCH_ROWS)
    )


def _prepare_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    conv_id = F.col("conv_id").cast("long")
    role = sanitize_text("role")
    text = sanitize_text("text")
    digest = _truncated_sha256(F.concat_ws(":", F.length(role), role, text))
    word_count = F.arrow_udf(_count_words, "int")(text)
    turn = F.struct("turn", digest.alias("digest"), word_count.alias("words"))
    hashed_turns = turns.select(
        conv_id, turn.alias("said"), F.lit(True).alias("is_turn")
    )
    if conversations is not None:
        hashed_turns = hashed_turns.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    return hashed_turns.dropna(subset="conv_id")


def _segment_long_conversations(
    hashed_turns: DataFrame, turns_per_segment: int
) -> DataFrame:
    """Split long conversations into segments with base prefixes. A unique row id keeps duplicates from causing skew."""
    turns_with_id = saved(
        hashed_turns.withColumn("copy", F.monotonically_increasing_id())
    )
    numbered = with_position_in_group(turns_with_id, "conv_id", ["said", "copy"])
    segments = saved(
        _collect_segment_turns(
            numbered.selectExpr("*", f"position div {turns_per_segment:d} AS segment"),
            turns_per_segment,
        )
    )
    sorted_segments = (
        segments.select(*SEGMENT_KEYS, "whole")
        .repartition("conv_id")
        .sortWithinPartitions(SEGMENT_KEYS)
    )
    return segments.join(
        sorted_segments.mapInArrow(
            _compute_base_prefixes, "conv_id long, segment long, trunk binary"
        ),
        SEGMENT_KEYS,
    )


def _collect_segment_turns(
    hashed_turns: DataFrame, turns_per_segment: int
) -> DataFrame:
    """Collect each segment's turns in order as `said`. Full segments also get a digest of all turns as `whole`."""
    segments = hashed_turns.groupBy(SEGMENT_KEYS).agg(
        F.sort_array(F.collect_list("said")).alias("said")
    )
    segment_digest = _truncated_sha256(
        F.array_join(F.transform("said.digest", F.hex), "")
    )
    return segments.withColumn(
        "whole", F.when(F.size("said") == turns_per_segment, segment_digest)
    )


def _truncated_sha256(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * _HASH_BYTES))


def _count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text. Spark's `regexp_count` would allocate a string for every word."""
    return pa.array(
        map_texts(lambda chunk: WordSpans.split(chunk).starts.lengths, texts),
        pa.int32(),
    )


def _extend_prefix_hash(prefix: bytes, digest: bytes) -> bytes:
    return blake2b(prefix + digest, digest_size=_HASH_BYTES).digest()


def _compute_base_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    last_prefix = None
    for batch in batches:
        base_prefixes = []
        for segment, segment_digest in zip(
            batch["segment"].to_pylist(), batch["whole"].to_pylist()
        ):
            base_prefixes.append(last_prefix if segment else ROOT_PATH.prefixes[0])
            last_prefix = segment_digest and _extend_prefix_hash(
                base_prefixes[-1], segment_digest
            )
        yield batch.select(SEGMENT_KEYS).append_column(
            "trunk", pa.array(base_prefixes, pa.binary())
        )


def _compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def chain_hashes(
        base_prefix: bytes, digests: list[bytes], segment_digest: bytes | None
    ) -> list[bytes]:
        hashes = list(accumulate([base_prefix, *digests], _extend_prefix_hash))[1:]
        return ROOT_PATH.prefixes + (
            hashes[:-1] + [_extend_prefix_hash(base_prefix, segment_digest)]
            if segment_digest
            else hashes
        )

    for batch in slice_batches(batches):
        prefixes = list(
            map(
                chain_hashes,
                *(batch[name].to_pylist() for name in ("trunk", "digest", "whole")),
            )
        )
        cumulative_words = [
            list(accumulate(ROOT_PATH.words + counts))
            for counts in batch["words"].to_pylist()
        ]
        yield pa.record_batch(
            [*batch.select(SEGMENT_KEYS).columns, prefixes, cumulative_words],
            _PATHS_SCHEMA,
        )
