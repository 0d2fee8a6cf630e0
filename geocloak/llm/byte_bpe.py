"""Byte-level BPE implemented with Spark expressions.

Encoding is a fold over a word's bytes: each step merges the adjacent pair with the lowest rank, looked up in
a literal map. Decoding concatenates the tokens' bytes. The fold is expensive, so words are deduplicated within
each block of documents first. Python only pre-tokenizes the texts and reassembles the ids in order.
There is no shuffle, so frequent words and duplicate texts cannot cause hot keys.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocloak.llm.arrays import RaggedArray
from geocloak.llm.expressions import let
from geocloak.llm.tables import sanitize_text
from geocloak.llm.texts import (
    dictionary_encode_arrays,
    release_memory,
    iter_text_blocks,
)
from geocloak.llm.vocabularies import (
    BLOCK_BYTES,
    ID_TYPE,
    split_distinct_words,
    expand_to_token_ids,
)

# Words longer than this many bytes use bulk merges, because merging one pair at a time is quadratic.
LONG_WORD = 64

# Hash multiplier that distributes token pairs across the buckets of the rank map.
_SPREAD = 1021

_BLOCK = (
    "doc_ids array<long>, parts array<array<smallint>>, "
    "word_parts array<binary>, chunk_words array<binary>, text_chunks array<binary>"
)


class ByteBpe:
    """Byte-level BPE tokenizer whose token ids are merge ranks, as returned by `vocabularies.read_ranks`."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._id_bits = (max(ranks.values()) + 1).bit_length()

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize `docs` (`doc_id`, `text`), returning `doc_id`, token `ids` and `id_bytes` for each row.

        Null and empty texts produce no ids, and no special tokens are added. Texts and words may have any
        length. Rank ties are broken by merging the leftmost pair first. Duplicate rows and rows with a null id
        are encoded normally, and empty input gives empty output. `id_bytes` is the ids serialized for storage,
        see ID_TYPE. Extra columns are ignored, regardless of their names.
        """
        texts = docs.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        joinable = self._joinable_bytes()
        blocks = texts.mapInArrow(
            lambda batches: _pretokenize_batches(batches, joinable), _BLOCK
        )
        encoded_blocks = blocks.withColumn("parts", self.encode_words(F.col("parts")))
        return encoded_blocks.mapInArrow(
            _reassemble_batches, "doc_id long, ids array<int>, id_bytes binary"
        )

    def encode_words(self, words: Column) -> Column:
        """Encode an array of words, each a non-empty array of byte values (0-255), into arrays of token ids."""
        byte_ids = _folded_literal(
            [self._ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
        )
        buckets = _folded_literal(self._rank_buckets(), "array<map<string, bigint>>")

        def encode_all(rank_map):
            builder = _MergeExpressionBuilder(rank_map, self._id_bits)
            return F.transform(
                words,
                lambda word: let(
                    F.transform(word, lambda byte: byte_ids[byte]), builder.run
                ),
            )

        return let(buckets.cast("array<map<bigint, bigint>>"), encode_all)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Null decodes to null; an out-of-vocabulary id raises an error."""
        base64_tokens = [None] * (max(self._ranks.values()) + 1)
        for token, rank in self._ranks.items():
            base64_tokens[rank] = base64.b64encode(token).decode()
        # Only strings can be concatenated in linear time. The casts preserve all bytes.
        token_lookup = _folded_literal(base64_tokens, "array<binary>").cast(
            "array<string>"
        )
        unknown_id_error = F.raise_error("a token id is not in the vocabulary")
        tokens = F.transform(
            ids, lambda id_: F.coalesce(F.get(token_lookup, id_), unknown_id_error)
        )
        return F.array_join(tokens, "").cast("binary")

    def _rank_buckets(self) -> list[dict[int, int]]:
        """Build a hash table with the rank of every token pair whose concatenation is also a token.

        Map lookups in Spark are linear scans, so the pairs are hashed into many small maps. There are more
        buckets than ids, so the left token is a unique key within a bucket.
        """
        ranks = self._ranks
        buckets = [{} for _ in range(1 << self._id_bits)]
        for token, rank in ranks.items():
            for split_index in range(1, len(token)):
                left = ranks.get(token[:split_index])
                right = ranks.get(token[split_index:])
                if left is not None and right is not None:
                    buckets[(left * _SPREAD + right) % len(buckets)][left] = rank
        return buckets

    def _joinable_bytes(self) -> np.ndarray:
        """Return a 256x256 mask of the byte pairs that are adjacent in at least one token."""
        tokens = RaggedArray.from_binary(pa.array(self._ranks, pa.binary()))
        same_token = np.diff(tokens.owners) == 0
        joinable = np.zeros((256, 256), bool)
        joinable[tokens.values[:-1][same_token], tokens.values[1:][same_token]] = True
        return joinable


def _folded_literal(value: list, data_type: str) -> Column:
    """Build a large constant that Spark folds into one literal. `lit` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


class _MergeExpressionBuilder:
    """Builds the expression that merges one word's tokens until no adjacent pair has a rank.

    The state has one bit-packed integer per token. From high bits to low, it holds the rank of the pair starting
    at that token, the token's position and its id. The minimum entry is thus the next merge, leftmost on ties.
    """

    def __init__(self, rank_map: Column, id_bits: int):
        self._rank_map = rank_map
        self._id_bits = id_bits
        self._rank_shift = 63 - id_bits
        self._id_mask = self._no_rank = (1 << id_bits) - 1

    def run(self, ids: Column) -> Column:
        """Apply all merges. A fold cannot exit early, so long words use nested folds to skip no-op steps in bulk."""

        def make_step(merge_fn):
            return self._until_done(
                lambda s: let(
                    self._position(F.array_min(s)), lambda pos: merge_fn(s, pos)
                )
            )

        short_word_state = F.aggregate(ids, self._start(ids), make_step(self._merge_at))
        steps = F.sequence(
            F.lit(0), F.sqrt(F.least(F.size(ids), F.lit(self._no_rank))).cast("int")
        )
        outer_step = self._until_done(
            lambda state: F.aggregate(steps, state, make_step(self._merge_everywhere))
        )
        long_word_state = F.aggregate(steps, self._start(ids), outer_step)
        return self._ids(
            F.when(F.size(ids) <= LONG_WORD, short_word_state).otherwise(
                long_word_state
            )
        )

    def _start(self, ids: Column) -> Column:
        return F.transform(ids, lambda left, i: self._entry(i, left, F.get(ids, i + 1)))

    def _until_done(
        self, step_fn: Callable[[Column], Column]
    ) -> Callable[[Column, Column], Column]:
        done_threshold = self._no_rank << self._rank_shift
        return lambda state, _: F.when(
            F.array_min(state) >= done_threshold, state
        ).otherwise(step_fn(state))

    def _merge_at(self, state: Column, position: Column) -> Column:
        """Merge the pair at `position`. Only the two pairs that include the new token need a rank lookup."""
        merged_id = self._rank(state[position])

        def update_entry(next_entry, i):
            return (
                F.when(i > position, next_entry - (1 << self._id_bits))
                .when(i < position - 1, state[i])
                .when(i < position, self._entry(i, self._id(state[i]), merged_id))
                .otherwise(self._entry(i, merged_id, self._id(F.get(state, i + 2))))
            )

        return F.transform(F.slice(state, 2, LONG_WORD), update_entry)

    def _merge_everywhere(self, state: Column, position: Column) -> Column:
        """Merge all occurrences of the pair at `position` from left to right, using string `replace`."""

        def format_ids(ids):
            return F.concat(
                F.lit(" "), F.array_join(ids.cast("array<string>"), " , "), F.lit(" ")
            )

        pair = self._ids(F.slice(state, position + 1, 2))
        merged = F.array(self._rank(state[position]))
        replaced = F.replace(
            format_ids(self._ids(state)), format_ids(pair), format_ids(merged)
        )
        return let(F.split(replaced, ",").cast("array<bigint>"), self._start)

    def _entry(self, position: Column, left: Column, right: Column) -> Column:
        bucket = self._rank_map[(left * _SPREAD + right).bitwiseAND(self._id_mask)]
        rank = F.shiftleft(
            F.coalesce(bucket[left], F.lit(self._no_rank)), self._rank_shift
        )
        return rank.bitwiseOR(
            F.shiftleft(position.cast("bigint"), self._id_bits)
        ).bitwiseOR(left)

    def _rank(self, entry: Column) -> Column:
        return F.shiftright(entry, self._rank_shift)

    def _position(self, entry: Column) -> Column:
        return F.shiftright(
            entry.bitwiseAND((1 << self._rank_shift) - 1), self._id_bits
        ).cast("int")

    def _id(self, entry: Column) -> Column:
        return entry.bitwiseAND(self._id_mask)

    def _ids(self, state: Column) -> Column:
        return F.transform(state, self._id)


def _pretokenize_batches(
    batches: Iterator[pa.RecordBatch], joinable: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        yield _build_block_row(block, joinable)


def _build_block_row(block: pa.RecordBatch, joinable: np.ndarray) -> pa.RecordBatch:
    """Pack a block of documents into one row: its distinct subwords and the mappings to reassemble the texts."""
    words, chunk_words, text_chunks = split_distinct_words(block["text"])
    subwords, word_parts = _split_into_subwords(
        RaggedArray.from_binary(words), joinable
    )
    columns = {
        "doc_ids": block["doc_id"],
        "parts": subwords.to_lists(),
        "word_parts": _serialize_ragged(word_parts),
        "chunk_words": _serialize_ragged(chunk_words),
        "text_chunks": _serialize_ragged(text_chunks),
    }
    return pa.record_batch(
        {name: pa.ListArray.from_arrays([0, len(c)], c) for name, c in columns.items()}
    )


def _split_into_subwords(
    words: RaggedArray, joinable: np.ndarray
) -> tuple[RaggedArray, RaggedArray]:
    """Split words between bytes that can never merge. Return the distinct subwords and each word's subword indices."""
    is_boundary = np.ones(len(words.values) + 1, bool)
    is_boundary[1:-1] = ~joinable[words.values[:-1], words.values[1:]]
    is_boundary[words.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = dictionary_encode_arrays(
        [RaggedArray(words.values, boundaries).to_binary()], pa.binary()
    )
    subwords = RaggedArray.from_binary(encoded.dictionary)
    word_parts = RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, words.offsets)
    )
    return subwords.with_values(subwords.values.astype(np.int16)), word_parts


def _reassemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield from _reassemble_documents(
                *(column[row].values for column in batch.columns)
            )
            release_memory()


def _reassemble_documents(
    doc_ids: pa.Array, subword_ids: pa.Array, *mappings: pa.Array
) -> Iterator[pa.RecordBatch]:
    word_parts, chunk_words, text_chunks = map(_deserialize_ragged, mappings)
    for rows, ids in expand_to_token_ids(
        text_chunks, chunk_words, word_parts, RaggedArray.from_lists(subword_ids)
    ):
        ids = ids.with_values(ids.values.astype(ID_TYPE))
        id_lists = ids.to_lists().cast(pa.list_(pa.int32()))
        yield pa.record_batch(
            {"doc_id": doc_ids[rows], "ids": id_lists, "id_bytes": ids.to_binary()}
        )


def _serialize_ragged(rows: RaggedArray) -> pa.Array:
    """Serialize values and offsets as two binary values, which Spark transfers much faster than numeric arrays."""
    values_and_offsets = np.concatenate([rows.values, rows.offsets], dtype="<i4")
    return RaggedArray.of_lengths(
        values_and_offsets, [len(rows.values), len(rows.offsets)]
    ).to_binary()


def _deserialize_ragged(packed: pa.Array) -> RaggedArray:
    values_and_offsets = RaggedArray.from_binary(packed, "<i4")
    return RaggedArray(values_and_offsets[0], values_and_offsets[1])
