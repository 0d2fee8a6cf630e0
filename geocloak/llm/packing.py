"""Pack documents into training sequences by concatenating them and splitting at a fixed length.

The first pass tokenizes each partition and materializes the tokens with their partition-local offsets. A prefix
sum over the partition totals then gives every document its global offset, so the second pass can split each
document independently. Tokens are never shuffled, and only the last sequence of the corpus needs padding.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geocloak.llm.arrays import RaggedArray, lengths_to_offsets
from geocloak.llm.tables import join_narrow, saved, sanitize_text
from geocloak.llm.texts import iter_text_blocks, iter_text_slices
from geocloak.llm.vocabularies import (
    BLOCK_BYTES,
    ID_TYPE,
    split_distinct_words,
    expand_to_token_ids,
)

# A byte-level vocabulary maps these bytes to themselves, and all others to code points from U+0100 up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`), append `end_id` to each, and split them into sequences.

    Returns one boundary record per document piece: `doc_id`, `start` (token offset within the document),
    `length`, `ids` (binary, see ID_TYPE), `doc_tokens`, `sequence_id` and `offset` within that sequence.

    Documents are packed in the order Spark reads them. A null or empty text produces only `end_id`, and a
    long text spans as many sequences as needed. Every row is packed, including duplicates and rows with a
    null id. Empty input produces empty output. Special token strings in a text are encoded as ordinary text.
    Extra columns are ignored, regardless of their names.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    tokens = saved(_tokenize_with_offsets(docs, tokenizer_path, end_id))
    with_offsets = join_narrow(tokens, _compute_partition_offsets(tokens), "partition")

    doc_start = F.col("partition_offset") + F.col("local_offset")
    doc_end = doc_start + F.col("doc_tokens")

    def build_piece(sequence_id):
        window_start = sequence_id * sequence_length
        piece_start = F.greatest(doc_start, window_start)
        length = F.least(doc_end, window_start + sequence_length) - piece_start
        ids = F.substring(
            "ids",
            (piece_start - doc_start) * ID_TYPE.itemsize + 1,
            length * ID_TYPE.itemsize,
        )
        return F.struct(
            (piece_start - doc_start).alias("start"),
            length.alias("length"),
            ids.alias("ids"),
            F.col("doc_tokens"),
            sequence_id.alias("sequence_id"),
            (piece_start - window_start).alias("offset"),
        )

    sequence_ids = F.sequence(
        *(
            F.call_function("div", pos, F.lit(sequence_length))
            for pos in (doc_start, doc_end - 1)
        )
    )
    return with_offsets.select(
        "doc_id", F.inline(F.transform(sequence_ids, build_piece))
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence, with its padded `ids` and the `boundaries` needed for an attention mask."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, sequence_length * ID_TYPE.itemsize, padding).alias(
                "ids"
            ),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _tokenize_with_offsets(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Return each document's token ids and its token offset within its partition."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = (
        _encode_distinct_words
        if _is_plain_byte_level(json.loads(tokenizer_json))
        else _encode_whole_texts
    )
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(batches):
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        running_offset = 0
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            for rows, ids in encode(tokenizer, block["text"]):
                ids_with_eos = RaggedArray.of_lengths(
                    np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
                )
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"][rows],
                        "ids": ids_with_eos.to_binary(),
                        "doc_tokens": ids_with_eos.lengths,
                        "partition": np.full(
                            len(ids_with_eos), TaskContext.get().partitionId()
                        ),
                        "local_offset": running_offset + ids_with_eos.offsets[:-1],
                    }
                )
                running_offset += len(ids_with_eos.values)

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, ids binary, doc_tokens long, partition long, local_offset long",
    )


def _compute_partition_offsets(tokens: DataFrame) -> DataFrame:
    """Return each partition's global token offset. Collects one total per partition to the driver."""
    totals = (
        tokens.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("total"))
        .toArrow()
        .sort_by("partition")
    )
    offsets = {
        "partition": totals["partition"],
        "partition_offset": lengths_to_offsets(totals["total"].to_numpy())[:-1],
    }
    return tokens.sparkSession.createDataFrame(pa.table(offsets))


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether byte-level pre-tokenization is the tokenizer's only preprocessing step."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_plain
        and not config["normalizer"]
        and all(t["special"] for t in config["added_tokens"])
    )


def _encode_whole_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, RaggedArray]]:
    for rows in iter_text_slices(texts):
        encodings = tokenizer.encode_batch_fast(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        yield rows, RaggedArray.from_lists(
            pa.array([e.ids for e in encodings], pa.list_(pa.uint32()))
        )


def _encode_distinct_words(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, RaggedArray]]:
    """Tokenize each distinct word once. Produces the same ids as `_encode_whole_texts`, several times faster."""
    words, chunk_words, text_chunks = split_distinct_words(texts)
    tokenize = tokenizer.model.tokenize
    ids, offsets = array("I"), array("q", [0])
    for rows in iter_text_slices(words, 1 << 16):
        for word in _to_byte_level_alphabet(words[rows]):
            ids.fromlist([token.id for token in tokenize(word)])
            offsets.append(len(ids))
    return expand_to_token_ids(
        text_chunks,
        chunk_words,
        RaggedArray(np.asarray(ids, ID_TYPE), np.asarray(offsets)),
    )


def _to_byte_level_alphabet(words: pa.Array) -> Iterator[str]:
    is_remapped = ~np.isin(np.arange(256), _VISIBLE_BYTES)
    alphabet = np.where(
        is_remapped, 0xFF + np.cumsum(is_remapped), np.arange(256)
    ).astype("<u2")
    word_bytes = RaggedArray.from_binary(words)
    mapped_text = alphabet[word_bytes.values].tobytes().decode("utf-16-le")
    offsets = word_bytes.offsets.tolist()
    return (mapped_text[start:end] for start, end in zip(offsets, offsets[1:]))
