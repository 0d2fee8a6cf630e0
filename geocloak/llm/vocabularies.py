"""Utilities for the vocabulary files of public tokenizers. The files are read only on the driver."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece

from geocloak.llm.arrays import RaggedArray, slices_by_weight
from geocloak.llm.texts import (
    dictionary_encode_arrays,
    split_distinct_chunks,
    iter_text_slices,
)

# Pre-tokenization pattern for byte-level vocabularies. Each match is a word and is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Size of a text block. Each distinct word is encoded once per block.
BLOCK_BYTES = 1 << 25

# Limits temporary allocations within a block. Measured in bytes when splitting and in chunks when reassembling texts.
_BATCH_SIZE = 1 << 16

# Marks a word piece that cannot begin a word.
CONTINUATION_PREFIX = "##"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file, which has a base64-encoded token and its rank on each line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_word_pieces(path: str) -> set[str]:
    """Read word pieces from a text file with one piece per line, or from a SentencePiece `.model` file."""
    if not path.endswith(".model"):
        return set(Path(path).read_text(encoding="utf-8").split())
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = (piece for piece in map(model.id_to_piece, normal_ids) if piece.strip("▁"))
    return {
        piece[1:] if piece.startswith("▁") else CONTINUATION_PREFIX + piece
        for piece in pieces
    }


def split_distinct_words(
    texts: pa.Array,
) -> tuple[pa.StringArray, RaggedArray, RaggedArray]:
    """Split texts by SPLIT_PATTERN. Return the distinct words, word indices per chunk and chunk indices per text."""
    chunks, text_chunks = split_distinct_chunks(texts)
    find_words = regex.compile(SPLIT_PATTERN).findall
    words, counts = [], []
    for rows in iter_text_slices(chunks, _BATCH_SIZE):
        matches = list(map(find_words, chunks[rows].to_numpy(zero_copy_only=False)))
        words.append(pa.array(list(chain.from_iterable(matches)), pa.string()))
        counts.extend(map(len, matches))
    encoded = dictionary_encode_arrays(words, pa.string())
    return (
        encoded.dictionary,
        RaggedArray.of_lengths(encoded.indices.to_numpy(), counts),
        text_chunks,
    )


def expand_to_token_ids(
    text_chunks: RaggedArray, *lookup_tables: RaggedArray
) -> Iterator[tuple[slice, RaggedArray]]:
    """Map the chunks from `split_distinct_words` to token ids via `lookup_tables`, yielding batches of texts."""
    for rows in slices_by_weight(text_chunks.lengths + 1, _BATCH_SIZE):
        yield rows, reduce(
            RaggedArray.substitute, lookup_tables, text_chunks.take(rows)
        )
