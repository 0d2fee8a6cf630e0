"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geocloak.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    slices_by_weight,
)

# Text processing needs about 30x the input size in memory, so each task handles this many bytes at a time.
MAX_BLOCK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `max_bytes` each, without splitting any text."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks whose `text` column holds about `max_bytes`."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
        release_memory()


def map_texts(
    func: Callable[[pa.Array], np.ndarray],
    texts: pa.Array,
    max_bytes: int = MAX_BLOCK_BYTES,
) -> np.ndarray:
    """Apply `func` to each slice of a non-empty array of texts and concatenate the results."""
    results = np.concatenate(
        [func(texts[row_slice]) for row_slice in iter_text_slices(texts, max_bytes)]
    )
    release_memory()
    return results


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, stored as UTF-8 byte ranges."""

    text_bytes: RaggedArray
    starts: RaggedArray
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordSpans:
        """Split texts on `separators`, which must include the space character. Nulls are treated as empty strings."""
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        text_bytes = RaggedArray.from_binary(padded_texts)
        is_word_byte = ~np.isin(np.arange(256), list(separators))
        boundaries = np.flatnonzero(
            np.diff(is_word_byte[text_bytes.values], prepend=False)
        )
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(
            text_bytes,
            RaggedArray(starts, np.searchsorted(starts, text_bytes.offsets)),
            ends - starts,
        )

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return the first `n_bytes` (at most 8) of each word, packed into an integer."""
        return self._read(self.starts.values, np.minimum(self.lengths, n_bytes))

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text."""
        n_lanes = (self.lengths + 7) >> 3
        lane_offsets = 8 * concat_ranges(0, n_lanes)
        remaining_bytes = np.repeat(self.lengths, n_lanes) - lane_offsets
        lane_values = self._read(
            np.repeat(self.starts.values, n_lanes) + lane_offsets,
            np.minimum(remaining_bytes, 8),
        )
        lane_hashes = splitmix64(
            splitmix64(lane_values) + remaining_bytes.view(np.uint64)
        )
        return self.starts.with_values(
            RaggedArray(lane_hashes, lengths_to_offsets(n_lanes)).sums()
        )

    def _read(self, positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.text_bytes.values, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        return uint64_windows[positions] & _LOW_BYTE_MASKS[n_bytes]


def dictionary_encode_arrays(
    arrays: list[pa.Array], data_type: pa.DataType
) -> pa.DictionaryArray:
    """Dictionary-encode several arrays into one array with a shared dictionary."""
    encoded = pa.chunked_array(arrays, data_type).dictionary_encode().combine_chunks()
    release_memory()
    return encoded


def split_distinct_chunks(texts: pa.Array) -> tuple[pa.StringArray, RaggedArray]:
    """Split texts before spaces that end a word. Return the distinct chunks and each text's chunk indices.

    A tokenizer that never merges a word with the following space only needs to process the distinct chunks,
    which for prose are at most a fifth of the text. Nulls are treated as empty strings.
    """
    chunks, chunk_counts = [], []
    for row_slice in iter_text_slices(texts):
        text_bytes = RaggedArray.from_binary(texts[row_slice].fill_null(""))
        data = text_bytes.values
        is_boundary = np.zeros(len(data) + 1, bool)
        # Visible ASCII and the characters U+00C0 to U+07FF are never whitespace.
        follows_word = ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (
            (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        )
        is_boundary[2:-1] = (data[2:] == 0x20) & follows_word
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks.append(RaggedArray(data, boundaries).to_binary())
        chunk_counts.append(np.diff(np.searchsorted(boundaries, text_bytes.offsets)))
    encoded = dictionary_encode_arrays(chunks, pa.binary())
    chunk_indices = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), np.concatenate(chunk_counts)
    )
    return encoded.dictionary.cast(pa.string()), chunk_indices
