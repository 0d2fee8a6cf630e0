"""Compute shingle sets and their parity sketches for a batch of texts.

Each shingle flips the sketch bit indexed by its 64-bit hash. The Hamming distance between two sketches is
therefore at most the size of the symmetric difference of their sets, and this bound holds under any XOR
folding of the bits. Two foldings are used:

- `compute_segment_keys` splits the sketch into segments and folds each into a key. Sets that differ in d shingles
  differ in at most d segments, so by the pigeonhole principle they share at least one of any d + 1 keys of either.
- `compute_folded_sketches` folds it to a few bits per shingle, which prunes most pairs before exact verification.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geocloak.llm.arrays import RaggedArray, concat_ranges, find_run_starts, splitmix64
from geocloak.llm.texts import WordSpans

# Band b holds the pairs whose larger set has more than 2^(b-1) and at most 2^b shingles. The lowest
# band also includes all smaller pairs.
MIN_BAND = 8

# Segments per allowed shingle difference between two sets in a band. The extra segments let a set pick rare keys.
_SEGMENTS_PER_DIFFERENCE = 1.75
_FOLDED_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold: two sets of `words`-word shingles match if 100 * intersection >= `percent` * union."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 1 to 100 percent"
            )

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self.percent

    def largest_difference(
        self, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return the size limit on the symmetric difference. Sets of these sizes match if and only if within it."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


class SegmentKeys(NamedTuple):
    """One sketch per set and band. A set shares at least `needed` of its `keys` with any match in that band."""

    set_rows: np.ndarray
    bands: np.ndarray
    needed: np.ndarray
    keys: RaggedArray


def compute_shingle_sets(texts: pa.Array, words_per_shingle: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text. A text with too few words forms a single shingle."""
    word_hashes = WordSpans.split(pc.ascii_lower(texts)).hashes()
    padding = words_per_shingle - 1
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], padding), 0
    )
    n_windows = len(padded) - padding
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(words_per_shingle):
        window_hashes = splitmix64(window_hashes + padded[offset : offset + n_windows])
    counts = np.maximum(word_hashes.lengths - padding, word_hashes.lengths > 0)
    starts = word_hashes.offsets[:-1] + padding * np.arange(len(word_hashes))
    return RaggedArray.of_lengths(
        window_hashes[concat_ranges(starts, counts)], counts
    ).distinct()


def compute_set_digests(sets: RaggedArray) -> RaggedArray:
    """Return a 128-bit digest of each set. Equal sets have equal digests."""
    digest_halves = np.column_stack(
        [sets.sums(), sets.with_values(splitmix64(sets.values)).sums()]
    )
    return RaggedArray.of_lengths(digest_halves.ravel(), np.full(len(sets), 2))


def compute_segment_keys(
    sets: RaggedArray, similarity: SimilarityConfig
) -> SegmentKeys:
    """Compute each set's keys for every band in which it could have a match. Sets must be non-empty."""
    first_band = _size_band(sets.lengths)
    n_bands = _size_band(similarity.largest_partner(sets.lengths)) - first_band + 1
    set_rows = np.repeat(np.arange(len(sets)), n_bands)
    bands = concat_ranges(first_band, n_bands)
    shingles = sets.take(set_rows)
    band_size = 1 << bands
    sizes, row_ids = shingles.lengths, shingles.owners
    max_difference = similarity.largest_difference(
        sizes, np.minimum(similarity.largest_partner(sizes), band_size)
    )

    n_segments = (
        _SEGMENTS_PER_DIFFERENCE * similarity.largest_difference(band_size, band_size)
        + 1
    )
    segments = (shingles.values >> 32) * n_segments.astype(np.uint64)[row_ids] >> 32
    run_starts = find_run_starts(segments, row_ids)
    segment_hashes = RaggedArray(
        np.bitwise_xor.reduceat(shingles.values, run_starts),
        np.searchsorted(run_starts, shingles.offsets),
    )

    # Empty segments have no key. Matches that agree only on empty segments both have few keys, and get sentinel key 0.
    is_sparse = segment_hashes.lengths <= max_difference
    keys = RaggedArray.of_lengths(
        np.insert(segment_hashes.values, segment_hashes.offsets[1:][is_sparse], 0),
        segment_hashes.lengths + is_sparse,
    )
    band_keys = splitmix64(keys.values + np.repeat(bands, keys.lengths).view(np.uint64))
    return SegmentKeys(
        set_rows,
        bands,
        np.maximum(keys.lengths - max_difference, 1),
        keys.with_values(band_keys),
    )


def compute_folded_sketches(sets: RaggedArray, n_words: int) -> np.ndarray:
    """Return each set's sketch folded to `n_words` 64-bit words."""
    bits = sets.values % np.uint64(64 * n_words)
    sketches = np.zeros(len(sets) * n_words, np.uint64)
    np.bitwise_xor.at(
        sketches, sets.owners * n_words + (bits >> 6).view(np.int64), 1 << (bits & 63)
    )
    return sketches.reshape(len(sets), n_words)


def compute_foldable_sketches(sets: RaggedArray) -> RaggedArray:
    """Return each set's sketch at a few bits per shingle. Word counts are powers of two to allow further folding."""
    n_words = 1 << np.frexp((sets.lengths * _FOLDED_BITS_PER_SHINGLE - 1) // 64)[
        1
    ].astype(np.int64)
    sketches = RaggedArray.of_lengths(np.zeros(n_words.sum(), np.uint64), n_words)
    row_ids = sets.owners
    bits = sets.values % (64 * n_words).view(np.uint64)[row_ids]
    np.bitwise_xor.at(
        sketches.values,
        sketches.offsets[row_ids] + (bits >> 6).view(np.int64),
        1 << (bits & 63),
    )
    return sketches


def cluster_sketches(
    sketches: RaggedArray,
    sizes: np.ndarray,
    sides: np.ndarray,
    labels: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Assign cluster ids from `compute_foldable_sketches` output, so any two sets `link_sets` could link share one."""
    clusters = np.arange(len(sizes))
    widths = sketches.lengths
    for width in np.unique(widths):
        rows = np.flatnonzero(
            (widths >= width)
            & (sizes <= similarity.largest_partner(sizes[widths == width].max()))
        )
        row_sketches = sketches.take(rows)
        folded = np.bitwise_xor.reduceat(
            row_sketches.values.reshape(-1, width), row_sketches.offsets[:-1] // width
        )
        row_sides = sides[rows] if sides.any() else np.arange(len(rows))
        row_sizes, row_labels = sizes[rows], labels[rows]
        for i in np.flatnonzero(widths[rows] == width):
            candidates = np.flatnonzero(
                (row_labels != row_labels[i])
                & (row_sides != row_sides[i])
                & (row_sizes >= row_sizes[i])
            )
            distances = np.bitwise_count(folded[candidates] ^ folded[i]).sum(axis=1)
            neighbors = candidates[
                distances
                <= similarity.largest_difference(row_sizes[i], row_sizes[candidates])
            ]
            if len(neighbors):
                clusters[np.isin(clusters, clusters[rows[neighbors]])] = clusters[
                    rows[i]
                ]
    return clusters


def link_sets(
    sets: RaggedArray,
    sides: np.ndarray,
    labels: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Merge the `labels` of sets that meet the similarity threshold, skipping pairs that already share a label.

    Sets on side 0 are compared with those on side 1, or with each other if side 1 is empty.
    """
    sizes, labels = sets.lengths, labels.copy()
    sketches = compute_folded_sketches(
        sets, int(sizes.mean()) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    )
    vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
    encoded_sets = sets.with_values(shingle_ids)
    in_current_set = np.zeros(len(vocabulary), bool)
    right_rows = np.flatnonzero(sides)
    for i in np.flatnonzero(sides == 0):
        candidates = right_rows if len(right_rows) else np.arange(i + 1, len(sets))
        candidates = candidates[labels[candidates] != labels[i]]
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
        candidates = candidates[
            distances <= similarity.largest_difference(sizes[i], sizes[candidates])
        ]
        if len(candidates):
            candidate_sets = encoded_sets.take(candidates)
            in_current_set[encoded_sets[i]] = True
            overlap = candidate_sets.with_values(
                in_current_set[candidate_sets.values]
            ).sums()
            in_current_set[encoded_sets[i]] = False
            matches = candidates[
                100 * overlap
                >= similarity.percent * (sizes[i] + sizes[candidates] - overlap)
            ]
            labels_to_merge = np.append(labels[matches], labels[i])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], MIN_BAND).astype(np.int64)
