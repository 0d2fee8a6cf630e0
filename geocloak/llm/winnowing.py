"""Document fingerprinting by winnowing, implemented with native Spark expressions.

A rolling hash is computed for every k-gram of words. Each window of w consecutive k-grams selects the minimum hash,
taking the rightmost on ties. The selected hashes and their positions (`marks`) form the fingerprint. Selection depends
only on the window, so two texts with a common passage of w + k - 1 words share a mark within that passage, and texts
with no common k-gram share none (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocloak.llm.expressions import let
from geocloak.llm.tables import saved, sanitize_text
from geocloak.operators.skew import salted_join

# Long strings without whitespace, such as encoded attachments, are split into words of this many characters.
MAX_WORD_LENGTH = 32
# Scripts written without spaces start with Thai at U+0E00, so each character from there on is treated as a word.
_WORD_PATTERN = rf"[!-\u0DFF]{{1,{MAX_WORD_LENGTH}}}+|\S"

# Spark has no array scan function, so the rolling hash restarts for each block of k-grams and all blocks
# advance in lockstep.
_ROLL_BITS = 4
_GRAMS_PER_ROLL = 1 << _ROLL_BITS
_LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing with `gram_words` words per k-gram and `window` k-grams per window.

    About 2 / (window + 1) of the k-grams are selected.
    """

    gram_words: int = 5
    window: int = 8

    def __post_init__(self):
        if not 0 < self.gram_words <= 32 or self.window < 1:
            raise ValueError(
                "a gram has from 1 to 32 words, and a window at least one gram"
            )

    @property
    def guaranteed_words(self) -> int:
        """The minimum length, in words, at which a common passage is guaranteed to be detected."""
        return self.window + self.gram_words - 1

    def marks(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text as an array of `position` and `hash` structs, sorted by position.

        `position` is the zero-based word offset of the k-gram. Differences in case and ASCII whitespace are ignored.
        A text shorter than one k-gram is treated as a single k-gram, and one shorter than a window as a single
        window. A null text or a text with no words has no marks.
        """
        words = F.regexp_extract_all(
            F.lower(sanitize_text(text)), F.lit(_WORD_PATTERN), 0
        )
        hashes = let(
            F.transform(words, lambda word: F.xxhash64(word)), self._gram_hashes
        )
        return let(hashes, self._winnow)

    def _gram_hashes(self, word_hashes: Column) -> Column:
        """Compute rolling k-gram hashes. Each step shifts the hash, XORs out the oldest word and XORs in the next."""
        k = self.gram_words
        n_grams = F.least(
            F.greatest(F.size(word_hashes) - (k - 1), F.lit(1)), F.size(word_hashes)
        )

        def initial_hash(pos: Column) -> Column:
            terms = (
                F.shiftleft(
                    F.coalesce(F.get(word_hashes, pos + i), F.lit(0)), k - 1 - i
                )
                for i in range(k)
            )
            return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        def advance_blocks(hashes_by_step: Column, step: Column) -> Column:
            def next_hash(prev_hash: Column, block_idx: Column) -> Column:
                pos = F.shiftleft(block_idx, _ROLL_BITS).bitwiseOR(step)
                delta = F.shiftleft(F.get(word_hashes, pos), k).bitwiseXOR(
                    F.get(word_hashes, pos + k)
                )
                return F.shiftleft(prev_hash, 1).bitwiseXOR(delta)

            return F.concat(
                hashes_by_step, F.array(F.transform(hashes_by_step[step], next_hash))
            )

        def to_text_order(hashes_by_step: Column) -> Column:
            def hash_at(_: Column, pos: Column) -> Column:
                return hashes_by_step[pos.bitwiseAND(_GRAMS_PER_ROLL - 1)][
                    F.shiftright(pos, _ROLL_BITS)
                ]

            return F.transform(F.slice(word_hashes, 1, n_grams), hash_at)

        initial_hashes = F.transform(
            F.sequence(F.lit(0), n_grams, F.lit(_GRAMS_PER_ROLL)), initial_hash
        )
        steps = F.sequence(F.lit(0), F.lit(_GRAMS_PER_ROLL - 2))
        return F.aggregate(
            steps, F.array(initial_hashes), advance_blocks, to_text_order
        )

    def _winnow(self, hashes: Column) -> Column:
        """Select each window's minimum hash by its upper 32 bits.

        The lower 32 bits of the sort key hold the inverted position, so the rightmost hash wins ties.
        """
        min_keys = F.transform(
            hashes, lambda gram_hash, pos: gram_hash.bitwiseOR(_LOW_32_BITS_MASK) - pos
        )
        span = 1
        while span < self.window:
            step = min(span, self.window - span)
            min_keys = let(min_keys, partial(_min_with_shifted, step))
            span = span + step
        n_windows = F.greatest(F.size(hashes) - (self.window - 1), F.lit(1))
        selected = F.array_distinct(F.slice(min_keys, 1, n_windows))
        positions = F.transform(
            selected,
            lambda key: F.bitwise_not(key).bitwiseAND(_LOW_32_BITS_MASK).cast("int"),
        )
        return F.transform(
            positions,
            lambda pos: F.struct(pos.alias("position"), hashes[pos].alias("hash")),
        )


def fingerprint_documents(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return the `doc_id` and fingerprint (`marks`) for each row of `docs` (`doc_id`, `text`), without a shuffle.

    Duplicate rows and null ids are preserved, and empty input gives empty output. All other columns are ignored,
    regardless of their names.
    """
    return docs.select("doc_id", config.marks("text").alias("marks"))


def fingerprint_similarity(marks: Column | str, other_marks: Column | str) -> Column:
    """Return the Jaccard similarity of the hashes of two fingerprints, from 0 to 1, or 1 if both are empty."""
    left, right = (
        F.transform(side, lambda mark: mark.hash) for side in (marks, other_marks)
    )
    jaccard = F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
    return F.coalesce(jaccard, F.lit(1.0))


def as_text(marks: Column | str) -> Column:
    """Format a fingerprint as comma-separated `position:hash` entries, with the hash in hexadecimal."""
    return F.array_join(
        F.transform(
            marks, lambda mark: F.concat_ws(":", mark.position, F.hex(mark.hash))
        ),
        ",",
    )


def find_shared_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Locate passages shared between documents, given the output of `fingerprint_documents`.

    Return the `doc_id` and `position` of each mark whose hash also occurs in a document with a smaller id, with the
    first occurrence as `source_id` and `source_position`. Each mark produces at most one row, however often the
    passage recurs. Rows with a null id are ignored, and duplicate input rows produce duplicate output rows.
    """
    marks = saved(
        fingerprints.filter("doc_id IS NOT NULL").select("doc_id", F.inline("marks"))
    )
    first_seen = F.min(
        F.struct(
            F.col("doc_id").alias("source_id"),
            F.col("position").alias("source_position"),
        )
    )
    sources = marks.groupBy("hash").agg(
        first_seen.alias("first"), F.max("doc_id").alias("last_id")
    )
    shared = sources.filter("first.source_id < last_id").select("hash", "first.*")
    return salted_join(marks, shared, "hash").filter("source_id < doc_id").drop("hash")


def _min_with_shifted(step: int, keys: Column) -> Column:
    return F.zip_with(
        keys,
        F.slice(keys, 1 + step, F.size(keys)),
        lambda key, shifted: F.least(key, shifted),
    )
