"""Selection of documents that resemble a target dataset, by importance resampling over hashed n-grams.

The corpus and the target are each modelled as a bag of word n-grams, hashed into a fixed number of buckets. A
document's weight is its log-likelihood ratio between the target and corpus models, computed by summing per-bucket
log ratios. Adding Gumbel noise and taking the top scores samples without replacement in proportion to the
importance weights (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Log ratios and noise are fixed-point integers (thousandths), so results do not depend on summation order.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocloak.llm.arrays import RaggedArray, concat_ranges
from geocloak.llm.regular_sampling import with_rank
from geocloak.llm.tables import saved, sanitize_text
from geocloak.llm.texts import WordSpans, iter_text_blocks

_FIXED_POINT_SCALE = 1000
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# CRC-32 lookup table: the result of feeding each byte into a zeroed register.
_CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)
# Hashing is vectorized for words of up to this many bytes. Longer words are rare and are hashed individually.
_SHORT_WORD_BYTES = 64


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Hashed n-grams of 1 to `longest` space-joined words. An n-gram's bucket is its CRC-32 modulo `buckets`.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or self.buckets < 1:
            raise ValueError("features need at least one word and one bucket")

    def of(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield the bucket ids of each text's n-grams, one array for each n from 1 to `longest`."""
        words = WordSpans.split(pc.ascii_lower(texts), _SEPARATORS)
        n_words = words.starts.lengths
        update_crc = _make_crc_word_updater(words)
        word_positions = concat_ranges(0, n_words)
        registers = np.full(len(word_positions), 0xFFFFFFFF, np.uint32)
        for prefix_len in range(self.longest):
            registers = update_crc(registers)
            checksums = ~registers[word_positions >= prefix_len]
            yield RaggedArray.of_lengths(
                checksums % self.buckets, np.maximum(n_words - prefix_len, 0)
            )
            # Append a space and shift by one word: each n-gram is the prefix of the (n+1)-gram ending at the next word.
            registers = np.roll(_crc_update_byte(registers, np.uint8(ord(" "))), 1)


def resample(
    docs: DataFrame,
    target: DataFrame,
    seed: int,
    percent: int = 5,
    min_words: int = 20,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return `doc_id`, `n_features`, `weight`, `score` and `rank` for each row of `docs` (`doc_id`, `text`).

    Among rows with at least `min_words` words, the top `percent` by score are selected, rounding the count down.
    `rank` starts at 1, breaks ties by the smaller id, and is null for unselected rows. The noise in each score
    depends only on the seed and the id. `target` must have a `text` column.

    Texts are never truncated. Null text is treated as empty, with no features and a weight of 0. A row with a null
    id contributes to the corpus counts but has no score and is not eligible. Duplicate rows are counted separately
    and get consecutive ranks. Empty `docs` gives an empty result, and an empty target favours buckets that are rare
    in the corpus. Extra columns are ignored, regardless of their names.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    weighted = compute_importance_weights(
        docs, compute_bucket_log_ratios(docs, target, features), features
    )
    scored = saved(weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed)))
    is_eligible = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    eligible = scored.filter(is_eligible)

    sample_size = eligible.count() * percent // 100
    ranked = with_rank(eligible, [F.bitwise_not("score"), "doc_id"])
    top_ranked = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return top_ranked.unionByName(
        scored.filter(~is_eligible), allowMissingColumns=True
    ).drop("n_words")


def compute_bucket_log_ratios(
    corpus: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> np.ndarray:
    """Return the fixed-point log ratio of each bucket's relative frequency in the target to that in the corpus.

    All texts in both tables are counted. Add-one smoothing avoids zero frequencies.
    """
    corpus_counts, target_counts = (
        1.0 + _count_buckets(texts, features) for texts in (corpus, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_features` and `weight` (the sum of its features' `log_ratios`) for each row."""

    def compute_weights(batches):
        for block in iter_text_blocks(batches):
            ngrams = list(features.of(block["text"]))
            weights = sum(
                buckets.with_values(log_ratios[buckets.values]).sums()
                for buckets in ngrams
            )
            columns = [
                block["doc_id"],
                ngrams[0].lengths,
                sum(buckets.lengths for buckets in ngrams),
                weights,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "n_features", "weight"]
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        compute_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def _count_buckets(texts: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    def count_partition(batches):
        counts = np.zeros(features.buckets, np.int64)
        for block in iter_text_blocks(batches):
            for buckets in features.of(block["text"]):
                counts += np.bincount(buckets.values, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = texts.select(sanitize_text("text").alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    return np.bincount(buckets.to_numpy(), totals.to_numpy(), features.buckets)


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def _crc_update_byte(registers: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ byte) ^ (registers >> 8)


def _make_crc_word_updater(words: WordSpans) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that takes one CRC-32 register per word and updates each with that word's bytes."""
    data = words.text_bytes.values
    starts = words.starts.values
    lengths = words.lengths
    long_idx, short_idx = np.flatnonzero(lengths > _SHORT_WORD_BYTES), np.flatnonzero(
        lengths <= _SHORT_WORD_BYTES
    )
    # Sort by descending length so the words that have an n-th byte always form a prefix of the array.
    short_idx = short_idx[
        np.argsort(-lengths[short_idx].astype(np.int8), kind="stable")
    ]
    n_longer = len(short_idx) - np.cumsum(np.bincount(lengths[short_idx]))
    short_starts = starts[short_idx]
    byte_columns = [
        data[offset:].take(short_starts[:n]) for offset, n in enumerate(n_longer) if n
    ]

    def update_crc(registers: np.ndarray) -> np.ndarray:
        updated = np.empty_like(registers)
        short_registers = registers[short_idx]
        for column in byte_columns:
            short_registers[: len(column)] = _crc_update_byte(
                short_registers[: len(column)], column
            )
        updated[short_idx] = short_registers
        for i in long_idx:
            updated[i] = (
                zlib.crc32(data[starts[i] :][: lengths[i]], ~registers[i]) ^ 0xFFFFFFFF
            )
        return updated

    return update_crc
