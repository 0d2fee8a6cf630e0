"""Text quality classifier using regularised quadratic discriminant analysis on text statistics.

Each class is modelled as a Gaussian over the transformed features. Its covariance is shrunk towards the pooled
covariance, and then towards a diagonal matrix (Friedman, "Regularized Discriminant Analysis", 1989). Scores are
based on the difference of the two log-densities, computed with precomputed Cholesky factors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocloak.llm.arrays import sigmoid
from geocloak.llm.tables import saved, sanitize_text
from geocloak.llm.texts import WHITE_SPACE, WordSpans, map_texts, iter_text_blocks

# Each feature is a ratio, smoothed with pseudo-counts of words or bytes towards these values, which are
# typical of prose. This keeps very short texts from getting extreme values.
BASELINE_RATIOS = {
    "upper_case_letters": 0.03,
    "digits": 0.005,
    "symbols": 0.005,
    "exclamations": 0.001,
    "sentence_marks": 0.03,
    "short_words": 0.4,
    "long_words": 0.02,
    "doubled_words": 0.01,
    "repeated_triples": 0.01,
}
_PSEUDO_WORDS, _PSEUDO_BYTES = 10, 20

# Candidate values for `pooling` (the weight of the pooled covariance in each class covariance) and `shrinkage`
# (the weight of the diagonal after pooling). The most regularised combinations come first, so they win ties.
PARAM_GRID = tuple(product((0.9, 0.7, 0.5, 0.3, 0.1), (0.5, 0.2, 0.05)))
_NUM_FOLDS = 5

# Minimum feature variance. Keeps the covariance non-singular for a single-example class or a constant feature.
_MIN_VARIANCE = 1e-4

_BYTE_CLASSES = {
    "upper_case_letters": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "exclamations": b"!?",
    "sentence_marks": b".,;:'\"()-",
}


@dataclass(frozen=True)
class ClassGaussian:
    """Gaussian distribution of one class. `whitening` is the inverse of the Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> ClassGaussian:
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of the prior-weighted density, up to an additive constant."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: ClassGaussian
    good: ClassGaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.good.log_density(features) - self.poor.log_density(features)
        )

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1 (higher is better), computed from the full text, of any length.

        Null, empty and whitespace-only texts score 0. Duplicate rows get equal scores, empty input gives empty
        output, and other columns are ignored. A score exactly at a threshold counts as good.
        """

        def score_batch(texts: pa.Array) -> np.ndarray:
            words = WordSpans.split(texts)
            return np.where(
                words.starts.lengths > 0,
                self.probabilities(compute_text_statistics(words)),
                0.0,
            )

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(map_texts(score_batch, texts))

        # Mark the UDF nondeterministic so Spark does not evaluate it twice, once in a filter and once in the output.
        return quality.asNondeterministic()(sanitize_text(text))


def fit_quality_model(
    examples: DataFrame, param_grid: Sequence[tuple[float, float]] = PARAM_GRID
) -> QualityModel:
    """Train a model on all rows of `examples` (`text`, boolean label `good`). Only aggregates are collected.

    Uses the `param_grid` entry with the lowest cross-validated squared error on the same rows. Rows with a null
    label or no words are dropped, and duplicates are not removed. If either class has no examples, every text
    with at least one word scores 1.
    """
    features_df = saved(_featurize_examples(examples))
    shape = (_NUM_FOLDS, 2, len(BASELINE_RATIOS) + 1, len(BASELINE_RATIOS) + 1)

    def compute_moments(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(labels)), features])
        groups = (
            augmented[(folds == fold) & (labels == label)]
            for fold, label in np.ndindex(shape[:2])
        )
        return np.array([group.T @ group for group in groups])

    moments = _sum_over_batches(features_df, compute_moments, shape)
    cv_models = [
        [
            model_from_moments(moments.sum(axis=0) - held_out, *params)
            for held_out in moments
        ]
        for params in param_grid
    ]

    def compute_cv_errors(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        out_of_fold = (
            np.choose(folds, [model.probabilities(features) for model in fold_models])
            for fold_models in cv_models
        )
        return np.array([np.square(scores - labels).sum() for scores in out_of_fold])

    # Round so that floating-point summation order cannot break ties between equally good parameters.
    errors = _sum_over_batches(
        features_df, compute_cv_errors, (len(param_grid),)
    ).round(6)
    return model_from_moments(moments.sum(axis=0), *param_grid[errors.argmin()])


def _featurize_examples(examples: DataFrame) -> DataFrame:
    """Compute the `statistics` feature vector of each valid example. Identical texts get the same `fold`."""

    def featurize(batches):
        for block in iter_text_blocks(batches):
            words = WordSpans.split(block["text"])
            featurized = block.drop_columns("text").append_column(
                "statistics", pa.array(list(compute_text_statistics(words)))
            )
            yield featurized.filter(words.starts.lengths > 0)

    fold = F.pmod(F.hash("text"), _NUM_FOLDS).alias("fold")
    labelled_df = examples.filter(F.col("good").isNotNull()).select(
        sanitize_text("text").alias("text"), "good", fold
    )
    return labelled_df.mapInArrow(
        featurize, "good boolean, fold int, statistics array<double>"
    )


def _sum_over_batches(
    features_df: DataFrame, batch_fn: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `batch_fn` to the features, labels and folds of each batch, and sum the resulting arrays element-wise."""

    def compute_partial_sums(batches):
        for labels, folds, features in (batch.columns for batch in batches):
            values = batch_fn(
                features.flatten().to_numpy().reshape(len(labels), -1),
                np.asarray(labels),
                folds.to_numpy(),
            )
            yield pa.record_batch(
                {"cell": np.arange(values.size), "value": values.ravel()}
            )

    cells, sums = (
        features_df.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
        .columns
    )
    return np.bincount(cells.to_numpy(), sums.to_numpy(), math.prod(shape)).reshape(
        shape
    )


def model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build a model from `moments`, the summed outer products of (1, features) for the poor and good classes."""
    counts = moments[:, 0, 0]
    identity = np.eye(moments.shape[1] - 1)
    if not counts.all():
        return QualityModel(
            *(
                ClassGaussian(identity[0], identity, log_weight)
                for log_weight in (-np.inf, 0.0)
            )
        )
    priors = counts / counts.sum()
    means = moments[:, 0, 1:] / counts[:, None]
    class_cov = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    blended_cov = (1 - pooling) * class_cov + pooling * np.tensordot(
        priors, class_cov, 1
    )
    shrunk_cov = (1 - shrinkage) * blended_cov + (
        shrinkage * blended_cov + _MIN_VARIANCE
    ) * identity
    return QualityModel(*map(ClassGaussian.of, means, shrunk_cov, priors))


def compute_text_statistics(words: WordSpans) -> np.ndarray:
    """Return one feature row per text, in BASELINE_RATIOS order. The arcsine transform stabilises the variances."""
    n_words = words.starts.lengths
    hashes = words.hashes()
    byte_class_ids = np.full(256, len(_BYTE_CLASSES))
    byte_class_ids[[*ascii_letters.encode(), *WHITE_SPACE, *range(128, 256)]] = (
        len(_BYTE_CLASSES) + 1
    )
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        byte_class_ids[list(members)] = class_id
    histograms = np.array(
        [
            np.bincount(words.text_bytes[row], minlength=256)
            for row in range(len(n_words))
        ]
    )
    byte_counts = {
        name: histograms[:, byte_class_ids == class_id].sum(axis=1)
        for class_id, name in enumerate([*_BYTE_CLASSES, "symbols"])
    }

    def lag_hashes(offset):
        """Return the hash of the word `offset` positions earlier in the same text, or 0 if there is none."""
        in_text = (
            np.arange(len(hashes.values)) - np.repeat(hashes.offsets[:-1], n_words)
            >= offset
        )
        return np.roll(hashes.values, offset) * in_text

    trigrams = hashes.with_values(hashes.values + 3 * lag_hashes(1) + 9 * lag_hashes(2))
    word_counts = {
        "short_words": hashes.with_values(words.lengths <= 4).sums(),
        "long_words": hashes.with_values(words.lengths > 15).sums(),
        "doubled_words": hashes.with_values(hashes.values == lag_hashes(1)).sums(),
        "repeated_triples": n_words - trigrams.distinct().lengths,
    }

    def smooth_ratios(counts, total, pseudo_count):
        return {
            name: (count + pseudo_count * BASELINE_RATIOS[name])
            / (total + pseudo_count)
            for name, count in counts.items()
        }

    ratios = smooth_ratios(
        byte_counts, words.text_bytes.lengths, _PSEUDO_BYTES
    ) | smooth_ratios(word_counts, n_words, _PSEUDO_WORDS)
    return np.arcsin(
        np.sqrt(np.column_stack([ratios[name] for name in BASELINE_RATIOS]))
    )
