"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators label toxic text, but there are no confirmed negatives. Given the class prior, the loss on clean
text can still be estimated as the loss on unlabelled text minus the prior-weighted loss on toxic text.
Following Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017), this estimate
is kept non-negative to prevent overfitting.

The model is linear in term counts, where a term is a word or a word stem. Spark selects the terms that are
enriched in the toxic examples, so the NumPy training step only sees a small sparse matrix. The enrichment
threshold and the other `ToxicityParams` are tuned by cross-validating the same risk on the training examples.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.llm.arrays import RaggedArray, splitmix64, sigmoid
from geocloak.llm.descent import minimize_adam
from geocloak.llm.tables import saved, saved_for_now, sanitize_text
from geocloak.llm.texts import WordSpans, map_texts, iter_text_blocks

# Byte lengths of the word prefixes used as stems to match inflected forms.
STEM_BYTE_LENGTHS = (4, 5, 6, 7, 8)

NUM_FOLDS = 3
_STEPS, _LEARNING_RATE = 600, 0.2
# When the estimated clean loss is negative, its gradient is reversed and scaled by this factor to push it back to zero.
_NEGATIVE_RISK_DISCOUNT = 0.1

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BITMAP_SHIFT = 44
_LABEL_COLUMNS = ("confirmed", "unlabelled")


class ToxicityParams(NamedTuple):
    """Hyperparameters for feature selection and training.

    A term is selected if it is more than `enrichment` times as frequent in toxic text, with a log-likelihood ratio of
    at least `evidence`. Counts are normalized by the square root of the word count plus `pseudo_words`, so a single
    word cannot dominate a short text. `penalty` is the L1 regularization strength.
    """

    enrichment: float
    evidence: float
    pseudo_words: float
    penalty: float


PARAM_GRID = tuple(
    starmap(ToxicityParams, product((2, 8), (2, 8), (10, 100), (1e-5, 1e-4)))
)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over term hashes, which are sorted by descending evidence."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    settings: ToxicityParams

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1, computed from the full text without truncation.

        Null and empty texts get the minimum score, the same as a text with no known terms. Duplicate rows get equal
        scores, empty input gives empty output, and other columns are ignored. A score equal to a threshold counts
        as toxic.
        """

        def predict_proba(texts: pa.Array) -> np.ndarray:
            rows, term_ids, n_words = _match_known_terms(texts, self.terms)
            columns = RaggedArray.of_lengths(
                term_ids.min(axis=1), np.bincount(rows, minlength=len(texts))
            )
            return _predict(
                columns,
                _length_normalization(n_words, self.settings)[rows],
                self.weights,
                self.bias,
            )

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(map_texts(predict_proba, texts))

        # Mark the UDF as nondeterministic so Spark does not evaluate it twice, for a filter and for the projection.
        return toxicity.asNondeterministic()(sanitize_text(text))


@dataclass(frozen=True)
class _TrainingSet:
    """Sparse training data, restricted to the words that match one of the candidate `terms`.

    `evidence` is keyed by held-out fold and enrichment. `rows`, `numbers` (term ids) and `counts` have one entry per
    matched word.
    """

    terms: np.ndarray
    evidence: dict[tuple[int, float], np.ndarray]
    examples: dict[str, np.ndarray]
    rows: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    prior: float

    def fit(
        self, params: ToxicityParams, holdout_fold: int = NUM_FOLDS
    ) -> tuple[ToxicityModel, np.ndarray]:
        """Select terms and train, optionally holding out a fold. Return the model and the scores of all examples."""
        evidence = self.evidence[holdout_fold, params.enrichment]
        term_order = np.argsort(-evidence, kind="stable")
        n_terms = np.count_nonzero(evidence >= params.evidence)
        ranks = np.append(np.argsort(term_order), n_terms)[self.numbers].min(axis=1)
        rows = self.rows[ranks < n_terms]
        counts = self.counts[ranks < n_terms]
        values = counts * _length_normalization(self.examples["n_words"], params)[rows]

        # The many examples with no selected term have identical features, so they share row 0 of the matrix.
        matched_rows, lengths = np.unique(rows, return_counts=True)
        columns = RaggedArray.of_lengths(ranks[ranks < n_terms], np.append(0, lengths))
        row_map = np.zeros(len(self), int)
        row_map[matched_rows] = 1 + np.arange(len(matched_rows))
        row_weights = (
            np.bincount(row_map, w, len(columns))
            for w in self._masses(self.examples["fold"] != holdout_fold)
        )
        weights, bias = minimize_risk(
            columns, values, n_terms, *row_weights, params.penalty
        )
        model = ToxicityModel(self.terms[term_order[:n_terms]], weights, bias, params)
        return model, _predict(columns, values, weights, bias)[row_map]

    def risk(self, params: ToxicityParams) -> float:
        """Return the unbiased PU risk of the out-of-fold predictions."""
        scores = np.choose(
            self.examples["fold"],
            [self.fit(params, fold)[1] for fold in range(NUM_FOLDS)],
        )
        toxic_weights, corpus_weights = self._masses(np.True_)
        return np.sum(
            toxic_weights * (1 - scores) + (corpus_weights - toxic_weights) * scores
        )

    def __len__(self) -> int:
        return len(self.examples["fold"])

    def _masses(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        confirmed, unlabelled = (
            self.examples[label] & mask for label in _LABEL_COLUMNS
        )
        return self.prior * confirmed / max(confirmed.sum(), 1), unlabelled / max(
            unlabelled.sum(), 1
        )


def fit_toxicity_model(
    examples: DataFrame, prior: float, candidates: Sequence[ToxicityParams] = PARAM_GRID
) -> ToxicityModel:
    """Train a model on `examples`, which has a `text` column and the flags `confirmed` (toxic) and `unlabelled`.

    The unlabelled rows are a random sample of the corpus, including toxic texts, so a row may have both flags.
    `prior` is the fraction of toxic texts in the corpus. Null flags are treated as false, and duplicate rows are
    counted each time. If either kind of example is missing, the model scores every text as 0.

    The candidate with the lowest cross-validated risk is used, with ties going to the first. Every term with enough
    evidence is kept. The driver collects 28 bytes per distinct matched word per example, so pass a bounded sample.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be a share from 0 to 1")
    labels = [F.coalesce(label, F.lit(False)).alias(label) for label in _LABEL_COLUMNS]
    # Assign folds by text hash so duplicates cannot leak between training and validation.
    fold = F.pmod(F.xxhash64(sanitize_text("text")), F.lit(NUM_FOLDS)).alias("fold")
    with saved_for_now(
        examples.select(sanitize_text("text").alias("text"), *labels, fold)
    ) as texts:
        if not (prior and all(texts.agg(*map(F.count_if, _LABEL_COLUMNS)).first())):
            return ToxicityModel(
                np.zeros(0, np.uint64), np.zeros(0), -np.inf, candidates[0]
            )
        train_set = _collect_training_set(
            texts, *_select_terms(texts, candidates), prior
        )
    return train_set.fit(
        _select_best_params(examples.sparkSession, train_set, candidates)
    )[0]


def _select_best_params(
    spark: SparkSession, train_set: _TrainingSet, candidates: Sequence[ToxicityParams]
) -> ToxicityParams:
    """Return the candidate with the lowest cross-validated risk, evaluating each in its own Spark task."""
    if len(candidates) == 1:
        return candidates[0]

    @F.arrow_udf("double")
    def risk(indices: pa.Array) -> pa.Array:
        return pa.array(
            [train_set.risk(candidates[idx]) for idx in indices.to_pylist()]
        )

    _, best_idx = min(
        spark.range(len(candidates), numPartitions=len(candidates))
        .select(risk("id"), "id")
        .collect()
    )
    return candidates[best_idx]


def _collect_training_set(
    examples: DataFrame, terms: np.ndarray, evidence: dict, prior: float
) -> _TrainingSet:
    def vectorize(batches):
        for block in iter_text_blocks(batches):
            rows, term_ids, n_words = _match_known_terms(block["text"], terms)
            distinct, counts = np.unique(
                np.column_stack([rows, term_ids]), axis=0, return_counts=True
            )
            entries = np.column_stack([counts, distinct[:, 1:]]).astype(np.int32)
            lengths = (
                np.bincount(distinct[:, 0], minlength=len(n_words)) * entries.shape[1]
            )
            features = {
                "words": RaggedArray.of_lengths(entries.ravel(), lengths).to_lists(),
                "n_words": n_words,
            }
            yield pa.record_batch(
                features
                | {name: block[name] for name in (*_LABEL_COLUMNS, "fold", "order")}
            )

    schema = "words array<int>, n_words long, confirmed boolean, unlabelled boolean, fold long, order long"
    # A deterministic row order makes the floating-point sums, and hence the weights, independent of partitioning.
    vectorized = examples.withColumn("order", F.xxhash64(*examples.columns)).mapInArrow(
        vectorize, schema
    )
    table = vectorized.toArrow().sort_by("order")
    width = 2 + len(STEM_BYTE_LENGTHS)
    words = RaggedArray.from_lists(table["words"].combine_chunks())
    entries = words.values.reshape(-1, width)
    metadata = {
        name: table[name].to_numpy() for name in ("n_words", *_LABEL_COLUMNS, "fold")
    }
    return _TrainingSet(
        terms,
        evidence,
        metadata,
        words.owners[::width],
        entries[:, 1:],
        entries[:, 0],
        prior,
    )


def minimize_risk(
    columns: RaggedArray,
    values: np.ndarray,
    n_terms: int,
    toxic_weights: np.ndarray,
    corpus_weights: np.ndarray,
    penalty: float = 0.0,
) -> tuple[np.ndarray, float]:
    """Minimize the non-negative PU risk under the sigmoid loss. Return non-negative term weights and a bias.

    The risk is
    `toxic_weights @ (1 - scores) + max(0, (corpus_weights - toxic_weights) @ scores) + penalty * weights.sum()`.
    """
    rows = columns.owners
    clean_weights = corpus_weights - toxic_weights

    def gradient(parameters):
        scores = sigmoid(
            np.bincount(rows, parameters[columns.values] * values, len(columns))
            + parameters[-1]
        )
        # Avoid a dot product, which would leave a BLAS thread busy-waiting on every core between steps.
        clean_scale = (
            1 if np.sum(clean_weights * scores) >= 0 else -_NEGATIVE_RISK_DISCOUNT
        )
        logit_grads = (
            (clean_scale * clean_weights - toxic_weights) * scores * (1 - scores)
        )
        term_grads = np.bincount(columns.values, logit_grads[rows] * values, n_terms)
        return np.append(term_grads + penalty, logit_grads.sum())

    lower_bounds = np.append(np.zeros(n_terms), -np.inf)
    parameters = minimize_adam(
        gradient, np.zeros(n_terms + 1), _STEPS, _LEARNING_RATE, lower_bounds
    )
    return parameters[:-1], float(parameters[-1])


def _predict(
    columns: RaggedArray, values: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    return sigmoid(
        np.bincount(columns.owners, weights[columns.values] * values, len(columns))
        + bias
    )


def _select_terms(
    examples: DataFrame, candidates: Sequence[ToxicityParams]
) -> tuple[np.ndarray, dict]:
    """Return the terms that any candidate may select, and their evidence keyed by held-out fold and enrichment."""
    counts = saved(_count_terms(examples))
    totals = counts.agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    ).first()

    def compute_evidence(holdout_fold: int, enrichment: float) -> Column:
        names = f"toxic_{holdout_fold}", f"other_{holdout_fold}"
        (toxic, other), (total_toxic, total_other) = map(F.col, names), (
            totals[name] or 1 for name in names
        )
        share = enrichment * total_toxic / (enrichment * total_toxic + total_other)

        def log_ratio(count: Column, expected_share: float) -> Column:
            return F.coalesce(
                count * F.log(F.try_divide(count, toxic + other) / expected_share),
                F.lit(0),
            )

        is_enriched = toxic * (1 - share) > other * share
        return F.when(
            is_enriched, log_ratio(toxic, share) + log_ratio(other, 1 - share)
        ).otherwise(0)

    trials = list(
        product(range(NUM_FOLDS + 1), {params.enrichment for params in candidates})
    )
    scored = counts.select(
        "term", F.array(*starmap(compute_evidence, trials)).alias("evidence")
    )
    min_evidence = min(params.evidence for params in candidates)
    terms, evidence = (
        scored.filter(F.array_max("evidence") >= min_evidence)
        .toArrow()
        .sort_by("term")
        .columns
    )
    evidence_by_trial = (
        evidence.combine_chunks().flatten().to_numpy().reshape(-1, len(trials)).T
    )
    return terms.to_numpy().view(np.uint64), dict(zip(trials, evidence_by_trial))


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count each term as `toxic_<f>` and `other_<f>`, excluding fold f, for f from 0 to NUM_FOLDS inclusive.

    Each word is counted once per text.
    """

    def count_partition(batches):
        for block in iter_text_blocks(batches):
            words = _words(block["text"])
            hashes = words.hashes()
            _, first_indices = np.unique(
                hashes.values + hashes.owners.view(np.uint64), return_index=True
            )
            term_hashes = _hash_terms(words)[first_indices]
            group_ids = 2 * np.asarray(block["fold"]) + ~np.asarray(block["confirmed"])
            group_ids = np.repeat(
                group_ids[hashes.owners[first_indices]],
                np.count_nonzero(term_hashes, 1),
            )
            terms, inverse = np.unique(
                term_hashes[term_hashes != 0], return_inverse=True
            )
            counts = np.bincount(
                group_ids * len(terms) + inverse, minlength=len(count_cols) * len(terms)
            )
            fold_counts = counts.reshape(NUM_FOLDS + 1, 2, len(terms))
            train_counts = (fold_counts.sum(axis=0) - fold_counts).reshape(
                len(count_cols), len(terms)
            )
            yield pa.record_batch(
                [terms.view(np.int64), *train_counts], ["term", *count_cols]
            )

    count_cols = [
        f"{label}_{fold}"
        for fold in range(NUM_FOLDS + 1)
        for label in ("toxic", "other")
    ]
    partial_counts = examples.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in ("term", *count_cols))
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _words(texts: pa.Array) -> WordSpans:
    """Tokenize texts into lowercase runs of letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return WordSpans.split(normalized, _SEPARATORS)


def _hash_terms(words: WordSpans) -> np.ndarray:
    """Return one row per word with its hash and its stem hashes, using 0 where the word is shorter than the stem."""
    prefixes = words.heads(8)
    stems = [
        splitmix64((prefixes << (64 - 8 * n)) + n) * (words.lengths >= n)
        for n in STEM_BYTE_LENGTHS
    ]
    return np.column_stack([words.hashes().values, *stems])


def _match_known_terms(
    texts: pa.Array, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and term ids of each word that matches `vocab`, and the word count of each text.

    Out-of-vocabulary terms get the id `len(vocab)`. Callers count only a word's top-ranked term, so that long words
    do not outweigh short ones.
    """
    words = _words(texts)
    term_hashes = _hash_terms(words)
    # Prefilter with a bitmap, which rejects nearly all terms much faster than a binary search.
    bitmap = np.zeros(1 << (64 - _BITMAP_SHIFT), bool)
    bitmap[vocab >> _BITMAP_SHIFT] = True
    hits = np.flatnonzero(bitmap[term_hashes >> _BITMAP_SHIFT])
    hits = hits[np.isin(term_hashes.flat[hits], vocab)]
    order = np.argsort(vocab)
    matched_words, inverse = np.unique(
        hits // term_hashes.shape[1], return_inverse=True
    )
    term_ids = np.full((len(matched_words), term_hashes.shape[1]), len(vocab))
    term_ids[inverse, hits % term_hashes.shape[1]] = order[
        np.searchsorted(vocab, term_hashes.flat[hits], sorter=order)
    ]
    return (
        np.searchsorted(words.starts.offsets, matched_words, "right") - 1,
        term_ids,
        words.starts.lengths,
    )


def _length_normalization(n_words: np.ndarray, params: ToxicityParams) -> np.ndarray:
    return np.sqrt(params.pseudo_words / (n_words + params.pseudo_words))
