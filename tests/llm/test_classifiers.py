import math
import random
import re
import zlib
from functools import cache
from itertools import islice, product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from geocloak.llm import jobs, toxicity
from geocloak.llm.arrays import RaggedArray, sigmoid
from geocloak.llm.labels import is_held_out, quality_model, toxicity_model
from geocloak.llm.quality import BASELINE_RATIOS, fit_quality_model, model_from_moments
from geocloak.llm.toxicity import ToxicityParams, fit_toxicity_model, minimize_risk
from geocloak.llm.texts import WordSpans
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)

# Synthetic toxic terms, and transforms that produce low-quality text.
INSULTS = ["grobnak", "grobnaks", "zuzzle"]
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: "spam " * len(text.split()),
]


def example(doc_id):
    rng = random.Random(doc_id)
    good = rng.random() > 0.2
    toxic = rng.random() < 0.15
    text = generate_text(doc_id, rng.randint(40, 300))
    text = text if good else rng.choice(TEXT_CORRUPTIONS)(text)
    return (
        doc_id,
        " ".join([text, *rng.choices(INSULTS, k=4 * toxic)]),
        int(good),
        int(toxic),
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return examples, documents and labels for half the examples, including null, duplicate and conflicting labels."""
    examples = [example(doc_id) for doc_id in range(100, 900)]
    label_rows = [(doc_id, good, toxic) for doc_id, _, good, toxic in examples[::2]]
    label_rows += [
        label_rows[0],
        (None, 1, 1),
        (0, None, None),
        (1, 1, 1),
        (4, 0, 0),
        (4, 1, 1),
        (10**12, 0, 0),
    ]
    labels = table(
        spark, label_rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    return examples, documents(spark, make_edge_case_documents() + examples), labels


@pytest.mark.parametrize(
    ("train", "column", "threshold"),
    [(quality_model, 2, 0.7), (toxicity_model, 3, 0.3)],
)
def test_model_generalizes_without_leaking_held_out_labels(
    corpus, train, column, threshold
):
    examples, docs, labels = corpus
    flip_mask = is_held_out().cast("int")
    flipped_labels = labels.withColumns(
        {name: F.col(name).bitwiseXOR(flip_mask) for name in ("quality", "toxic")}
    )
    scores = docs.select(
        "doc_id",
        train(docs, labels).score("text"),
        train(docs, flipped_labels).score("text"),
    ).collect()
    assert len(scores) == docs.count()
    assert all(
        0 <= score <= 1 and score == pytest.approx(flipped_score, abs=1e-6)
        for _, score, flipped_score in scores
    )

    predicted = {doc_id: score >= threshold for doc_id, score, _ in scores}
    assert np.mean([predicted[row[0]] == row[column] for row in examples[1::2]]) >= 0.99
    null_text_id = 0
    empty_text_id = 1
    long_text_id = 8
    assert not predicted[null_text_id] and not predicted[empty_text_id]
    assert predicted[long_text_id] == (train is quality_model)


@pytest.mark.parametrize(
    ("train", "untrained_score"), [(quality_model, 1.0), (toxicity_model, 0.0)]
)
def test_empty_training_set_rejects_no_documents(corpus, train, untrained_score):
    _, docs, labels = corpus
    for model in (train(docs, labels.limit(0)), train(docs.limit(0), labels)):
        assert docs.filter("doc_id >= 100").select(
            model.score("text")
        ).distinct().collect() == [(untrained_score,)]
        assert docs.limit(0).select(model.score("text")).count() == 0


def test_clean_class_risk_stays_non_negative():
    """Each example has a unique term, so an unbiased risk estimator could overfit down to -0.3."""
    columns = RaggedArray(np.arange(100), np.arange(101))
    toxic_mass = 0.3 * (np.arange(100) < 20) / 20
    corpus_mass = (np.arange(100) >= 20) / 80
    weights, bias = minimize_risk(columns, np.ones(100), 100, toxic_mass, corpus_mass)
    assert (corpus_mass - toxic_mass) @ sigmoid(weights + bias) == pytest.approx(
        0, abs=0.02
    )


def test_keeps_all_ten_thousand_informative_terms(spark):
    insults = [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=3), 10_000)
    ]
    rows = [(" ".join(insults[n % 100 :: 100]), True, False) for n in range(2000)]
    rows += [(" ".join(map(str, range(1000))), False, True)] * 1000
    assert (
        len(
            fit_toxicity_model(
                make_toxicity_examples(spark, rows),
                0.1,
                [ToxicityParams(3, 4, 50, 2e-5)],
            ).terms
        )
        == 10_000
    )


def make_toxicity_examples(spark, rows):
    return table(
        spark, rows, text=pa.string(), confirmed=pa.bool_(), unlabelled=pa.bool_()
    )


def test_cross_validation_rejects_params_that_overfit_or_underfit(spark):
    """Each text has a unique word, the only feature that can fit the confirmed texts containing no insult."""
    rows = [
        (
            f"{text} {f'q{doc_id}q ' * 9}",
            doc_id % 2 == 0 and (toxic == 1 or doc_id % 40 == 0),
            doc_id % 2 == 1,
        )
        for doc_id, text, _, toxic in map(example, range(900))
    ]
    examples = make_toxicity_examples(spark, [row for row in rows if any(row[1:])])
    good_params = ToxicityParams(2, 8, 100, 1e-5)
    bad_params = [
        good_params._replace(evidence=1e-3),
        good_params._replace(evidence=1e9),
        good_params._replace(penalty=1.0),
    ]
    tuned, baseline = (
        fit_toxicity_model(examples, 0.19, candidates)
        for candidates in ([*bad_params, good_params], [good_params])
    )
    assert tuned.settings == good_params
    assert (
        tuned.terms.tolist() == baseline.terms.tolist()
        and tuned.weights == pytest.approx(baseline.weights, abs=1e-3)
    )


def test_toxicity_scores_match_reference_implementation(corpus):
    _, docs, labels = corpus
    model = toxicity_model(docs, labels)
    term_to_index = {int(term): index for index, term in enumerate(model.terms)}

    @cache
    def get_weight(word: str) -> float:
        [terms] = toxicity._hash_terms(WordSpans.split(pa.array([word]))).tolist()
        indices = [term_to_index[term] for term in terms if term in term_to_index]
        return model.weights[min(indices)] if indices else 0.0

    for text, score in docs.select("text", model.score("text")).collect():
        words = regex.findall(r"[\pL\pM\pN]+", (text or "").lower())
        scale = (
            model.settings.pseudo_words / (len(words) + model.settings.pseudo_words)
        ) ** 0.5
        assert score == pytest.approx(
            sigmoid(model.bias + sum(map(get_weight, words)) * scale)
        )


def plain_statistics(text: str) -> list[float]:
    data = text.encode() + b" "
    words = text.encode().split()
    char_classes = [
        rb"[A-Z]",
        rb"[0-9]",
        rb"""[^A-Za-z0-9!?.,;:'"()\-\s\x80-\xff]""",
        rb"[!?]",
        rb"""[.,;:'"()\-]""",
    ]
    trigrams = list(zip(words, [None, *words], [None, None, *words]))
    word_counts = [
        sum(len(word) <= 4 for word in words),
        sum(len(word) > 15 for word in words),
    ]
    word_counts += [
        sum(a == b for a, b, _ in trigrams),
        len(trigrams) - len(set(trigrams)),
    ]
    counts = [
        (len(re.findall(pattern, data)), len(data), 20) for pattern in char_classes
    ] + [(n, len(words), 10) for n in word_counts]
    ratios = [
        (n + pseudocount * prior) / (total + pseudocount)
        for (n, total, pseudocount), prior in zip(counts, BASELINE_RATIOS.values())
    ]
    return [math.asin(math.sqrt(ratio)) for ratio in ratios]


def test_quality_scores_match_reference_implementation(spark):
    labeled_rows = [(text, bool(good)) for _, text, good, _ in map(example, range(200))]
    labeled_rows += [(text, False) for text in EDGE_CASE_TEXTS if text and text.strip()]
    df = table(
        spark,
        [*labeled_rows, (None, True), ("x", None)],
        text=pa.string(),
        good=pa.bool_(),
    )
    design_matrices = [
        np.array(
            [
                [1, *plain_statistics(text)]
                for text, good in labeled_rows
                if good == label
            ]
        )
        for label in (0, 1)
    ]
    expected = model_from_moments(
        np.array([matrix.T @ matrix for matrix in design_matrices]), 0.5, 0.2
    )
    model = fit_quality_model(df, [(0.5, 0.2)])
    assert model.poor.whitening == pytest.approx(expected.poor.whitening, abs=1e-6)
    texts, scores = zip(*df.dropna().select("text", model.score("text")).collect())
    assert scores == pytest.approx(
        expected.probabilities(np.array(list(map(plain_statistics, texts)))), abs=1e-9
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (
        jobs.toxicity_scores(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )
    flag_rates = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.01


@pytest.mark.parametrize("threshold", [jobs.TOXICITY_THRESHOLD, jobs.QUALITY_THRESHOLD])
def test_prediction_threshold_is_inclusive(spark, threshold):
    score = F.when(F.col("doc_id") == 1, threshold).otherwise(
        math.nextafter(threshold, 0)
    )
    actual = jobs._predict_with_threshold(
        documents(spark, [(0, ""), (1, "")]), score, threshold
    )
    assert sorted(actual.select("doc_id", "predicted").collect()) == [(0, 0), (1, 1)]


def test_log_density_matches_gaussian_formula():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.standard_normal((n, 3)) @ rng.standard_normal((3, 3)) + n / 50
        for n in (50, 150)
    ]
    design_matrices = [np.insert(samples, 0, 1, axis=1) for samples in class_samples]
    model = model_from_moments(
        np.array([matrix.T @ matrix for matrix in design_matrices]),
        pooling=0.2,
        shrinkage=0.1,
    )

    poor_cov, good_cov = (np.cov(samples.T, bias=True) for samples in class_samples)
    pooled_cov = 0.8 * good_cov + 0.2 * (0.25 * poor_cov + 0.75 * good_cov)
    covariance = 0.9 * pooled_cov + np.diag(0.1 * pooled_cov.diagonal() + 1e-4)
    centered = class_samples[0] - class_samples[1].mean(axis=0)
    mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
    expected = np.log(0.75) - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
    assert model.good.log_density(class_samples[0]) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_jobs_are_accurate_on_held_out_documents(spark, sample_dir, job, label):
    rows = (
        job(spark, sample_dir)
        .join(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.predicted == row[label] for row in rows if row.held_out]) >= 0.95
    )
