import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geocloak.llm import jobs, regular_sampling
from geocloak.llm.importance_resampling import HashedNgramFeatures, resample
from geocloak.llm.regular_sampling import with_rank
from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    table,
)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def buckets_of(text, lengths=(1, 2, 3)):
    words = tokenize_words(text)
    return [
        zlib.crc32(b" ".join(words[i : i + n])) % 10_000
        for n in lengths
        for i in range(len(words) - n + 1)
    ]


def reference_resample(rows, targets, seed, percent):
    features = [buckets_of(text) for _, text in rows]
    source_counts, target_counts = (
        Counter(b for buckets in corpus for b in buckets)
        for corpus in (features, map(buckets_of, targets))
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in range(10_000)
    ]

    results, eligible = [], []
    for (doc_id, text), buckets in zip(rows, features):
        id_hash = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(log_ratios[b] for b in buckets)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        results.append(
            [
                doc_id,
                len(buckets),
                weight,
                None if doc_id is None else weight + gumbel_noise,
                None,
            ]
        )
        if doc_id is not None and len(tokenize_words(text)) >= 20:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return sort_rows(results)


def make_targets_df(spark, texts):
    return table(spark, [(text,) for text in texts], text=pa.string())


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.text("aZ9é日 ,\0", max_size=30)
        | st.text("ab", min_size=60, max_size=70),
        min_size=1,
    )
)
def test_buckets_match_ngram_crc32(texts):
    for length, actual in enumerate(
        HashedNgramFeatures(longest=4).of(pa.array(texts)), 1
    ):
        assert actual.to_lists().to_pylist() == [
            buckets_of(text, [length]) for text in texts
        ]


@pytest.mark.parametrize(
    ("targets", "percent"), [([generate_text(7, 300), None, "", "x"], 40), ([], 100)]
)
def test_resample_matches_brute_force(spark, many_partitions, targets, percent):
    rows = make_edge_case_documents(
        *(generate_text(n, n) for n in range(15, 200)),
        f"a {'long' * 9000} b {'é' * 33} c",
    )
    rows += [rows[40]] * 60 + [(None, generate_text(1, 50))]
    actual = resample(
        documents(spark, rows), make_targets_df(spark, targets), 3, percent
    ).collect()
    assert sort_rows(actual) == reference_resample(rows, targets, 3, percent)


def test_job_matches_brute_force(spark, sample_dir):
    docs, targets = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    actual_df = jobs.resampled_documents(spark, sample_dir)
    assert actual_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    expected = reference_resample(
        list(zip(docs["doc_id"], docs["text"])), targets["text"], 42, 5
    )
    assert sort_rows(actual_df.collect()) == expected


def test_resample_prefers_documents_similar_to_target(spark):
    rows = [
        (n, generate_text(n, 40) if n % 10 else generate_text(n, 40)[::-1])
        for n in range(300)
    ]
    sampled = (
        resample(
            documents(spark, rows),
            make_targets_df(spark, [generate_text(-1, 9000)[::-1]]),
            seed=1,
        )
        .dropna()
        .collect()
    )
    assert len(sampled) == 15 and all(row.doc_id % 10 == 0 for row in sampled)


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_samples_nothing_without_eligible_documents(spark, rows):
    actual = resample(
        documents(spark, rows), make_targets_df(spark, ["x"]), 1, 100
    ).collect()
    assert [row["rank"] for row in actual] == [None] * len(rows)


@pytest.mark.parametrize("collected", [1000, 3])
@pytest.mark.parametrize("key", ["xxhash64(id)", "if(id % 3 = 0, 0, id - 9000)", "7"])
def test_ranks_are_exact_and_partition_skew_is_at_most_2x(
    spark, monkeypatch, key, collected
):
    monkeypatch.setattr(regular_sampling, "MAX_COLLECTED_SAMPLE", collected)
    df = spark.range(20_000, numPartitions=11).selectExpr(
        "id AS row", f"{key} AS key", "'extra' AS rank"
    )
    ranked = (
        with_rank(df, [F.bitwise_not("key")])
        .withColumn("task", F.spark_partition_id())
        .toArrow()
        .sort_by("rank")
    )
    assert (
        ranked["rank"].to_pylist() == list(range(1, 20_001))
        and len(ranked["row"].unique()) == 20_000
    )
    assert ranked["key"].to_pylist() == sorted(ranked["key"].to_pylist(), reverse=True)
    assert max(Counter(ranked["task"].to_pylist()).values()) <= 2 * 20_000 / 8
