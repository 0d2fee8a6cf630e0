import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from geocloak.llm import byte_bpe, jobs
from geocloak.llm.byte_bpe import ByteBpe
from geocloak.llm.vocabularies import SPLIT_PATTERN, read_ranks, resolve_tokenizer_path
from tests.llm.made_up import documents, sort_rows, make_edge_case_documents


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [jobs.BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, monkeypatch, name):
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 200_000)
    ranks = read_ranks(resolve_tokenizer_path(name))
    rng = random.Random(0)
    long_words = [
        "".join(rng.choices(alphabet, k=2000))
        for alphabet in ("0123456789", "abcdeqxz", "日本語の")
    ]
    repetitive_texts = [
        "a" * 200_001,
        "=" * 999,
        " " * 5000 + "x",
        "ab" * 33,
        "aaa aaaaa",
    ]
    vocab_text = "\n".join(token.decode(errors="ignore") for token in ranks)
    rows = make_edge_case_documents(*long_words, *repetitive_texts, vocab_text)

    bpe = ByteBpe(ranks)
    encode = make_tiktoken_encoder(ranks).encode_ordinary
    actual = (
        bpe.encode(documents(spark, rows))
        .select("doc_id", "ids", bpe.decode("ids").alias("text"))
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (i, encode(t or ""), (t or "").encode()) for i, t in rows
    )


def test_empty_input_and_unknown_token_ids(spark):
    bpe = ByteBpe({bytes([byte]): byte for byte in range(256)} | {b"ab": 256})
    assert bpe.encode(documents(spark, [])).count() == 0
    assert (
        spark.range(1)
        .select(bpe.decode(F.lit([256, 0xFF, 0])).alias("bytes"))
        .first()[0]
        == b"ab\xff\x00"
    )
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        spark.range(1).select(bpe.decode(F.lit([257]))).collect()


def test_round_trip_job_returns_digests_for_all_documents(spark, sample_dir):
    encode = make_tiktoken_encoder(
        read_ranks(resolve_tokenizer_path(jobs.BPE_RANKS_FILE))
    ).encode_ordinary

    def build_expected_row(doc):
        ids = np.array(encode(doc["text"]), "<u4")
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, doc["text"].encode())),
        )

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert sort_rows(jobs.bpe_round_trip(spark, sample_dir).collect()) == sort_rows(
        map(build_expected_row, docs)
    )
