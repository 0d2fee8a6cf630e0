from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from geocloak.llm import jobs, tables
from geocloak.llm.tables import read_corpus_table, saved
from geocloak.llm.vocabularies import ID_TYPE, resolve_tokenizer_path
from geocloak.sources.scratch import get_shared_folder
from tests.llm.made_up import documents


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    labeled_docs = read_corpus_table(spark, sample_dir, "documents").join(
        labels, "doc_id"
    )
    english_docs = labeled_docs.filter(
        "lang = 'en' AND quality = 1 AND length(text) > 2000"
    ).orderBy("doc_id")
    (first,), (second,), (third,) = (
        english_docs.filter("toxic = 0").select("text").take(3)
    )
    toxic_text = english_docs.filter("toxic = 1").first().text
    # The spam text and the password are synthetic test data.
    rows = [
        (1, first),
        (2, first + " more"),
        (3, toxic_text),
        (4, "spam " * 200),
        (5, None),
        (6, ""),
    ]
    rows += [(7, second + " password=tiger99"), (8, third), (8, third)]
    docs, ids_by_stage = (
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long")),
        [],
    )
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [
        [1, 2, 4, 5, 6, 7, 8, 8],
        [1, 2, 7, 8, 8],
        [1, 7, 8],
        [1, 7, 8],
    ]
    assert docs.filter("n_chars != length(text)").isEmpty()

    segments = (
        corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
        .filter("doc_id = 7")
        .orderBy("start")
        .collect()
    )
    *token_ids, last_token_id = np.frombuffer(
        b"".join(segment.ids for segment in segments), ID_TYPE
    ).tolist()
    assert last_token_id == jobs.EOS_TOKEN_ID
    assert (
        Tokenizer.from_file(resolve_tokenizer_path(jobs.BPE_TOKENIZER_FILE)).decode(
            token_ids
        )
        == second + " [REDACTED]"
    )


def test_run_handles_edge_cases_and_leaves_no_credentials_in_scratch(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    clean_rows = (
        docs.join(labels, "doc_id")
        .filter("lang = 'en' AND quality = 1 AND toxic = 0")
        .orderBy("doc_id")
        .collect()
    )
    # The password is synthetic test data.
    long_text = " ".join(row.text for row in clean_rows) + " password=tiger99"
    null_id_text = f"{clean_rows[0].text} {clean_rows[1].text}"
    extra_docs = documents(
        spark, [(10**9, long_text), (None, null_id_text), (10**9 + 1, None)]
    ).select("doc_id", "text")
    docs.unionByName(extra_docs, allowMissingColumns=True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    scratch_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_files = set(scratch_dir.glob("*/*.parquet"))
    token_counts = dict(
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert (
        600 < len(token_counts) < 900
        and token_counts[10**9] > 50_000
        and None in token_counts
        and 10**9 + 1 not in token_counts
    )
    assert not any(
        "text" in pq.read_schema(file).names
        for file in set(scratch_dir.glob("*/*.parquet")) - existing_files
    )


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
