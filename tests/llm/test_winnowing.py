import random
import re
from functools import reduce
from operator import xor

import pytest
import xxhash
from pyspark.sql import functions as F

from geocloak.llm import jobs
from geocloak.llm.winnowing import (
    WinnowingConfig,
    as_text,
    find_shared_fingerprints,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

WORD_PATTERN = re.compile(r"[!-\u0DFF]{1,32}|\S", re.ASCII)


def reference_fingerprints(
    text: str | None, winnowing: WinnowingConfig = WinnowingConfig()
) -> list[tuple[int, int]]:
    """Compute fingerprints by brute force, hashing each k-gram from scratch and scanning every window."""
    k, w = winnowing.gram_words, winnowing.window
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42)
        for word in WORD_PATTERN.findall((text or "").lower())
    ]

    def hash_kgram(pos):
        shifted = (
            word_hash << (k - 1 - i)
            for i, word_hash in enumerate(word_hashes[pos : pos + k])
        )
        return (reduce(xor, shifted) + 2**63) % 2**64 - 2**63

    hashes = [
        hash_kgram(pos)
        for pos in range(max(len(word_hashes) - k + 1, bool(word_hashes)))
    ]
    windows = (
        range(len(hashes))[start : start + w]
        for start in range(max(len(hashes) - w + 1, bool(hashes)))
    )
    selected_positions = {
        min(reversed(window), key=lambda pos: hashes[pos] >> 32) for window in windows
    }
    return [(pos, hashes[pos]) for pos in sorted(selected_positions)]


def listed(rows) -> list[tuple]:
    return sort_rows(
        (doc_id, list(map(tuple, fingerprints))) for doc_id, fingerprints in rows
    )


@pytest.mark.parametrize(
    "winnowing",
    [
        WinnowingConfig(),
        WinnowingConfig(1, 1),
        WinnowingConfig(3, 5),
        WinnowingConfig(20, 37),
    ],
)
def test_fingerprints_match_brute_force(spark, winnowing):
    varying_length_texts = (generate_text(n, n) for n in range(1, 70))
    rows = make_edge_case_documents(
        *varying_length_texts, "spam " * 100, "ab cd " * 50, "x" * 5000, "日本語" * 30
    )
    actual = fingerprint_documents(documents(spark, rows), winnowing).collect()
    assert listed(actual) == listed(
        (doc_id, reference_fingerprints(text, winnowing)) for doc_id, text in rows
    )


def test_ties_select_rightmost_position(spark):
    [(_, fingerprints)] = fingerprint_documents(
        documents(spark, [(1, "spam " * 8)]), WinnowingConfig(2, 4)
    ).collect()
    assert [fingerprint.position for fingerprint in fingerprints] == [3, 4, 5, 6]


def test_locates_guaranteed_length_passages_and_ignores_those_shorter_than_kgram(spark):
    winnowing = WinnowingConfig()
    rng = random.Random(0)
    source_words = [f"source{n}" for n in range(300)]

    def make_quoting_doc(doc_id, start, length):
        padding = [f"own{doc_id}x{n}" for n in range(rng.randrange(30))]
        return (
            doc_id,
            " ".join(
                padding + source_words[start : start + length] + padding[::-1]
            ).upper(),
        ), len(padding) - start

    quotes = [
        make_quoting_doc(1 + start, start, winnowing.guaranteed_words)
        for start in range(280)
    ]
    too_short = [
        make_quoting_doc(1000 + start, start, winnowing.gram_words - 1)[0]
        for start in range(280)
    ]
    docs_df = documents(
        spark,
        [
            (0, "\n".join(source_words)),
            (None, " ".join(source_words)),
            *dict(quotes),
            *too_short,
        ],
    )
    matches = find_shared_fingerprints(fingerprint_documents(docs_df)).collect()
    offsets = {
        (row.doc_id, row.position - row.source_position)
        for row in matches
        if row.source_id == 0
    }
    assert offsets == {(doc_id, offset) for (doc_id, _), offset in quotes}
    assert max(row.doc_id for row in matches) < 1000


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 900)
    other_text = generate_text(2, 900)
    pairs = [
        (text, f" {text.upper()}\n"),
        (text, f"{text} {other_text}"),
        (text, other_text),
        (text, ""),
        ("", None),
    ]
    fingerprint_cols = [WinnowingConfig().marks(col_name) for col_name in "ab"]
    actual = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(
            fingerprint_similarity(*fingerprint_cols), *map(as_text, fingerprint_cols)
        )
        .collect()
    )
    assert [row[0] for row in actual] == [
        1.0,
        pytest.approx(0.5, abs=0.05),
        0.0,
        0.0,
        1.0,
    ]
    assert [a == b for _, a, b in actual] == [True, False, False, False, True]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_shared_fingerprints(fingerprint_documents(documents(spark, []))).count()
        == 0
    )


def test_job_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    fingerprints_df = jobs.document_fingerprints(spark, sample_dir)
    fingerprints_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    assert fingerprints_df.where(F.size("marks") > 0).count() == 1000
