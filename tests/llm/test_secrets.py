import hashlib
import random
import re

import pyarrow.parquet as pq

from geocloak.llm import jobs
from geocloak.llm.secrets import (
    COMPLEMENTARY_ROLES,
    ALL_PATTERNS,
    STRONG_KINDS,
    redact_secrets,
    scan_secrets,
)
from tests.llm.made_up import documents, sort_rows, make_edge_case_documents

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "X7" * 8
HIGH_ENTROPY_TOKEN = "Zm9vYmFyMTIzNDU2Nzg5MHF3ZXJ0eQ"
FRAGMENTS = [
    *(
        FAKE_ACCESS_KEY,
        HIGH_ENTROPY_TOKEN,
        "AKIASHORT",
        "0f" * 12,
        "0f" * 11,
        f'TOKEN = "{"ab" * 20}"',
        f"api_key:{FAKE_ACCESS_KEY}",
    ),
    *(
        "token=token:abcdefg",
        "ſecret=abcdefg",
        "pwd: tiger",
        "password=abc",
        "user=sam",
        "host = db.example.org:5432",
    ),
    *(
        "https://example.org/a",
        "db://sam:tiger@example.org",
        "\n\n",
        "\n[other]\n",
        "\n",
        "😀 é",
        "x" * 45,
    ),
]
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_strong_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_spans(text, max_distance):
    roles = {kind.name: kind.role for kind in ALL_PATTERNS}
    strong_spans = find_strong_spans(text)
    weak_spans = [
        (k.name, *m.span())
        for k in ALL_PATTERNS[len(STRONG_KINDS) :]
        for m in re.finditer(k.pattern, text, re.A)
    ]
    scope_ends = [match.start() for match in re.finditer(r"\n[ \t\r]*(?=[\n\[])", text)]

    def is_linked(a, b):
        same_scope = all((end < a[1]) == (end < b[1]) for end in scope_ends)
        return (
            roles[b[0]] in COMPLEMENTARY_ROLES[roles[a[0]]]
            and max(a[1] - b[2], b[1] - a[2]) <= max_distance
            and same_scope
        )

    linked_spans = [
        a for a in weak_spans if any(is_linked(a, b) for b in strong_spans + weak_spans)
    ]
    return sorted(strong_spans + linked_spans, key=lambda span: span[1])


def test_spans_match_brute_force_pairwise_linking(spark):
    rng = random.Random(0)
    random_texts = [
        " ".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(300)
    ]
    rows = [
        *make_edge_case_documents(*random_texts, "é token=abcdef " * 20_000),
        (None, FAKE_ACCESS_KEY),
        (None, FAKE_ACCESS_KEY),
        (5, FAKE_ACCESS_KEY),
    ]
    actual = scan_secrets(documents(spark, rows), reach=30).collect()
    expected = [(doc_id, brute_force_spans(text or "", 30)) for doc_id, text in rows]
    assert sort_rows(
        (row.doc_id, [span[:3] for span in row.spans]) for row in actual
    ) == sort_rows(expected)
    assert {span[0] for _, spans in expected for span in spans} == {
        kind.name for kind in ALL_PATTERNS
    }


def test_redaction_masks_only_complete_credentials(spark):
    expected_redactions = {
        f"é {FAKE_ACCESS_KEY} and {HIGH_ENTROPY_TOKEN} 😀": "é # and # 😀",
        f'token = "{"ab" * 20}" ok': '#" ok',
        "user=sam\npwd=tiger\n\nuser=kim": "#\n#\n\nuser=kim",
    }
    rows = make_edge_case_documents(
        *expected_redactions,
        *expected_redactions,
        HIGH_ENTROPY_TOKEN,
        "user=sam at https://example.org",
        "pwd=tiger",
    )
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(doc_id, expected_redactions.get(text, text)) for doc_id, text in rows]
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(documents(spark, [])).count()
        == redact_secrets(documents(spark, [])).count()
        == 0
    )


def test_job_counts_and_hashes_strong_spans(spark, sample_dir):
    def build_expected_row(doc):
        spans = find_strong_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in STRONG_PATTERNS]
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    actual = jobs.secret_spans(spark, sample_dir).drop("spans").collect()
    assert sort_rows(actual) == sort_rows(map(build_expected_row, docs))
