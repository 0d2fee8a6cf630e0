"""Check the deterministic corpus jobs against their brute-force reference SQL."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geocloak.llm import jobs
from tests.compare import assert_tables_equal, run_sql, get_reference_sql
from tests.llm.made_up import make_edge_case_documents, generate_text


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory) -> str:
    """Write synthetic tables with chained near-duplicate texts, tied and invalid vectors, and tied chat turns."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(0)
    words = generate_text(1, 200).split()
    ids, texts = zip(
        *make_edge_case_documents(
            *(" ".join(words[start : start + 100]) for start in (0, 10, 20, 30, 60))
        )
    )
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )

    vectors = [(vec_id, rng.choices([-0.3, 0.0, 0.7], k=3)) for vec_id in range(120)]
    vectors += [
        vectors[0],
        (None, [9.0] * 3),
        (150, None),
        (200, [1.0, None, 1.0]),
        (250, [float("nan")] * 3),
    ]
    ids, components = zip(*vectors)
    embedding = pa.array(components, pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": embedding}),
        data_dir / "embeddings.parquet",
    )

    pq.write_table(
        pa.table({"text": [generate_text(2, 300), None]}),
        data_dir / "benchmark.parquet",
    )
    column_values = {
        "conv_id": range(40),
        "turn": [None, 0, 1, 2],
        "role": ["user", None],
        "text": ["a b", "", None],
    }
    turns = pa.table(
        {name: rng.choices(values, k=150) for name, values in column_values.items()}
    )
    pq.write_table(turns, data_dir / "conversations.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "made_up_dir"])
@pytest.mark.parametrize(
    "job",
    [
        jobs.best_inner_products,
        jobs.text_near_duplicates,
        jobs.resampled_documents,
        jobs.conversation_prefixes,
    ],
)
def test_job_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_tables_equal(job(spark, data_dir), run_sql(get_reference_sql(job), data_dir))
