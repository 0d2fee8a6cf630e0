import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geocloak.llm import jaccard_join, jobs, tables
from geocloak.llm.arrays import RaggedArray
from geocloak.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from geocloak.llm.parity_sketches import (
    SimilarityConfig,
    cluster_sketches,
    compute_folded_sketches,
    link_sets,
    compute_foldable_sketches,
    compute_segment_keys,
    compute_shingle_sets,
)
from tests.llm.graphs import find_connected_components
from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_groups(rows, similarity=SimilarityConfig()):
    sets = [(doc_id, shingles(text, similarity.words)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in sets
            if shingle_set and doc_id is not None
        ],
        2,
    )
    overlaps = ((i, j, len(a & b), len(a) + len(b)) for (i, a), (j, b) in pairs)
    group_ids = find_connected_components(
        (i, j)
        for i, j, overlap, size_sum in overlaps
        if 100 * overlap >= similarity.percent * (size_sum - overlap)
    )
    return [
        (doc_id, len(shingle_set), group_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in sets
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_number_sequence(start, stop):
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=45)]
)
def test_groups_match_brute_force(
    spark, small_limits, many_partitions, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard_join, "SMALL_BLOCK", 600)
    monkeypatch.setattr(jaccard_join, "LARGE_BLOCK", 3000)
    near_duplicates = [
        apply_random_edits(generate_text(1, 150), seed, seed % 9) for seed in range(200)
    ]
    shared_prefix = [
        f"{generate_text(2, 90)} {generate_text(100 + n, n)}" for n in range(60)
    ]
    across_bands = [generate_text(3, n) for n in (196, 260, 345, 459, 610, 900)]
    chain = [
        make_number_sequence(10_000 + shift, 10_100 + shift)
        for shift in range(0, 200, 12)
    ]
    at_threshold = [
        make_number_sequence(*span)
        for span in ((0, 7), (0, 8), (100, 179), (100, 204), (300, 378), (300, 404))
    ]
    short = [
        "a b",
        "A\tB",
        "b a",
        "É b",
        "é b",
        "a b c d e",
        "a b c d",
        "z " * 9,
        "z " * 99,
    ]
    very_long = apply_random_edits(generate_text(0, 60_000), 0, 900)
    rows = make_edge_case_documents(
        *near_duplicates,
        *shared_prefix,
        *across_bands,
        *chain,
        *at_threshold,
        *short,
        very_long,
        "no id",
    )
    actual = group_near_duplicates(documents(spark, rows), similarity).collect()
    assert sort_rows(actual) == sort_rows(brute_force_groups(rows, similarity))


def test_shuffle_replication_stays_low_for_texts_with_common_passages(
    spark, monkeypatch
):
    rng = random.Random(0)
    passages = [generate_text(n, 50) for n in range(60)]
    shuffled_counts = []
    original_compare = jaccard_join._compare
    texts = [" ".join(rng.sample(passages, 5)) for _ in range(600)]
    rows = list(
        enumerate(
            texts
            + [
                apply_random_edits(text, seed, 3 + seed % 8)
                for seed, text in enumerate(texts[:80])
            ]
        )
    )

    def count_and_compare(sets, assignments, similarity):
        shuffled_counts.append(assignments.count())
        return original_compare(sets, assignments, similarity)

    monkeypatch.setattr(jaccard_join, "_compare", count_and_compare)
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    assert sort_rows(
        group_near_duplicates(documents(spark, rows)).collect()
    ) == sort_rows(brute_force_groups(rows))
    assert sum(shuffled_counts) < 1.5 * len(rows)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(1, 140), st.integers(0, 1)),
        min_size=1,
        max_size=12,
    )
)
def test_mixed_width_sketches_have_no_false_negatives(spans):
    similarity = SimilarityConfig(1, 60)
    sides = np.array([side for *_, side in spans])
    labels = np.arange(len(spans))
    sets = compute_shingle_sets(
        pa.array(
            [make_number_sequence(start, start + length) for start, length, _ in spans]
        ),
        1,
    )
    merged = link_sets(sets, sides, labels, similarity)
    clusters = cluster_sketches(
        compute_foldable_sketches(sets), sets.lengths, sides, labels, similarity
    )
    assert (clusters[merged] == clusters).all()


def test_job_matches_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_groups(list(zip(docs["doc_id"], docs["text"])))
    assert sort_rows(
        jobs.text_near_duplicates(spark, sample_dir).collect()
    ) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 0, 1)),
        (9, text),
        (4, other_text),
        (4, other_text),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        [(2,), (4,), (5,), (6,), (None,)]
    )


@settings(deadline=None)
@given(st.integers(1, 700), st.floats(0, 1), st.integers(0, 10**6))
def test_sets_at_threshold_share_required_number_of_keys(overlap, left_fraction, start):
    n_left_only = int(left_fraction * (overlap // 3))
    texts = [
        make_number_sequence(start - n_left_only, start + overlap),
        make_number_sequence(start, start + overlap + overlap // 3 - n_left_only),
    ]
    sets = compute_shingle_sets(pa.array(texts), 1)
    sketches = compute_segment_keys(sets, SimilarityConfig(words=1))
    left, right = (np.flatnonzero(sketches.set_rows == side) for side in (0, 1))
    shared_key_counts = {
        (a, b): len(np.intersect1d(sketches.keys[a], sketches.keys[b]))
        for a in left
        for b in right
    }
    assert any(
        n >= sketches.needed[[a, b]].max() for (a, b), n in shared_key_counts.items()
    )
    assert (
        np.bitwise_count(np.bitwise_xor(*compute_folded_sketches(sets, 3))).sum()
        <= overlap // 3
    )


def test_sets_matching_only_in_empty_segments_share_a_key():
    single_segment_sets = RaggedArray.of_lengths(
        np.array([1, 2, 4, 1, 2, 4, 8], np.uint64), [3, 4]
    )
    keys = compute_segment_keys(single_segment_sets, SimilarityConfig()).keys
    assert len(np.intersect1d(keys[0], keys[1])) == 1
