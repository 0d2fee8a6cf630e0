"""Tests for the conversation prefix trie. All chat turns are synthetic test data."""

import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geocloak.llm import digests, prefix_trie
from geocloak.llm.conversation_paths import build_conversation_paths
from geocloak.llm.jobs import prefix_report
from geocloak.llm.prefix_trie import build_prefix_trie
from geocloak.llm.z_fast_trie import Path, ZFastTrie, two_fattest
from tests.llm.made_up import EDGE_CASE_TEXTS, sort_rows, generate_text, table


def make_turns_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def reference_report(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Build the expected report by listing the conversations for every prefix and aggregating each subtree."""
    conv_ids_by_prefix = defaultdict(list)
    subtrees = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    for node in conv_ids_by_prefix:
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    return sort_rows(
        (
            ids[0],
            len(node),
            conv_ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            sum(len(other) == len(node) + 1 for other in subtrees[node]),
            sum(len(subtrees[other]) == 1 for other in subtrees[node]),
            sum(
                (len(conv_ids_by_prefix[other]) - 1)
                * len(other[-1][1].encode().split())
                for other in subtrees[node]
                if other
            ),
            hashlib.sha256(
                ",".join(
                    str(i) for i in ids if len(conversations[i]) == len(node)
                ).encode()
            ).hexdigest(),
        )
        for node, ids in conv_ids_by_prefix.items()
    )


def make_trie_path(word: str) -> Path:
    return Path(
        [word[:depth].encode() for depth in range(len(word) + 1)],
        list(range(len(word) + 1)),
    )


@given(st.integers(0, 300), st.integers(1, 300))
def test_two_fattest_number_has_most_trailing_zeros(low, width):
    assert two_fattest(low, low + width) == max(
        range(low + 1, low + width + 1), key=lambda n: n & -n
    )


@given(
    st.lists(
        st.builds(
            lambda n, suffix: "a" * n + suffix,
            st.integers(0, 40),
            st.text("ab", max_size=9),
        )
    )
)
def test_locate_finds_longest_common_prefix(words):
    trie = ZFastTrie(make_trie_path(""))
    for n, word in enumerate(words):
        node_index, depth = trie.locate(make_trie_path(word).prefixes)
        assert depth == max(
            (len(commonprefix([word, other])) for other in words[:n]), default=0
        )
        assert (
            depth == 0
            or trie.nodes[node_index].top < depth <= trie.nodes[node_index].bottom
        )
        assert trie.insert(make_trie_path(word)).bottom == len(word)
    assert len(trie.nodes) <= 2 * len(words) + 1


def test_locate_reads_logarithmic_number_of_prefixes_on_deep_path():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    trie = ZFastTrie(make_trie_path(""))
    prefixes = ReadCountingList(make_trie_path("a" * 1000 + "c").prefixes)
    for n in range(1024):
        trie.insert(make_trie_path("a" * n + "b"))
    assert trie.locate(prefixes)[1] == 1000 and prefixes.reads <= 13


@pytest.mark.parametrize(
    ("crown_turns", "segment_turns"), [(1 << 20, 256), (0, 256), (1 << 20, 3)]
)
def test_nodes_match_brute_force(
    spark, many_partitions, monkeypatch, crown_turns, segment_turns
):
    monkeypatch.setattr(prefix_trie, "MAX_CROWN_TURNS", crown_turns)
    monkeypatch.setattr(digests, "STRETCH_BITS", 3)
    rng = random.Random(0)
    long_turn = ("user", generate_text(0, 60_000))
    common_turns = [
        ("user", "hello there"),
        ("assistant", "hello there"),
        ("use", "rhello there"),
    ]
    conversations = {
        n: rng.choices(common_turns, [6, 2, 1], k=rng.randrange(9))
        for n in range(-50, 350)
    }
    conversations |= {
        400 + n: [(None, text), ("", text or None)]
        for n, text in enumerate(2 * EDGE_CASE_TEXTS)
    }
    conversations |= {
        500 + n: [("user", f"step {step}") for step in range(7 * n)] for n in range(30)
    }
    conversations |= {
        600: [long_turn],
        2**40: [long_turn, long_turn],
    } | dict.fromkeys(range(700, 1000), common_turns)
    rows = [
        (i, turn_index or None, *turn)
        for i, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    ids_df = table(spark, [(i,) for i in [*conversations, None]], conv_id=pa.int64())

    turns_df = make_turns_df(
        spark, [*rng.sample(rows, len(rows)), (None, 0, "user", "nobody's")]
    )
    trie = build_prefix_trie(turns_df, ids_df, segment_turns)
    assert sort_rows(prefix_report(trie).collect()) == reference_report(conversations)
    nodes = {row.node_id: row for row in trie.nodes().collect()}
    assert all(
        nodes[row.parent_id].depth == row.depth - 1
        for row in nodes.values()
        if row.depth
    )
    assert trie.edges.count() < len(nodes) * 0.7


def test_tied_turns_sort_deterministically_and_duplicate_rows_are_kept(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ] + [(2, 1, "", "c")] * 2
    nodes_df = build_prefix_trie(make_turns_df(spark, rows)).nodes()
    assert sorted(nodes_df.select("depth", "n_convs").collect()) == [
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 1),
    ]


def test_common_first_turn_does_not_cause_partition_skew(spark, many_partitions):
    text_expr = "if(turn = 0, 'hello', string(id)) AS text"
    turns_df = spark.range(4000).selectExpr("id", "explode(array(0, 1)) AS turn")
    edges_df = build_prefix_trie(
        turns_df.selectExpr("id AS conv_id", "turn", "'user' AS role", text_expr)
    ).edges
    edges_per_task = [
        spark.read.parquet(file).count() for file in edges_df.inputFiles()
    ]
    assert sum(edges_per_task) > 3800 and max(edges_per_task) < 2 * 4000 / 8


def test_long_conversation_is_split_across_partitions_and_shares_prefix(
    spark, many_partitions
):
    long_df = spark.range(30_000).selectExpr(
        "7 AS conv_id", "0 AS turn", "'user' AS role", "'said again' AS text"
    )
    forked_df = (
        long_df.limit(1000)
        .withColumn("conv_id", F.lit(5))
        .union(spark.sql("SELECT 5, 1, 'user', 'enough'"))
    )
    paths_df = build_conversation_paths(long_df, None, 256).selectExpr(
        "spark_partition_id() AS task", "size(prefixes) - 1 AS n"
    )
    turns_per_task = [n for _, n in paths_df.groupBy("task").sum("n").collect()]
    assert sum(turns_per_task) == 30_000 and max(turns_per_task) < 30_000 / 3

    nodes_df = (
        build_prefix_trie(long_df.union(forked_df)).nodes().drop("node_id", "parent_id")
    )
    shared_nodes = [
        (5, depth, 5, 2, 1 + (depth == 1000), 2, 2 * (1001 - depth))
        for depth in range(1, 1001)
    ]
    unshared_nodes = [
        (7, depth, 5 if depth == 1001 else 7, 1, int(depth < 30_000), 1, 0)
        for depth in range(1001, 30_001)
    ]
    expected = [
        (5, 0, None, 2, 1, 2, 2000),
        *shared_nodes,
        (5, 1001, 5, 1, 0, 1, 0),
        *unshared_nodes,
    ]
    assert sort_rows(nodes_df.collect()) == sort_rows(expected)


def test_empty_input_returns_no_nodes(spark):
    assert prefix_report(build_prefix_trie(make_turns_df(spark, []))).count() == 0
