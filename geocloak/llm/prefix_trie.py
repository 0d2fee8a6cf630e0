"""Build a trie of shared conversation prefixes to measure the savings from prefix sharing in training or serving.

Conversations are inserted into z-fast tries in batches:

1. The first batch is a bounded-size sample. Its trie, the *top trie*, is sent to every task.
2. Each distinct conversation finds its exit point from the top trie by fat binary search.
3. Conversations with the same exit point and next turn form a *branch*, which one task inserts as a batch.
   Branches are small, since a large one would likely have had one of its conversations sampled.
4. Branch totals are added to the top trie, and the edges of all tries are expanded to one node per turn.

Long conversations are split into segments. Later segments are inserted into a second trie in the same way, and its
subtrees are then attached at the nodes where the preceding segments end (*attachment nodes*, column `joint`).

Sampling and segmentation only affect how the work is partitioned, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geocloak.functions.randomness import random_fraction
from geocloak.llm.conversation_paths import (
    ROOT_PATH,
    MAX_BATCH_ROWS,
    SEGMENT_KEYS,
    build_conversation_paths,
    slice_batches,
)
from geocloak.llm.tables import join_narrow, saved
from geocloak.llm.z_fast_trie import Node, Path, SubtreeTotals, ZFastTrie

# Approximate limit on the turns in the top trie. Segments longer than 1/16 of this limit are never sampled.
MAX_CROWN_TURNS = 1 << 20
SEGMENT_TURNS = 1 << 8

_STEP = pa.struct(
    {"node_id": pa.binary(), "parent_id": pa.binary(), "words_from_here": pa.int64()}
)
_TOTALS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_PLACE = ("exit_node", "segment", "top", "bottom", "parent_conv_id")
_EDGES = pa.schema(
    {"steps": pa.list_(_STEP)} | dict.fromkeys((*_PLACE, *_TOTALS), pa.int64())
)
_SAVED_FROM_TOP = "saved_tokens + (n_convs - 1) * steps[0].words_from_here"


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie. `edges` holds the compacted trie, and `ends` maps each `conv_id` to its terminal `node_id`."""

    edges: DataFrame
    ends: DataFrame

    def nodes(self) -> DataFrame:
        """Return one row per distinct prefix of turns, including the root (the empty prefix).

        `n_convs` counts the conversations that start with the node's prefix, and `conv_id` is their smallest id.
        `n_leaves` counts the leaves in the node's subtree, which includes the node itself. `saved_tokens` counts the
        words saved in that subtree if each node's last turn is processed once instead of once per conversation. The
        other columns are `depth`, `n_children`, `node_id`, and `parent_conv_id` and `parent_id` (null for the root).
        """
        return self.edges.select(
            "*", F.posexplode("steps").alias("place", "step")
        ).selectExpr(
            "conv_id",
            "top + place + 1 AS depth",
            "if(place = 0, parent_conv_id, conv_id) AS parent_conv_id",
            "n_convs",
            "if(top + place + 1 = bottom, n_children, 1) AS n_children",
            "greatest(n_leaves, 1) AS n_leaves",
            "saved_tokens + (n_convs - 1) * step.words_from_here AS saved_tokens",
            "step.node_id",
            "step.parent_id",
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build the trie of `turns` (`conv_id`, `turn`, `role`, `text`). `conversations` may add `conv_id`s with no turns.

    Turns are compared by 128-bit hashes of their role and full text. Null roles and texts are treated as empty, and
    words are delimited by ASCII whitespace. A null `turn` sorts first, ties on `turn` are broken by hash, and a
    duplicate row counts as an additional turn. Rows with a null `conv_id` are dropped. If there are no
    conversations, the trie has no nodes, not even a root. Extra columns are ignored, regardless of their names.

    Text is never shuffled. Conversations can be any length, as they are shuffled in segments of a few bytes per turn.
    """
    paths = saved(build_conversation_paths(turns, conversations, segment_turns))
    edges = _insert(paths.where("segment = 0"))
    later_paths = paths.where("segment > 0")
    if later_paths.isEmpty():
        return PrefixTrie(edges.drop("segment"), paths.select("conv_id", "node_id"))
    non_final_segments = later_paths.selectExpr("conv_id", "segment - 1 AS segment")
    ends = join_narrow(paths, non_final_segments, SEGMENT_KEYS, "anti").select(
        "conv_id", "node_id"
    )
    return PrefixTrie(
        _attach_later_segments(
            edges, _insert(later_paths).where("bottom > 0"), paths, segment_turns
        ),
        ends,
    )


def _insert(paths: DataFrame) -> DataFrame:
    """Build a trie from `paths`, which must already be materialized, and return its edges."""
    top_trie = ZFastTrie(ROOT_PATH)
    for row in _sample_seed_paths(paths).toArrow().to_pylist():
        top_trie.insert(_path(row))

    located_paths = saved(_locate_exit_points(_deduplicate_paths(paths), top_trie))
    branch_paths = (
        located_paths.where("branch IS NOT NULL")
        .repartition("branch")
        .sortWithinPartitions("branch")
    )
    branch_edges = saved(
        branch_paths.mapInArrow(_insert_branches, from_arrow_schema(_EDGES))
    )

    for exit_node, depth, *totals in _aggregate_exit_totals(
        located_paths, branch_edges
    ).collect():
        top_trie.insert(top_trie.nodes[exit_node].path.up_to(depth)).totals.add(
            SubtreeTotals(*totals)
        )
    top_edges = paths.sparkSession.createDataFrame(
        pa.Table.from_pylist(_top_trie_edges(top_trie), _EDGES)
    )
    parents = top_edges.selectExpr(
        "element_at(steps, -1).node_id AS exit_id", "conv_id AS exit_conv_id"
    )
    lower_edges = branch_edges.join(
        F.broadcast(parents), F.expr("steps[0].parent_id = exit_id"), "left"
    )
    lower_edges = lower_edges.withColumn(
        "parent_conv_id", F.coalesce("exit_conv_id", "parent_conv_id")
    )
    return top_edges.union(lower_edges.select(top_edges.columns)).drop("exit_node")


def _attach_later_segments(
    first_edges: DataFrame, later_edges: DataFrame, paths: DataFrame, segment_turns: int
) -> DataFrame:
    """Connect `later_edges` to their attachment nodes and add their totals to all ancestor edges."""
    attachment_lookup = paths.selectExpr(
        "conv_id", "segment + 1 AS segment", "0L AS top", "node_id AS joint"
    )
    later_edges = saved(
        later_edges.join(attachment_lookup, [*SEGMENT_KEYS, "top"], "left")
    )
    agg_exprs = (
        "min(conv_id) AS conv_id",
        "min(segment) - 1 AS segment",
        "count(*) AS children",
        "sum(greatest(n_leaves, 1)) - 1 AS leaves",
        f"sum({_SAVED_FROM_TOP}) AS saved",
    )
    attachments = saved(
        later_edges.where("top = 0").groupBy("joint").agg(*map(F.expr, agg_exprs))
    )

    attachment_convs = join_narrow(
        paths.selectExpr("conv_id", "node_id AS joint"), attachments, "joint", "semi"
    )
    parents = saved(
        attachment_convs.groupBy("joint").agg(F.min("conv_id").alias("joint_conv_id"))
    )
    first_step = F.col("steps")[0].withField("parent_id", F.col("joint"))
    steps = F.array_prepend(F.slice("steps", 2, F.size("steps")), first_step)
    attached_edges = join_narrow(later_edges.where("top = 0"), parents, "joint")
    attached_edges = attached_edges.withColumns(
        {"steps": steps, "parent_conv_id": F.col("joint_conv_id")}
    )
    edges = first_edges.union(attached_edges.select(first_edges.columns)).union(
        later_edges.where("top > 0").select(first_edges.columns)
    )

    edges = edges.withColumn("joint", F.element_at("steps", -1)["node_id"])
    edges = edges.join(
        _aggregate_subtree_totals(attachments, paths), "joint", "left"
    ).join(attachments.select("joint", "children"), "joint", "left")
    merged_exprs = {
        "top": f"top + segment * {segment_turns:d}",
        "bottom": f"bottom + segment * {segment_turns:d}",
        "n_children": "coalesce(children, n_children)",
        "n_leaves": "greatest(n_leaves, 1) + coalesce(leaves, 0)",
        "saved_tokens": "saved_tokens + coalesce(saved, 0)",
    }
    return edges.selectExpr(
        *(
            f"{merged_exprs.get(name, name)} AS {name}"
            for name in first_edges.drop("segment").columns
        )
    )


def _aggregate_subtree_totals(attachments: DataFrame, paths: DataFrame) -> DataFrame:
    """Sum the `leaves` and `saved` words that each node gains from all attachment nodes in its subtree.

    Each attachment node is assigned to one representative conversation, and contributes to every node on that
    conversation's path up to the attachment node.
    """
    representative_paths = join_narrow(paths, attachments, "conv_id", "semi")
    reverse_window = Window.partitionBy("conv_id").orderBy(F.desc("segment"))
    suffix_sums = (
        F.sum(name).over(reverse_window).alias(name) for name in ("leaves", "saved")
    )
    segment_totals = (
        representative_paths.select(SEGMENT_KEYS)
        .join(attachments, SEGMENT_KEYS, "left")
        .select(*SEGMENT_KEYS, *suffix_sums)
    )
    paths_with_totals = representative_paths.join(
        segment_totals.where("leaves != 0 OR saved != 0"), SEGMENT_KEYS
    )
    nodes = paths_with_totals.select(
        F.explode("prefixes").alias("joint"), "segment", "leaves", "saved"
    )
    nodes = nodes.where(
        (F.col("segment") == 0) | (F.col("joint") != ROOT_PATH.prefixes[0])
    )
    return nodes.groupBy("joint").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )


def _path(row: dict) -> Path:
    return Path(*(row[name] for name in Path._fields))


def _deduplicate_paths(paths: DataFrame) -> DataFrame:
    path_cols = (F.first(name).alias(name) for name in Path._fields)
    return paths.groupBy("node_id").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *path_cols
    )


def _sample_seed_paths(paths: DataFrame) -> DataFrame:
    """Sample about sqrt(n) of the n conversations, which balances the sizes of the top trie and largest branches."""
    n_convs, n_turns = paths.agg(F.count("*"), F.sum(F.size("prefixes"))).first()
    sample_rate = (
        min(1 / math.sqrt(n_convs), MAX_CROWN_TURNS / n_turns) if n_convs else 0.0
    )
    within_size_limit = F.size("prefixes") <= MAX_CROWN_TURNS // 16
    return _deduplicate_paths(
        paths.where(
            within_size_limit & (random_fraction("crown", 0, "node_id") < sample_rate)
        )
    )


def _locate_exit_points(paths: DataFrame, top_trie: ZFastTrie) -> DataFrame:
    """Add `exit_node`, `exit_depth` and `branch`, the next prefix (null if the path ends at its exit point)."""

    @F.arrow_udf("array<bigint>")
    def find_exit_point(prefixes: pa.Array) -> pa.Array:
        return pa.array(
            (top_trie.locate(path_prefixes.as_py()) for path_prefixes in prefixes),
            pa.list_(pa.int64()),
        )

    with_exit_points = paths.withColumn("found", find_exit_point("prefixes"))
    return with_exit_points.selectExpr(
        *paths.columns,
        "found[0] AS exit_node",
        "found[1] AS exit_depth",
        "get(prefixes, int(found[1]) + 1) AS branch",
    )


def _insert_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one trie per branch, one at a time, and emit its edges. Rows must be sorted by branch."""

    def iter_edges() -> Iterator[dict]:
        stream = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        for _, rows in groupby(stream, itemgetter("branch")):
            trie = None
            for row in rows:
                path = _path(row)
                trie = trie or ZFastTrie(path.up_to(row["exit_depth"]))
                trie.insert(path).totals.add(
                    SubtreeTotals(row["conv_id"], row["n_convs"])
                )
            trie.add_up()
            for node in trie.nodes[1:]:
                yield _edge_to_record(trie, node) | {
                    "exit_node": None if node.parent else row["exit_node"]
                }

    return (
        pa.RecordBatch.from_pylist(records, _EDGES)
        for records in batched(iter_edges(), MAX_BATCH_ROWS)
    )


def _aggregate_exit_totals(
    located_paths: DataFrame, branch_edges: DataFrame
) -> DataFrame:
    """Aggregate the paths that end or branch at each exit point. Returns at most one row per turn in the top trie."""
    branch_totals = branch_edges.where("exit_node IS NOT NULL").selectExpr(
        "exit_node",
        "top AS exit_depth",
        "conv_id",
        "n_convs",
        "1 AS n_children",
        "greatest(n_leaves, 1) AS n_leaves",
        f"{_SAVED_FROM_TOP} AS saved_tokens",
    )
    terminal_totals = located_paths.where("branch IS NULL").selectExpr(
        "exit_node", "exit_depth", "conv_id", "n_convs", "0", "0", "0"
    )
    return (
        branch_totals.union(terminal_totals)
        .groupBy("exit_node", "exit_depth")
        .agg(F.min("conv_id"), *map(F.sum, _TOTALS[1:]))
    )


def _top_trie_edges(top_trie: ZFastTrie) -> list[dict]:
    """Return the top trie's edge records, including a synthetic edge that ends at the root."""
    top_trie.add_up()
    root_step = {"node_id": ROOT_PATH.prefixes[0], "words_from_here": 0}
    root_edge = vars(top_trie.nodes[0].totals) | {
        "segment": 0,
        "top": -1,
        "bottom": 0,
        "steps": [root_step],
    }
    return (
        [root_edge, *(_edge_to_record(top_trie, node) for node in top_trie.nodes[1:])]
        if root_edge["n_convs"]
        else []
    )


def _edge_to_record(trie: ZFastTrie, node: Node) -> dict:
    prefixes, words, segment = node.path
    steps = [
        {
            "node_id": prefixes[depth + 1],
            "parent_id": prefixes[depth],
            "words_from_here": words[node.bottom] - words[depth],
        }
        for depth in range(node.top, node.bottom)
    ]
    position = {
        "top": node.top,
        "bottom": node.bottom,
        "parent_conv_id": trie.nodes[node.parent].totals.conv_id,
    }
    return vars(node.totals) | position | {"segment": segment, "steps": steps}
