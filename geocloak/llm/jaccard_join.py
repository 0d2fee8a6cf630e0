"""Exact near-duplicate grouping, using a similarity join on the parity sketches of each text's shingle set.

1. Identical sets are deduplicated to one representative.
2. A prefilter finds the few candidate sets that share enough segment keys with others to possibly have a match.
3. Each candidate joins only on its rarest keys, with one bucket for each *leader* of those keys.
4. Candidates with the same minimum leader are compared in a chain of blocks, which connects most near duplicates.
5. Bucket members that are not yet connected are compared by sketch in tiles of bounded size. Full sets are fetched
   and compared only for those within the Hamming distance bound of another. A tile emits one edge per set.

No step introduces false negatives; see `parity_sketches` for the proof. Document pairs are never materialized as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from geocloak.llm.arrays import RaggedArray, find_run_starts, splitmix64
from geocloak.llm.parity_sketches import (
    SimilarityConfig,
    cluster_sketches,
    link_sets,
    compute_foldable_sketches,
    compute_segment_keys,
    compute_set_digests,
    compute_shingle_sets,
)
from geocloak.llm.tables import join_narrow, saved
from geocloak.llm.texts import iter_text_blocks, iter_text_slices
from geocloak.operators.components import non_spatial_connected_components
from geocloak.operators.skew import salted_join
from geocloak.session import shuffle_partitions

# Each prefilter task sorts the keys of about this many shingles.
SCREEN_SHINGLES = 1 << 22

# Block sizes in shingles. As a chain grows, it is split into more and larger blocks, from a single small block up to
# any number of large ones. Buckets always use large blocks.
SMALL_BLOCK, LARGE_BLOCK = 1 << 14, 1 << 20

# Every pair in a tile has a fixed overhead, so a set counts as at least this many shingles when sizing tiles.
_LEAST_WEIGHT = 256
_SCREEN_BYTES = 1 << 22
_PACK_TYPES = {"keys": "<u4", "doc_ids": "<i8", "sketches": "<u4"}
_BAND_BITS = 5


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs` (`doc_id`, `text`).

    Words are split on ASCII whitespace, and only A to Z are lowercased. `component_id` is the smallest id in the
    row's connected component. The similarity threshold is inclusive. Texts may have any length. Shingles are
    compared by their 64-bit hashes.

    Null or wordless text has no shingles and matches nothing. A row with a null id also matches nothing, and its
    component is null. Rows with the same id belong to the same component. Empty input gives an empty result. Extra
    columns are ignored, regardless of their names.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summaries = saved(_summarize_shingle_sets(texts, similarity))
    matchable = summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = saved(
        matchable.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"))
    )
    duplicates = salted_join(
        matchable.drop("n_shingles"), distinct_sets, "digest"
    ).filter("doc_id != first")

    # Most documents are their own representative, so anti-join against the few others to avoid shuffling the texts.
    excluded_ids = saved(
        summaries.select("doc_id").join(
            distinct_sets.selectExpr("first AS doc_id"), "doc_id", "anti"
        )
    )
    representatives = join_narrow(
        texts.dropna(subset="doc_id"), excluded_ids, "doc_id", "anti"
    )
    n_shingles = distinct_sets.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = saved(_prefilter_candidates(representatives, n_shingles, similarity))
    sets = saved(
        _build_shingle_sets(
            join_narrow(texts, candidates, "doc_id", "semi"), similarity
        )
    )

    labels = non_spatial_connected_components(
        _build_similarity_edges(sets, similarity).union(
            duplicates.select("doc_id", "first")
        )
    )
    labelled = summaries.join(
        labels.withColumnRenamed("id", "doc_id"), "doc_id", "left"
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, one is chosen deterministically. Rows with a null id are always kept.
    """
    groups = (
        group_near_duplicates(docs, similarity)
        .dropna()
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = saved(groups.filter("doc_id != component_id OR count > 1"))
    repeated_min_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique_rows = join_narrow(rows, duplicates.select("doc_id"), "doc_id", "anti")
    if repeated_min_ids.isEmpty():
        return unique_rows.select("row.*")
    repeated_rows = join_narrow(rows, repeated_min_ids, "doc_id", "semi")
    deduplicated_rows = repeated_rows.groupBy("doc_id").agg(
        F.min_by("row", F.xxhash64(F.to_json("row")))
    )
    return unique_rows.union(deduplicated_rows).select("row.*")


def _summarize_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def summarize(batches):
        for block in iter_text_blocks(batches):
            sets = compute_shingle_sets(block["text"], similarity.words)
            digests = compute_set_digests(sets).to_binary()
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": sets.lengths,
                    "digest": digests,
                }
            )

    return texts.mapInArrow(summarize, "doc_id long, n_shingles long, digest binary")


def _distinct_shingle_sets(
    block: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, RaggedArray]:
    """Return a block's ids and shingle sets, excluding empty sets and duplicate rows."""
    ids = block["doc_id"].to_numpy()
    sets = compute_shingle_sets(block["text"], similarity.words)
    _, row_idx = np.unique(sets.sums() + ids.view(np.uint64), return_index=True)
    row_idx = np.sort(row_idx[sets.lengths[row_idx] > 0])
    return ids[row_idx], sets.take(row_idx)


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def build_sets(batches):
        for block in iter_text_blocks(batches):
            ids, sets = _distinct_shingle_sets(block, similarity)
            columns = [
                ids,
                sets.lengths,
                sets.to_binary(),
                compute_foldable_sketches(sets).to_binary(),
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "shingles", "sketch"])

    return texts.mapInArrow(
        build_sets, "doc_id long, size long, shingles binary, sketch binary"
    )


def _prefilter_candidates(
    texts: DataFrame, n_shingles: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `doc_id`s that share enough keys in some band to have a match. Only false positives are possible.

    This is the only shuffle that scales with the corpus word count, so keys are truncated to 32 bits and packed.
    """
    n_shards = max(
        shuffle_partitions(texts.sparkSession), n_shingles // SCREEN_SHINGLES + 1
    )

    def shard_keys(batches):
        for block in iter_text_blocks(batches, _SCREEN_BYTES):
            ids, sets = _distinct_shingle_sets(block, similarity)
            if len(ids):
                yield _pack_keys_by_shard(ids, sets, similarity, n_shards)

    packed_keys = texts.mapInArrow(
        shard_keys, "shard int, keys binary, doc_ids binary, sketches binary"
    )
    shared_keys = packed_keys.repartitionById(n_shards, "shard").mapInArrow(
        _find_shared_keys, "doc_id long, sketch long"
    )
    shared_counts = shared_keys.groupBy("doc_id", "sketch").count()
    return (
        shared_counts.filter(F.col("count") >= F.shiftright("sketch", _BAND_BITS))
        .select("doc_id")
        .distinct()
    )


def _pack_keys_by_shard(
    ids: np.ndarray, sets: RaggedArray, similarity: SimilarityConfig, n_shards: int
) -> pa.RecordBatch:
    """Pack a block's keys into one row per shard, each with its doc id and a `sketch` encoding `needed` and band."""
    sketches = compute_segment_keys(sets, similarity)
    keys = sketches.keys.values
    owners = sketches.keys.owners
    # A key that repeats within the block may be hot. Salt its occurrences to avoid skew, and emit one unsalted
    # representative so the key still matches across blocks.
    _, first_idx, inverse, counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    representative_idx = first_idx[counts > 1]
    salted_keys = np.where(counts[inverse] > 1, splitmix64(keys + keys.sum()), keys)
    keys = np.append(salted_keys, keys[representative_idx])
    owners = np.append(owners, owners[representative_idx])

    shards = ((keys >> 32) * n_shards >> 32).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    starts = find_run_starts(shards[order])
    owners = owners[order]
    columns = {
        "keys": keys[order],
        "doc_ids": ids[sketches.set_rows][owners],
        "sketches": (sketches.needed << _BAND_BITS | sketches.bands)[owners],
    }
    offsets = np.append(starts, len(keys))
    packed = {
        name: RaggedArray(columns[name].astype(dtype), offsets).to_binary()
        for name, dtype in _PACK_TYPES.items()
    }
    return pa.record_batch({"shard": shards[order[starts]].astype(np.int32), **packed})


def _find_shared_keys(batches):
    """Yield `doc_id` and `sketch` for every occurrence of a key that appears more than once in this shard."""
    if batches := list(batches):
        packed = pa.Table.from_batches(batches)
        keys, ids, sketches = (
            RaggedArray.from_binary(packed[name], dtype).values
            for name, dtype in _PACK_TYPES.items()
        )
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_shared = counts[inverse] > 1
        yield pa.record_batch(
            {"doc_id": ids[is_shared], "sketch": sketches[is_shared].astype(np.int64)}
        )


def _find_bucket_leaders(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the distinct `leaders` of each document's join keys, for every `doc_id` that has any.

    Uses prefix filtering: matching sets share `needed` keys, so the rarest shared key remains after each set drops
    its `needed` - 1 most frequent keys. A key's leader is the minimum id hash among the documents that contain it,
    so the many keys of a shared passage map to only a few leaders.
    """

    def explode_keys(batches):
        for batch in batches:
            for row_slice in iter_text_slices(batch["shingles"]):
                shingle_sets = RaggedArray.from_binary(
                    batch["shingles"][row_slice], "<u8"
                )
                sketches = compute_segment_keys(shingle_sets, similarity)
                sketch_columns = {
                    "doc_id": batch["doc_id"][row_slice].take(sketches.set_rows),
                    # Distinguishes between bands, and between texts that share an id.
                    "sketch": (
                        shingle_sets.sums().view(np.int64)[sketches.set_rows]
                        + sketches.bands
                    ).astype(np.int32),
                    "needed": sketches.needed,
                }
                keys = pa.array(sketches.keys.values.view(np.int64))
                yield pa.record_batch(sketch_columns).take(
                    sketches.keys.owners
                ).append_column("key", keys)

    keys = sets.mapInArrow(
        explode_keys, "doc_id long, sketch int, needed long, key long"
    )
    key_stats = keys.groupBy("key").agg(
        F.count("*").alias("n"), F.min(F.xxhash64("doc_id")).alias("leader")
    )
    shared_keys = salted_join(
        keys, saved(key_stats.filter("n > 1")), "key"
    ).repartition("doc_id")
    frequency_window = Window.partitionBy("doc_id", "sketch").orderBy(
        F.desc("n"), "key"
    )
    rarest_keys = shared_keys.withColumn(
        "place", F.dense_rank().over(frequency_window)
    ).filter("place >= needed")
    return rarest_keys.groupBy("doc_id").agg(F.collect_set("leader").alias("leaders"))


def _build_similarity_edges(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connected components as the full similarity graph of `sets`."""
    sizes = sets.groupBy("doc_id").agg(F.sum("size").alias("size"))
    members = saved(_find_bucket_leaders(sets, similarity).join(sizes, "doc_id"))
    chain_edges = _compare(sets, _assign_chain_tiles(members), similarity)

    components = non_spatial_connected_components(chain_edges).toDF("doc_id", "label")
    labelled = saved(
        members.join(components, "doc_id", "left").withColumn(
            "label", F.coalesce("label", "doc_id")
        )
    )
    return chain_edges.union(
        _compare(
            sets,
            _assign_cluster_tiles(sets, _assign_bucket_tiles(labelled), similarity),
            similarity,
        )
    )


def _assign_chain_tiles(members: DataFrame) -> DataFrame:
    """Assign each document to at most two tiles, so the cost stays linear however many share a minimum leader."""
    chain_members = members.selectExpr("doc_id", "size", "array_min(leaders) AS home")
    size = F.sum("size")
    n_blocks = F.least(
        F.ceil(F.greatest(F.sqrt(size / SMALL_BLOCK), size / LARGE_BLOCK)),
        F.floor(F.count("*") / 2),
    )
    chains = (
        chain_members.groupBy("home").agg(n_blocks.alias("blocks")).filter("blocks > 0")
    )
    return (
        salted_join(chain_members, chains, "home")
        .selectExpr(
            "*", "pmod(hash(doc_id), blocks) AS block", "explode(array(0, 1)) AS side"
        )
        .filter("if(blocks = 1, side = 0, block + side BETWEEN 1 AND blocks - 1)")
        .selectExpr(
            "doc_id", "doc_id AS label", "xxhash64(home, block + side) AS tile", "side"
        )
    )


def _assign_bucket_tiles(members: DataFrame) -> DataFrame:
    """Assign each bucket's members to tiles (pairs of blocks) so that any two with different labels share a tile.

    The last blocks are reserved for the label with the largest total weight and are never paired with each other.
    """
    weight = f"greatest(size, {_LEAST_WEIGHT}) / {LARGE_BLOCK} AS weight"
    entries = members.selectExpr(
        "doc_id", "label", weight, "explode(leaders) AS leader"
    )
    buckets = (
        entries.groupBy("leader", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(
            F.max(F.struct("weight", "label")).alias("major"),
            F.sum("weight").alias("total"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .selectExpr("leader", "major", "ceil(total - major.weight) AS minor_blocks")
    )
    major_blocks = "ceil(major.weight)"
    doc_hash = "hash(doc_id)"
    block = f"if(label = major.label, minor_blocks + pmod({doc_hash}, {major_blocks}), pmod({doc_hash}, minor_blocks))"
    paired_blocks = (
        f"sequence(0, minor_blocks + if(label = major.label, 0, {major_blocks}) - 1)"
    )
    tile = "xxhash64(leader, least(block, other), greatest(block, other))"
    assignments = salted_join(entries, buckets, "leader").selectExpr(
        "*", f"{block} AS block", f"explode({paired_blocks}) AS other"
    )
    return assignments.selectExpr(
        "doc_id", "label", f"{tile} AS tile", "int(block > other) AS side"
    )


def _assign_cluster_tiles(
    sets: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split the tile assignments in `seats` into one tile per cluster of similar sketches.

    Identical clusters from different buckets are deduplicated into a single tile.
    """

    def split_tile(tile: pa.Table) -> pa.Table:
        ids, sizes, sides, labels = (
            tile[name].to_numpy() for name in ("doc_id", "size", "side", "label")
        )
        clusters = cluster_sketches(
            RaggedArray.from_binary(tile["sketch"], "<u8"),
            sizes,
            sides,
            labels,
            similarity,
        )
        tile_ids = np.zeros(len(ids), np.uint64)
        np.add.at(
            tile_ids,
            clusters,
            splitmix64(splitmix64(~ids.view(np.uint64)) + sides.astype(np.uint64)),
        )
        assignments = pa.table(
            {
                "doc_id": ids,
                "label": labels,
                "tile": tile_ids.view(np.int64)[clusters],
                "side": sides,
            }
        )
        return assignments.filter(np.bincount(clusters)[clusters] > 1)

    tiled_sketches = seats.join(sets.select("doc_id", "size", "sketch"), "doc_id")
    return (
        _group_by_tile(tiled_sketches)
        .applyInArrow(split_tile, seats.schema.toNullable())
        .distinct()
    )


def _compare(
    sets: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the sets in each one- or two-sided tile and return an edge for each assignment whose `label` changes."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        old_labels = tile["label"].to_numpy()
        new_labels = link_sets(
            RaggedArray.from_binary(tile["shingles"], "<u8"),
            tile["side"].to_numpy(),
            old_labels,
            similarity,
        )
        return pa.table(
            {
                "src": old_labels[old_labels != new_labels],
                "dst": new_labels[old_labels != new_labels],
            }
        )

    tiled_sets = join_narrow(sets, saved(seats), "doc_id").select(
        "tile", "side", "label", "shingles"
    )
    return saved(
        _group_by_tile(tiled_sets).applyInArrow(compare_tile, "src long, dst long")
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    # Tiles are small but CPU-intensive, so set the partition count explicitly to stop AQE from coalescing by size.
    return df.repartition(shuffle_partitions(df.sparkSession), "tile").groupBy("tile")
