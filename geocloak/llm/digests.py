"""Checksums that let an audit compare groups without listing their members."""

from __future__ import annotations

import hashlib
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group's ids are concatenated in parallel, in buckets of 2^STRETCH_BITS consecutive values.
STRETCH_BITS = 10
_GROUPS_PER_BATCH = 4096


def hash_ids_by_group(rows: DataFrame, group: str, id_column: str) -> DataFrame:
    """For each value of the binary column `group`, return the `sha256` of its sorted, comma-separated distinct ids.

    SHA-256 is sequential, so one task processes a whole group. It streams the id buckets to keep memory bounded.
    """
    ids_csv = F.array_join(
        F.sort_array(F.collect_set(id_column)).cast("array<string>"), ","
    )
    buckets = rows.groupBy(
        group, F.shiftright(id_column, STRETCH_BITS).alias("stretch")
    ).agg(ids_csv.alias("ids"))

    def iter_digests(batches):
        row_iter = (row for batch in batches for row in batch.to_pylist())
        for key, group_rows in groupby(row_iter, itemgetter(group)):
            digest = hashlib.sha256(next(group_rows)["ids"].encode())
            for row in group_rows:
                digest.update(f",{row['ids']}".encode())
            yield {group: key, "sha256": digest.hexdigest()}

    def hash_partition(batches):
        return map(
            pa.RecordBatch.from_pylist,
            batched(iter_digests(batches), _GROUPS_PER_BATCH),
        )

    sorted_buckets = buckets.repartition(group).sortWithinPartitions(group, "stretch")
    return sorted_buckets.mapInArrow(hash_partition, f"{group} binary, sha256 string")
