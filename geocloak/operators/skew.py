"""Salted joins for tables skewed by a hot key, such as a default position or a shared account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.session import shuffle_partitions
from geocloak.sources.scratch import materialize_and_aggregate

# A key is hot if it exceeds MIN_HOT_ROWS rows and MIN_HOT_SHARE of the total rows of all such keys.
# The share threshold bounds the number of hot keys, so the hot key table can be broadcast.
MIN_HOT_ROWS = 1 << 11
MIN_HOT_SHARE = 1e-6

# Key counts come from a sample, sized so that a key at the hot threshold yields about this many rows.
_SAMPLED_ROWS = 16


class HotKeys:
    """Detect a table's skewed join keys and salt joins on them. This affects partitioning, never the result.

    Adaptive query execution (AQE) splits skewed joins only in some plan shapes; salting works in all of them.
    `fan_out` is the factor by which a row with many matches may cost more than an ordinary row.
    """

    def __init__(self, rows: DataFrame, on: str | Sequence[str], fan_out: int = 1):
        self._on = [on] if isinstance(on, str) else list(on)
        self._fan_out = fan_out
        self._partitions = shuffle_partitions(rows.sparkSession)
        column_types = dict(rows.dtypes)
        self._hash = F.xxhash64(
            *(F.col(name).cast(column_types[name]) for name in self._on)
        ).alias("key_hash")
        sample = rows.select(self._hash).sample(
            min(fan_out * _SAMPLED_ROWS / MIN_HOT_ROWS, 1.0), seed=0
        )
        frequent_keys = (
            sample.groupBy("key_hash").count().filter(f"count > {_SAMPLED_ROWS}")
        )

        self._salts = None
        frequent_keys, metrics = materialize_and_aggregate(
            frequent_keys, total="sum(count)"
        )
        if total := metrics["total"]:
            hot_keys = frequent_keys.filter(F.col("count") > MIN_HOT_SHARE * total)
            self._salts = hot_keys.selectExpr(
                "key_hash", f"least(count, {8 * self._partitions}) AS salts"
            )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner or left join, salting each hot key in `rows` and replicating its `lookup` rows."""
        join_keys = self._on
        if self._salts is not None:
            rows = self._salted(rows, "pmod(hash(*), salts)")
            lookup = self._salted(lookup, "explode(sequence(0, salts - 1))")
            join_keys = [*join_keys, "salt"]
        if self._fan_out > 1:
            # The join output is much larger than its input, so stop AQE from coalescing small partitions.
            rows = rows.repartition(self._partitions, *join_keys)
        return rows.join(lookup, join_keys, how).drop("salt")

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.select("*", self._hash).join(
            F.broadcast(self._salts), "key_hash", "left"
        )
        return (
            with_salt_counts.fillna({"salts": 1})
            .selectExpr("*", f"{salt_expr} AS salt")
            .drop("key_hash", "salts")
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with salting on the hot keys of `rows`, which is read twice and should be cheap or materialized."""
    return HotKeys(rows, on).join(rows, lookup, how)
