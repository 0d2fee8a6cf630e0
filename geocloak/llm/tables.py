"""Helpers for corpus tables and for the intermediate tables that operators write to shared scratch storage."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.functions.randomness import random_fraction
from geocloak.llm import bloom
from geocloak.sources.scratch import new_scratch_folder

# Broadcast threshold for narrow tables. With a few numeric columns, this is about 100 MB.
MAX_BROADCAST_ROWS = 1 << 21


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as the operators expect."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def saved(df: DataFrame) -> DataFrame:
    """Truncate lineage by materializing to Parquet, which is smaller than a checkpoint and allows column pruning."""
    return _read_back(df, new_scratch_folder(df.sparkSession, "corpus"))


@contextmanager
def saved_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize like `saved`, but delete the scratch folder on exit. Use for texts that must not remain on disk."""
    spark = df.sparkSession
    folder = new_scratch_folder(df.sparkSession, "corpus")
    try:
        yield _read_back(df, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def _read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_narrow(
    wide_df: DataFrame,
    narrow_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a wide table that is expensive to shuffle with a materialized table of a few numeric columns.

    `narrow_df` is counted, and broadcast if it is small enough. Otherwise a Bloom filter of its join keys is
    broadcast, and only the `wide_df` rows that pass it are shuffled; an anti join then reads `wide_df` twice. If
    the filter would also be too large, or the join is not inner, semi or anti, both sides are fully shuffled.
    """
    n_rows = narrow_df.count()
    if n_rows <= MAX_BROADCAST_ROWS:
        return wide_df.join(F.broadcast(narrow_df), on, how)
    if n_rows > bloom.MAX_KEYS or how not in ("inner", "semi", "anti"):
        return wide_df.join(narrow_df, on, how)
    candidates_df, unmatched_df = bloom.split_by_bloom_filter(
        wide_df, narrow_df, [on] if isinstance(on, str) else on, n_rows
    )
    joined_df = candidates_df.join(narrow_df, on, how)
    return joined_df.unionByName(unmatched_df) if how == "anti" else joined_df


def sample_n_rows(rows: DataFrame, n: int, salt: str) -> DataFrame:
    """Return a deterministic sample of `n` rows, or all if there are fewer. Only about 2n rows reach the final sort."""
    sample_key = random_fraction(salt, 0, *rows.columns)
    return (
        rows.filter(sample_key * rows.count() < 2 * n + 100)
        .orderBy(sample_key)
        .limit(n)
    )
