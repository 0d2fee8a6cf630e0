"""Utilities for preparing embeddings for vector search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocloak.llm.tables import saved


def filter_valid_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Return a materialized DataFrame of `vec_id`, `embedding` and `dim`, and the total number of components.

    Rows are dropped if the id is null or the vector is null, empty, or has a null or non-finite component. The
    rest are deduplicated by id, keeping the lexicographically greatest embedding.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid = embeddings.filter(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & is_finite
    )
    deduped = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    vectors = saved(deduped.withColumn("dim", F.size("embedding")))
    return vectors, vectors.agg(F.sum("dim")).first()[0] or 0


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
