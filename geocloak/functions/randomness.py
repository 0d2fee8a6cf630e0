"""Deterministic pseudorandom numbers derived from a seed and a row key.

Unlike `rand()`, the values do not depend on partitioning, row order or task retries. `purpose` salts
the hash so that different draws in the same run are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_long(purpose: str, seed: int, *key: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *key)


def random_fraction(purpose: str, seed: int, *key: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_long(purpose, seed, *key), 11) / float(1 << 53)
