"""Models trained on the service's tables and evaluated on held-out rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_FOLDS = 5


def is_held_out(key: str = "id") -> Column:
    """Check whether a row belongs to the holdout set (every fifth id) rather than the training set."""
    return F.col(key) % NUM_FOLDS == 0
