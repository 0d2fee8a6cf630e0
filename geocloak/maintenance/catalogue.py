"""A POI catalogue maintained from a change feed with late, duplicate and out-of-order events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.operators.points import valid_points
from geocloak.sources.stored import IncrementalTable

# Deleted POIs are kept as tombstones so that a late-arriving older change cannot restore them.
_SCHEMA = (
    "poi_id bigint, x double, y double, category string, "
    "changed_at timestamp, change_id bigint, removed boolean"
)


def get_latest_changes(
    changes: DataFrame, key: Sequence[str] = ("poi_id",)
) -> DataFrame:
    """Return the latest change for each POI by `changed_at`, breaking ties by the highest `change_id`."""
    state = "struct(x, y, category, changed_at, change_id, change_kind = 'delete' AS removed)"
    latest = F.expr(f"max_by({state}, struct(changed_at, change_id)) AS winner")
    return changes.groupBy(*key).agg(latest).select(*key, "winner.*")


class PoiCatalogue:
    """A persisted POI table. Step 0 is the initial load, and each merge writes only the changed rows.

    With `by_home`, POIs and changes must have a `home` column that is immutable per POI. Rows are stored sorted by it.
    """

    def __init__(self, spark: SparkSession, path: str, by_home: bool = False):
        self._key = ["home", "poi_id"] if by_home else ["poi_id"]
        self._table = IncrementalTable(
            spark, path, f"home bigint, {_SCHEMA}" if by_home else _SCHEMA, self._key
        )

    def load(self, pois: DataFrame) -> None:
        """Write the initial snapshot unless it is already committed. Its rows are treated as older than any change."""
        cdc_defaults = (
            "timestamp(NULL) AS changed_at",
            "bigint(NULL) AS change_id",
            "false AS removed",
        )
        self._table.commit(0, pois.selectExpr("*", *cdc_defaults))

    def first_load_as_stream(self) -> DataFrame:
        return self._table.first_load_as_stream()

    def merge(self, changes: DataFrame, step: int | None = None) -> None:
        """Upsert the changes that are newer than the stored rows, committing as `step` (by default the next step)."""
        step = self._table.next_step() if step is None else step
        stored = self._table.lookup(changes.select(self._key), before=step).filter(
            "change_id IS NOT NULL"
        )
        upserts = (
            get_latest_changes(changes, self._key)
            .join(
                stored.selectExpr("poi_id", "struct(changed_at, change_id) AS stored"),
                "poi_id",
                "left",
            )
            .filter("stored IS NULL OR struct(changed_at, change_id) > stored")
        )
        self._table.commit(step, upserts)

    def read(self) -> DataFrame:
        """Return the current POIs, excluding tombstones. `changed_at` is null for POIs that have never changed."""
        return self._table.read().filter("NOT removed").drop("change_id", "removed")

    def last_step(self) -> int:
        return self._table.next_step() - 1

    def moves(self, first_step: int, last_step: int) -> DataFrame:
        """Return the valid positions removed (`delta` -1) and added (+1) over a range of steps, by POI `id`."""
        new_rows = self._table.written_in(first_step, last_step)
        old_rows = self._table.lookup(new_rows.select(self._key), before=first_step)
        deltas = old_rows.selectExpr("*", "-1L AS delta").unionByName(
            new_rows.selectExpr("*", "1L AS delta")
        )
        return valid_points(deltas.filter("NOT removed"), "poi_id", "delta")
