"""Persisted anonymity squares, with resumable expansion and incremental updates on POI changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.maintenance.catalogue import PoiCatalogue
from geocloak.operators import anonymity
from geocloak.operators.places import Places
from geocloak.operators.points import valid_points
from geocloak.sources.scratch import materialize
from geocloak.sources.stored import IncrementalTable

_SCHEMA = "id bigint, anchor_id bigint, cx double, cy double, d2 double, rounds int, n_candidates bigint"

# After this many doublings a square covers every position at most as far from the user as the anchor.
_ROUNDS_COVERING_RIVAL_ANCHORS = 4


class SquareExpansion:
    """Expands squares across multiple runs, persisting finished and pending squares after each run."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = IncrementalTable(
            spark, path, f"{_SCHEMA}, k int, finished_in_run int", key=["id"]
        )

    def run(
        self,
        users: DataFrame,
        pois: DataFrame | Places,
        k: int,
        last_round: int | None = None,
    ) -> None:
        """Expand the pending squares, up to `last_round` at most. No-op if all squares are finished.

        Only the first run reads `users` and `k`. Later runs resume from the persisted squares and must be
        given the same POIs.
        """
        step = self._table.next_step()
        if step and self.pending().isEmpty():
            return
        pois = Places.of(pois)
        if step:
            squares = self.pending().drop("n_candidates", "finished_in_run")
        else:
            squares = anonymity.nearest_distinct_poi(users, pois).withColumn(
                "k", F.lit(k)
            )
        if last_round is None:
            expanded = anonymity.k_anonymous_squares(squares, pois, "k")
        else:
            expanded = anonymity.grow_squares_until(squares, pois, "k", last_round)
        finished_in_run_expr = (
            f"if(n_candidates >= k, {step + 1:d}, NULL) AS finished_in_run"
        )
        self._table.commit(step, expanded.selectExpr("*", finished_in_run_expr))

    def has_begun(self) -> bool:
        return self._table.has(0)

    def finished(self) -> DataFrame:
        """Return the squares finished so far, with the 1-based run number in `finished_in_run`."""
        return self._table.read().filter("finished_in_run IS NOT NULL")

    def pending(self) -> DataFrame:
        """Return the squares that still contain fewer than k POIs, at their current size."""
        return self._table.read().filter("finished_in_run IS NULL")


class SquareTable:
    """The final squares for a fixed set of users and a single k, kept in sync with the POIs."""

    def __init__(self, spark: SparkSession, path: str, users: DataFrame, k: int):
        self._table = IncrementalTable(spark, path, _SCHEMA, key=["id"])
        self._users = users.select("id", "x", "y")
        self._k = k

    def build(self, pois: DataFrame | Places) -> None:
        """Compute and persist all squares. No-op if the table is already built."""
        if not self._table.has(0):
            self._table.commit(0, anonymity.squares_for(self._users, pois, self._k))

    def read(self) -> DataFrame:
        return self._table.read()

    def follow(self, catalogue: PoiCatalogue) -> DataFrame:
        """Upsert the squares to match the catalogue, recomputing only those near a changed POI.

        The table must have been built from the catalogue's initial load. It shares the catalogue's step
        numbers, so it catches up on any missed merges. Returns the changed squares as `id` and the
        structs `old` and `new`, either of which is null where the user has no square.
        """
        first_step = self._table.next_step()
        last_step = catalogue.last_step()
        stored = self.read()
        if first_step > last_step:
            return self._table.differences(stored.limit(0), stored.limit(0))

        search_squares = stored.select("id", *anonymity.SQUARE).withColumn(
            "rounds", F.expr(f"greatest(rounds, {_ROUNDS_COVERING_RIVAL_ANCHORS})")
        )
        change_counts = anonymity.count_in_squares(
            search_squares, catalogue.moves(first_step, last_step)
        )
        stale_users = materialize(
            self._users.join(change_counts.filter("n_points = 0"), "id", "left_anti")
        )

        recomputed = anonymity.squares_for(
            stale_users, valid_points(catalogue.read(), "poi_id"), self._k
        )
        changes = materialize(
            self._table.differences(
                stored.join(stale_users, "id", "left_semi"), recomputed
            )
        )
        self._table.commit_differences(last_step, changes)
        return changes
