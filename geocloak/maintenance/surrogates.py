"""Published surrogates, kept in sync with the POI catalogue with as little resampling as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.functions.randomness import random_long
from geocloak.maintenance.catalogue import PoiCatalogue
from geocloak.maintenance.neighbors import NeighborTable
from geocloak.operators import anonymity
from geocloak.operators.knn import within_reach
from geocloak.operators.places import Places, group_by_location
from geocloak.operators.points import valid_points
from geocloak.sources.results import read_results, write_results
from geocloak.sources.scratch import materialize_and_count
from geocloak.sources.stored import IncrementalTable

_SCHEMA = "id bigint, x double, y double, surrogate_id bigint, fingerprint array<bigint>, reach double"

# A candidate set is fingerprinted by summing these 24-bit hashes over its POIs, which avoids enumerating it.
_HASHES = ("hash_0", "hash_1", "hash_2", "hash_3")

# A POI change matters only inside the square, or if it is as near to the user as the anchor. Both regions lie within
# this distance of every candidate. It is rounded up to a power of two because the exact value would leak the anchor.
_HALF_DIAGONAL = "sqrt(d2 * pow(2, rounds))"
_REACH = f"pow(2, ceil(log2(1.01 * ({_HALF_DIAGONAL} + greatest({_HALF_DIAGONAL}, 2 * sqrt(d2))))))"


class PublishedSurrogates:
    """Maintains `<path>/lookup` and `<path>/neighbors`. Neither table contains a true position or an anchor.

    Each additional sample from a square leaks more about its user, so the stored surrogate is retained unless the
    user's candidates have changed. Squares are recomputed only near a changed POI, and neighbour lists only near
    a surrogate that moved.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        users: DataFrame,
        k: int,
        nn: int,
        seed: int,
    ):
        self._spark, self._path = spark, path
        self._users, self._k, self._seed = users, k, seed
        self.draws = IncrementalTable(spark, f"{path}/draws", _SCHEMA, key=["id"])
        self._lists = NeighborTable(spark, f"{path}/lists", nn)
        self._published = IncrementalTable(spark, f"{path}/published", "n_moved bigint")

    def build(self, pois: DataFrame) -> None:
        """Sample all surrogates from the catalogue's initial load and publish both tables. Idempotent."""
        if not self.draws.has(0):
            self.draws.commit(0, self._draw(self._users, pois))
        self._publish()

    def follow(self, catalogue: PoiCatalogue) -> None:
        """Apply all outstanding catalogue merges. Safe to retry after a failure at any point."""
        first_step = self.draws.next_step()
        last_step = catalogue.last_step()
        if first_step <= last_step:
            stored = self.draws.read()
            unaffected = stored.join(
                within_reach(stored, catalogue.moves(first_step, last_step)),
                "id",
                "left_anti",
            )
            stale, n_stale = materialize_and_count(
                self._users.join(unaffected, "id", "left_anti")
            )
            resampled = (
                self._draw(stale, valid_points(catalogue.read(), "poi_id"))
                if n_stale
                else stored.limit(0)
            )
            changes = self.draws.differences(
                stored.join(stale, "id", "left_semi"), resampled
            )
            retained_row = F.col("old").withField("reach", F.col("new.reach"))
            new_row = F.when(
                F.expr("old.fingerprint = new.fingerprint"), retained_row
            ).otherwise(F.col("new"))
            self.draws.commit_differences(last_step, changes.withColumn("new", new_row))
        self._publish()

    def neighbors(self) -> DataFrame:
        return read_results(self._spark, f"{self._path}/neighbors")

    def _publish(self) -> None:
        """Update the neighbour lists and output tables for each unpublished step of `draws`."""
        for step in filter(
            self.draws.has, range(self._published.next_step(), self.draws.next_step())
        ):
            position_changes = self.draws.changed_in(step).filter(
                "NOT (old.x <=> new.x AND old.y <=> new.y)"
            )
            moves, n_moved = materialize_and_count(position_changes)
            if n_moved or step == 0:
                self._lists.follow(moves, step)
                lookup = self.draws.read(before=step + 1).selectExpr(
                    "id AS user_id", "x", "y"
                )
                write_results(lookup, f"{self._path}/lookup")
                write_results(
                    self._lists.read(before=step + 1), f"{self._path}/neighbors"
                )
            self._published.commit(
                step, self._spark.sql(f"SELECT {n_moved:d}L AS n_moved")
            )

    def _draw(self, users: DataFrame, pois: DataFrame) -> DataFrame:
        hash_sums = (
            F.sum(F.shiftright(random_long(name, 0, "id", "x", "y"), 40)).alias(name)
            for name in _HASHES
        )
        places = Places(pois, group_by_location(pois, *hash_sums))
        surrogates = anonymity.assign_surrogates(
            users, places, self._k, self._seed, sums=_HASHES
        )
        fingerprint_expr = f"array({', '.join(_HASHES)}) AS fingerprint"
        return anonymity.surrogate_lookup(
            surrogates, "surrogate_id", fingerprint_expr, f"{_REACH} AS reach"
        )
