"""Cloak a stream of location reports against a static POI catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocloak.maintenance.neighbors import NeighborTable
from geocloak.operators.anonymity import assign_surrogates, surrogate_lookup
from geocloak.operators.places import Places
from geocloak.operators.points import valid_points
from geocloak.operators.reports import latest_positions, filter_tracked_reports
from geocloak.sources.regions import RegionStore
from geocloak.sources.scratch import materialize
from geocloak.spatial.index import fits_broadcast
from geocloak.streaming.homes import split_rows_and_homes, with_homes
from geocloak.streaming.job import StreamJob, select_new_rows


def _prepare_poi_catalog(job: StreamJob, pois: DataFrame | Places) -> Places:
    """Load the POIs. If too large to broadcast, write them once to `<output>.pois` so a batch reads only its tiles."""
    store = RegionStore(job.spark, f"{job.output.rstrip('/')}.pois")
    if isinstance(pois, Places) or (
        not store.exists() and fits_broadcast(pois.count())
    ):
        return Places.of(pois)
    if not store.exists():
        store.write(pois)
    return store.places()


class CloakReports(StreamJob):
    """Replaces the position of every report with a surrogate POI before it is stored.

    `cloaked` contains neither true positions nor anchors, though many reports from one place still reveal its
    approximate location. `audit` is used to verify the cloaking, and is sensitive because it contains anchor ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        pois: DataFrame | Places,
        k: int,
        seed: int,
    ):
        super().__init__(spark, output)
        self._pois = _prepare_poi_catalog(self, pois)
        self._k = k
        self._seed = seed
        self.cloaked = self.table(
            "cloaked",
            "report_id bigint, user_id bigint, reported_at timestamp, "
            "surrogate_id bigint, surrogate_x double, surrogate_y double",
        )
        self.audit = self.table(
            "audit", "report_id bigint, anchor_id bigint, n_candidates bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_points(stream, "report_id", "report_id", "user_id", "reported_at")

    def apply(self, batch: DataFrame, step: int) -> None:
        new_reports = select_new_rows(
            batch, ["report_id"], step, self.cloaked, is_cheap=True
        ).drop("report_id")
        assignments = assign_surrogates(new_reports, self._pois, self._k, self._seed)
        assignments = assignments.withColumnRenamed("id", "report_id")
        assignments = materialize(
            assignments.select(*self.cloaked.columns, "anchor_id", "n_candidates")
        )
        self.audit.commit(step, assignments)
        self.cloaked.commit(step, assignments)

    def result(self) -> DataFrame:
        """Return the cloaked reports joined with their audit columns."""
        joined = self.cloaked.read().join(self.audit.read(), "report_id")
        return joined.select(
            "report_id", "user_id", "anchor_id", "n_candidates", "surrogate_id"
        )


class PrivateNeighbors(StreamJob):
    """Maintains each user's surrogate and their `nn` nearest users by surrogate position.

    Sampling is deterministic per user, so reporting the same position again does not reveal a second surrogate.
    Each batch recomputes neighbours only for users who moved and those near them, and writes only the changes.
    It reads only the rows stored under its users' home cells and in the zones around their moves.
    True positions are not stored, but `surrogates` contains anchor ids, so only `neighbors` should be served.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        pois: DataFrame | Places,
        k: int,
        nn: int,
        seed: int,
    ):
        super().__init__(spark, output)
        self._pois = _prepare_poi_catalog(self, pois)
        self._k = k
        self._seed = seed
        key_schema = "home bigint, id bigint"
        key = ["home", "id"]
        self._latest = self.table(
            "latest", f"{key_schema}, reported_at timestamp, report_id bigint", key
        )
        surrogate_schema = "x double, y double, anchor_id bigint, surrogate_id bigint"
        self.surrogates = self.table(
            "surrogates", f"{key_schema}, {surrogate_schema}", key
        )
        self.neighbors = NeighborTable(spark, output, nn)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_homes(
            filter_tracked_reports(stream).select(
                "report_id", "user_id", "reported_at", "x", "y"
            ),
            "user_id",
        )

    def apply(self, batch: DataFrame, step: int) -> None:
        positions = self._newer_positions(
            *split_rows_and_homes(self.spark, batch, "user_id"), step
        )
        assignments = assign_surrogates(positions, self._pois, self._k, self._seed)
        old_surrogates = self.surrogates.lookup(
            positions.select("home", "id"), before=step
        )
        new_surrogates = surrogate_lookup(
            assignments, "home", "anchor_id", "surrogate_id"
        )
        moves = materialize(self.surrogates.differences(old_surrogates, new_surrogates))
        self.surrogates.commit_differences(step, moves)
        self.neighbors.follow(moves, step)

    def result(self) -> DataFrame:
        """Return the neighbour table joined with each user's `anchor_id` and `surrogate_id`."""
        surrogates = self.surrogates.read().withColumnRenamed("id", "user_id")
        joined = self.neighbors.read().join(surrogates, "user_id")
        return joined.select(
            "user_id",
            "rank",
            "anchor_id",
            "surrogate_id",
            "nearest_neighbor_id",
            "distance",
        )

    def _newer_positions(
        self, reports: DataFrame, homes: DataFrame, step: int
    ) -> DataFrame:
        """Upsert each user's latest report, and return the position and `home` of users updated by this batch."""
        version_expr = "struct(reported_at, report_id)"
        stored_reports = self._latest.lookup(
            homes.selectExpr("home", "user_id AS id"), before=step
        )
        newer_reports = materialize(
            latest_positions(reports)
            .join(homes, "user_id")
            .withColumnRenamed("user_id", "id")
            .join(
                stored_reports.selectExpr("id", f"{version_expr} AS known"),
                "id",
                "left",
            )
            .filter(f"known IS NULL OR {version_expr} > known")
        )
        self._latest.commit(step, newer_reports)
        return newer_reports.select("id", "x", "y", "home")
