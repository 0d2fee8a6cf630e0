"""Streaming jobs that track user positions from location reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.functions.geometry import half_side, in_square
from geocloak.functions.times import utc_hour_start
from geocloak.functions.zones import zone_for_radius, get_nearby_zones
from geocloak.operators.anonymity import squares_for
from geocloak.operators.areas import join_areas
from geocloak.operators.reports import (
    latest_positions,
    square_exits,
    filter_tracked_reports,
)
from geocloak.operators.skew import HotKeys, salted_join
from geocloak.sources.scratch import materialize
from geocloak.streaming.homes import split_rows_and_homes, with_homes
from geocloak.streaming.job import StreamJob, select_new_rows

_USER_KEY_COLUMNS = ["home", "user_id"]


class LatestPositions(StreamJob):
    """Upserts each user's latest report. A late report never replaces a newer one."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "user_id bigint, report_id bigint, reported_at timestamp, x double, y double"
        self.positions = self.table("positions", schema, key=["user_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return latest_positions(stream)

    def apply(self, batch: DataFrame, step: int) -> None:
        # The state store only advances when the batch is evaluated, so materialize replayed batches too.
        self.positions.commit(
            step, materialize(batch) if self.positions.has(step) else batch
        )

    def result(self) -> DataFrame:
        return self.positions.read()


class AreaOccupancy(StreamJob):
    """Counts the distinct reports and users per service area and UTC hour.

    Counts are incremental: each batch adds only new reports and visitors, so late reports update an hour
    without a full recount. A batch reads state only for the users and hours it contains.
    """

    _HOUR = ["area_id", "hour_start"]

    def __init__(self, spark: SparkSession, output: str, areas: DataFrame, k: int):
        super().__init__(spark, output)
        self._areas, self._k = areas, k
        hour_schema = "area_id bigint, hour_start timestamp"
        sighting_schema = f"{hour_schema}, user_id bigint, report_id bigint"
        self._sightings = self.table("sightings", sighting_schema, order=["report_id"])
        self._visitors = self.table(
            "visitors",
            f"{hour_schema}, user_id bigint",
            order=["hour_start", "user_id"],
        )
        self.counts = self.table(
            "counts", f"{hour_schema}, n_reports bigint, n_users bigint", self._HOUR
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        area_reports = join_areas(filter_tracked_reports(stream), self._areas)
        hourly_reports = area_reports.withColumn(
            "hour_start", utc_hour_start("reported_at")
        )
        return hourly_reports.select(*self._sightings.columns)

    def apply(self, batch: DataFrame, step: int) -> None:
        self._sightings.commit(
            step, select_new_rows(batch, ["report_id"], step, self._sightings)
        )

        visitor_key = self._visitors.columns
        batch_counts = materialize(
            self._sightings.written_in(step).groupBy(*visitor_key).count()
        )
        existing_visitors = self._visitors.lookup(
            batch_counts.select("hour_start", "user_id"), before=step
        )
        self._visitors.commit(
            step, batch_counts.join(existing_visitors, visitor_key, "left_anti")
        )

        increments = batch_counts.selectExpr(
            *self._HOUR, "count AS n_reports", "0L AS n_users"
        ).union(self._visitors.written_in(step).selectExpr(*self._HOUR, "0L", "1L"))
        previous_counts = self.counts.lookup(
            batch_counts.select(*self._HOUR), before=step
        )
        totals = (F.sum(name).alias(name) for name in ("n_reports", "n_users"))
        self.counts.commit(
            step,
            previous_counts.unionByName(increments).groupBy(*self._HOUR).agg(*totals),
        )

    def result(self) -> DataFrame:
        """Return the hourly counts, with `too_few` set where fewer than k users were present."""
        return self.counts.read().withColumn("too_few", F.col("n_users") < self._k)


class SquareExits(StreamJob):
    """Detects the reports in which a user exits the fixed square around their account position.

    Only each report's timestamp and `inside` flag are stored. A late report is inserted into the user's
    history in event-time order, which may add or retract an exit. The history is read only in that case;
    in-order reports need just the user's last visit. Both are keyed by `home` and `user_id`. Squares are looked up
    in the zones near the reports, so a report whose user's square is not found there counts as outside.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        users: DataFrame,
        pois: DataFrame,
        k: int,
    ):
        super().__init__(spark, output)
        square_schema = (
            "zone bigint, user_id bigint, cx double, cy double, d2 double, rounds int"
        )
        self._squares = self.table("squares", square_schema, order=["zone"])
        if not self._squares.has(0):
            squares = squares_for(
                users.select("id", "x", "y"), pois, k
            ).withColumnRenamed("id", "user_id")
            self._squares.commit(
                0, squares.withColumn("zone", zone_for_radius(half_side(), "cx", "cy"))
            )
        report_schema = (
            "report_id bigint, user_id bigint, reported_at timestamp, home bigint"
        )
        self._seen = self.table("seen", "report_id bigint")
        self._visits = self.table(
            "visits", f"{report_schema}, inside boolean", order=_USER_KEY_COLUMNS
        )
        self._last_visits = self.table(
            "last_visits", f"{report_schema}, inside boolean", key=_USER_KEY_COLUMNS
        )
        self.exits = self.table(
            "exits",
            f"{report_schema}, previous_report_id bigint",
            [*_USER_KEY_COLUMNS, "report_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_homes(
            filter_tracked_reports(stream).select(
                "report_id", "user_id", "reported_at", "x", "y"
            ),
            "user_id",
        )

    def apply(self, batch: DataFrame, step: int) -> None:
        reports, homes = split_rows_and_homes(self.spark, batch, "user_id")
        new_reports = materialize(
            select_new_rows(reports, ["report_id"], step, self._seen, is_cheap=True)
        )
        self._seen.commit(step, new_reports)
        user_squares = homes.join(
            self._squares.around(get_nearby_zones(new_reports)), "user_id", "left"
        )
        is_inside = F.coalesce(in_square("x", "y"), F.lit(False))
        self._visits.commit(
            step,
            salted_join(new_reports, user_squares, "user_id").withColumn(
                "inside", is_inside
            ),
        )
        self._correct_exits(step)

    def result(self) -> DataFrame:
        return self.exits.read().drop("home")

    def _correct_exits(self, step: int) -> None:
        """Recompute each user's exits from their earliest new report onward. Earlier exits are unchanged."""
        sort_key = "struct(reported_at, report_id)"
        new_visits = self._visits.written_in(step)
        last_visits = materialize(
            self._last_visits.lookup(new_visits.select(_USER_KEY_COLUMNS), before=step)
        )
        self._last_visits.commit(
            step, _last_visits(new_visits.unionByName(last_visits))
        )

        window_starts = new_visits.groupBy("user_id").agg(
            F.expr(f"min({sort_key}) AS start")
        )
        in_window = F.expr(f"{sort_key} >= start")
        late_users = materialize(
            window_starts.join(last_visits, "user_id")
            .filter(in_window)
            .select(*_USER_KEY_COLUMNS, "start")
        )
        history = self._visits.around(late_users.select(_USER_KEY_COLUMNS), before=step)
        hot_keys = HotKeys(history, _USER_KEY_COLUMNS)
        history = hot_keys.join(history, late_users)
        preceding_visits = _last_visits(history.filter(~in_window)).unionByName(
            last_visits.join(late_users, "user_id", "left_anti")
        )
        replayed_visits = history.filter(in_window).drop("start")

        new_exits = square_exits(
            materialize(
                new_visits.unionByName(replayed_visits).unionByName(preceding_visits)
            ),
            "home",
        )
        old_exits = hot_keys.join(
            self.exits.around(late_users.select(_USER_KEY_COLUMNS), before=step),
            late_users,
        ).filter(in_window)
        self.exits.replace(step, old_exits, new_exits)


def _last_visits(visits: DataFrame) -> DataFrame:
    last_visit = F.expr("max(struct(reported_at, report_id, inside)) AS last")
    return (
        visits.groupBy(_USER_KEY_COLUMNS)
        .agg(last_visit)
        .select(*_USER_KEY_COLUMNS, "last.*")
    )
