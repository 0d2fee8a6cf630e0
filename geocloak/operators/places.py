"""Group points by location so that search cost does not grow with the number of co-located points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocloak.operators.ordering import first_per_group
from geocloak.operators.skew import HotKeys, salted_join
from geocloak.sources.scratch import is_materialized, materialize
from geocloak.spatial.index import PointIndex

# Locations with more points than this are split into salt buckets of about this size for row numbering.
BUCKET_POINTS = 1 << 13

# Expansion uses much smaller buckets, since many rows may each join to every point at a location.
LISTING_BUCKET_POINTS = 1 << 8
_LISTING_FAN_OUT = 64

# Broadcast threshold for the total number of points at shared locations.
MAX_BROADCAST_POINTS = 1 << 20


def group_by_location(points: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per location with its lowest `id`, its point count as `weight`, and `aggregates`."""
    return points.groupBy("x", "y").agg(
        F.min("id").alias("id"), F.count("*").alias("weight"), *aggregates
    )


class Places:
    """A spatial index over the distinct locations of a point table.

    Operators that search POIs accept either a point table or its `Places`. Pass the latter to reuse
    one index across calls. `points` is re-read whenever individual point ids are resolved, so
    materialize it first if it is expensive to compute. `grouped` may be a precomputed `group_by_location(points)`
    with extra columns, or its index. `parts` sets the number of tasks for every search.
    """

    def __init__(
        self,
        points: DataFrame,
        grouped: DataFrame | PointIndex | None = None,
        parts: int | None = None,
    ):
        self.points = points.select("id", "x", "y")
        grouped = group_by_location(points) if grouped is None else grouped
        self.index = (
            grouped
            if isinstance(grouped, PointIndex)
            else PointIndex(grouped, distinct=True, parts=parts)
        )

    @classmethod
    def of(cls, points: DataFrame | Places) -> Places:
        return points if isinstance(points, cls) else cls(points)

    @property
    def n_points(self) -> int:
        return self.index.weight

    def for_one_search(self) -> Places:
        """Return a view that only resolves ids for its own index's results, so a store can prune its reads."""
        return self

    def expand(self, matches: DataFrame, at_most: int | None = None) -> DataFrame:
        """Expand each row to one row per point at the location `point_id`, which becomes that point's id.

        `matches` must include the location's `point_weight`. `at_most` keeps only that many lowest ids per location.
        """
        if self.index.max_weight <= 1:
            return matches
        matches, members = self._shared_points(matches)
        if at_most:
            lowest_members = first_per_group(
                members, ["point_id"], ["member_id"], at_most
            )
            exploded = matches.selectExpr(
                "*",
                f"explode(sequence(1, int(least(point_weight, {at_most:d})))) AS copy",
            )
            return self._identify(
                exploded, lowest_members.withColumnRenamed("rank", "copy"), "copy"
            )
        last_bucket = f"(point_weight - 1) div {LISTING_BUCKET_POINTS}"
        exploded = matches.selectExpr(
            "*", f"explode(sequence(0, {last_bucket})) AS bucket"
        )
        fan_out = (
            _LISTING_FAN_OUT if self.index.max_weight > 8 * LISTING_BUCKET_POINTS else 1
        )
        return self._identify(
            exploded,
            _with_salt_bucket(members, LISTING_BUCKET_POINTS),
            "bucket",
            fan_out,
        )

    def pick(self, samples: DataFrame) -> DataFrame:
        """Replace the location `point_id` with the id of its point at index `slot`, in [0, `point_weight`)."""
        if self.index.max_weight <= 1:
            return samples.drop("slot", "point_weight")
        samples, members = self._shared_points(samples)
        members = _with_salt_bucket(members, BUCKET_POINTS)
        bucket_window = Window.partitionBy("point_id", "bucket").orderBy("member_id")
        numbered = members.withColumn("slot", F.row_number().over(bucket_window) - 1)
        if self.index.max_weight > BUCKET_POINTS:
            cumulative_count = F.sum("count").over(
                Window.partitionBy("point_id").orderBy("bucket")
            )
            bucket_sizes = members.groupBy("point_id", "bucket").count()
            bucket_offsets = bucket_sizes.select(
                "point_id", "bucket", (cumulative_count - F.col("count")).alias("start")
            )
            numbered = numbered.join(bucket_offsets, ["point_id", "bucket"])
            numbered = numbered.withColumn("slot", F.expr("start + slot"))
        if not (self._members_are_few or is_materialized(samples)):
            # Single-point and shared locations take separate branches, so materialize to run the upstream search once.
            samples = materialize(samples)
        return self._identify(samples, numbered, "slot").drop("point_weight")

    @property
    def _members_are_few(self) -> bool:
        """Whether the points at shared locations can be broadcast. They number at most twice the duplicates."""
        return 2 * (self.index.weight - self.index.rows) <= MAX_BROADCAST_POINTS

    def _shared_points(self, asking: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the input rows and a `point_id` to `member_id` lookup covering at least the shared locations."""
        shared_locations = self.index.points.filter("weight > 1").withColumnRenamed(
            "id", "point_id"
        )
        members = self.points.withColumnRenamed("id", "member_id")
        if self._members_are_few:
            return asking, members.join(
                F.broadcast(shared_locations.select("point_id", "x", "y", "weight")),
                ["x", "y"],
            )
        join_fn = (
            salted_join if self.index.max_weight > BUCKET_POINTS else DataFrame.join
        )
        return asking, join_fn(members, shared_locations, ["x", "y"])

    def _identify(
        self, rows: DataFrame, members: DataFrame, part: str, fan_out: int = 1
    ) -> DataFrame:
        """Resolve location ids to point ids by joining `members` on `point_id` and `part`.

        Rows for single-point locations already have the right id and are never shuffled. The other
        rows are skewed, as many users match the same few locations, so their join is salted by row.
        """
        join_key = ["point_id", part]
        members = members.select(*join_key, "member_id")
        if self._members_are_few and fan_out == 1:
            joined = rows.join(F.broadcast(members), join_key, "left")
        else:
            shared_rows = rows.filter("point_weight > 1")
            shared_rows = (
                shared_rows
                if is_materialized(shared_rows)
                else materialize(shared_rows)
            )
            joined = HotKeys(shared_rows, join_key, fan_out).join(shared_rows, members)
            joined = joined.unionByName(
                rows.filter("point_weight = 1"), allowMissingColumns=True
            )
        return joined.withColumn("point_id", F.coalesce("member_id", "point_id")).drop(
            part, "member_id"
        )


def _with_salt_bucket(members: DataFrame, bucket_size: int) -> DataFrame:
    return members.selectExpr(
        "*", f"pmod(xxhash64(member_id), (weight - 1) div {bucket_size} + 1) AS bucket"
    )
