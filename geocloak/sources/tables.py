"""The service's tables, each stored as a Parquet dataset `<name>.parquet` in a shared data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Throughout, x is latitude and y is longitude, in degrees.
SCHEMAS = {
    "nodes": (
        "id bigint, revision int, editor_id bigint, tstamp timestamp, changeset_id bigint, "
        "tags string, geom string"
    ),
    "pois": "poi_id bigint, x double, y double, category string",
    "app_users": "user_id bigint, x double, y double, k_level int",
    "location_reports": (
        "report_id bigint, user_id bigint, reported_at timestamp, received_at timestamp, "
        "x double, y double, heading double, speed double"
    ),
    "friend_links": "user_id bigint, friend_id bigint, linked_at timestamp",
    "query_boxes": "box_id bigint, x1 double, y1 double, x2 double, y2 double",
    "poi_changes": (
        "change_id bigint, poi_id bigint, change_kind string, changed_at timestamp, "
        "x double, y double, category string"
    ),
    "service_areas": (
        "area_id bigint, area_name string, min_x double, min_y double, max_x double, max_y double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without filtering out invalid rows."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
