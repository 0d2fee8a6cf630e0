"""Validated input readers and default settings shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocloak.functions.geometry import is_valid_lat_lon
from geocloak.operators.geometry import make_boxes
from geocloak.operators.places import Places
from geocloak.operators.points import node_points, valid_points
from geocloak.sources.nodes_csv import write_nodes_csv
from geocloak.sources.regions import RegionStore
from geocloak.sources.scratch import new_scratch_folder
from geocloak.sources.tables import read_table

# Default anonymity level and number of nearest neighbours.
K = 10
NN = 5

# Default seed for experiments. Surrogates published in production require a secret seed.
SEED = 5


def read_users(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the users with a valid position as a point table with the extra `columns`."""
    return valid_points(read_table(spark, data_dir, "app_users"), "user_id", *columns)


def read_users_with_levels(
    spark: SparkSession, data_dir: str, default_k: int
) -> DataFrame:
    """Read the users with their chosen anonymity level `k`, using `default_k` if it is null or not positive."""
    return read_users(spark, data_dir, f"if(k_level >= 1, k_level, {default_k:d}) AS k")


def read_pois(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the POIs with a valid position as a point table with the extra `columns`."""
    return valid_points(read_table(spark, data_dir, "pois"), "poi_id", *columns)


def open_pois(
    spark: SparkSession, data_dir: str, store_path: str | None
) -> DataFrame | RegionStore:
    """Return the POI source for a single query: the region store at `store_path` if given, else the POIs in `data_dir`."""
    return RegionStore(spark, store_path) if store_path else read_pois(spark, data_dir)


def open_poi_catalogue(
    spark: SparkSession, data_dir: str, store_path: str | None
) -> DataFrame | Places:
    """Return the POI source for spatial joins, chosen as in `open_pois`."""
    return (
        RegionStore(spark, store_path).places()
        if store_path
        else read_pois(spark, data_dir)
    )


def read_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the reports with a valid position as a deduplicated point table with the extra `columns`."""
    reports = read_table(spark, data_dir, "location_reports")
    return valid_points(reports, "report_id", *columns).distinct()


def read_nodes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the valid nodes as a deduplicated point table with the extra `columns`."""
    return node_points(read_table(spark, data_dir, "nodes"), *columns)


def read_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the query boxes with two valid corners as a box table."""
    corners = read_table(spark, data_dir, "query_boxes")
    return make_boxes(
        corners.filter(is_valid_lat_lon("x1", "y1") & is_valid_lat_lon("x2", "y2")),
        "x1",
        "y1",
        "x2",
        "y2",
    )


def export_nodes(spark: SparkSession, data_dir: str) -> str:
    """Export the node table to a scratch directory in the map's CSV format, and return the path."""
    export_dir = new_scratch_folder(spark, "node-export")
    write_nodes_csv(read_table(spark, data_dir, "nodes"), export_dir)
    return export_dir


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_folder(spark, "output")
