"""Jobs that ingest, validate and filter nodes and POIs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.maintenance.catalogue import PoiCatalogue
from geocloak.operators import points
from geocloak.operators.ordering import order_by_id
from geocloak.plans.inputs import (
    export_nodes,
    resolve_output_folder,
    read_nodes,
    read_pois,
)
from geocloak.sources import database
from geocloak.sources.nodes_csv import read_nodes_csv
from geocloak.sources.regions import RegionStore
from geocloak.sources.results import write_results
from geocloak.sources.scratch import materialize
from geocloak.sources.tables import read_table

# Extracts the coordinates from WKT 'POINT(y x)' in Derby SQL. PostGIS would use ST_Y and ST_X.
COORDINATES_FROM_WKT = """
    SELECT "id", DOUBLE(SUBSTR("geom", gap + 1, LENGTH("geom") - gap - 1)) AS "x",
           DOUBLE(SUBSTR("geom", 7, gap - 7)) AS "y"
    FROM (SELECT "id", "geom", LOCATE(' ', "geom") AS gap FROM nodes) located"""


def exported_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all node rows and columns through the gzip CSV export, as a downstream consumer would read them."""
    return read_nodes_csv(spark, export_nodes(spark, data_dir))


def load_nodes_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load a node CSV export and write it to `<output>/points` as a validated point table sorted by id.

    `path` is the export to load. It defaults to a fresh export of the nodes in `data_dir`.
    """
    nodes = read_nodes_csv(spark, path or export_nodes(spark, data_dir))
    sorted_points = order_by_id(materialize(points.node_points(nodes)))
    return write_results(
        sorted_points, f"{resolve_output_folder(spark, output)}/points"
    )


def quarantine_bad_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Quarantine each invalid node with its rejection `reason` and the number of `copies` of its row.

    Writes the rejected rows with all columns to `<output>/quarantine`, and the accepted and rejected
    counts to `<output>/counts`. If `strict` is set and any node was rejected, raises ValueError after writing.
    """
    output = resolve_output_folder(spark, output)
    nodes = read_table(spark, data_dir, "nodes")
    rejected = write_results(points.rejected_nodes(nodes), f"{output}/quarantine")
    n_rejected = rejected.count()
    counts = nodes.selectExpr(
        f"count(DISTINCT id) - {n_rejected} AS accepted", f"{n_rejected}L AS rejected"
    )
    write_results(counts, f"{output}/counts")
    if strict and n_rejected:
        raise ValueError(f"{n_rejected} nodes are unusable; see {output}/quarantine")
    return rejected.select("id", "geom", "reason", "copies")


def node_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each node's WKT point in its original axis order (longitude as `x`), without range validation."""
    nodes = read_table(spark, data_dir, "nodes").select("id", "geom")
    return points.points_from_wkt(nodes.distinct(), on_error="drop").select(
        "id", "x", "y"
    )


def pois_longitude_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POIs with longitude as `x` and latitude as `y`, the axis order that GIS tools expect."""
    return points.flip_coordinates(read_pois(spark, data_dir)).withColumnRenamed(
        "id", "poi_id"
    )


def pois_in_id_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid POIs sorted by id."""
    return order_by_id(
        read_pois(spark, data_dir).withColumnRenamed("id", "poi_id"), "poi_id"
    )


def pois_up_to_id(
    spark: SparkSession, data_dir: str, *, p: int | None = None
) -> DataFrame:
    """Select the POIs with ids up to `p` as an experiment subset. `p` defaults to the median id."""
    pois = read_pois(spark, data_dir)
    if p is None:
        [(p, _)] = points.id_thresholds(pois, [Fraction(1, 2)])
    return points.filter_by_max_id(pois, p).withColumnRenamed("id", "poi_id")


def select_pois_and_users(
    spark: SparkSession, data_dir: str, *, u: int | None = None, p: int | None = None
) -> DataFrame:
    """Select the nodes with ids up to `p` as POIs, and flag those with ids up to `u` as `is_user`.

    The default thresholds select 1/2 of the nodes as POIs and 1/30 as users.
    """
    nodes = read_nodes(spark, data_dir)
    if u is None or p is None:
        nodes = materialize(nodes)
        (default_u, _), (default_p, _) = points.id_thresholds(
            nodes, [Fraction(1, 30), Fraction(1, 2)]
        )
        u = default_u if u is None else u
        p = default_p if p is None else p
    return points.filter_by_max_id(nodes, p).withColumn("is_user", F.col("id") <= u)


def shared_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations shared by multiple nodes. The main job cannot cloak users at these locations."""
    return points.shared_locations(read_nodes(spark, data_dir, "editor_id"))


def load_pois_from_database(
    spark: SparkSession, data_dir: str, *, url: str | None = None, table: str = "pois"
) -> DataFrame:
    """Read the valid POI coordinates from `table` in the database at the JDBC `url`.

    Without a URL, an embedded database is populated from `data_dir`, which requires a local Spark session.
    """
    raw_pois = _read_from_database(
        read_table(spark, data_dir, "pois"), url, table, "poi_id"
    )
    return points.valid_points(raw_pois, "poi_id").withColumnRenamed("id", "poi_id")


def load_nodes_from_database(
    spark: SparkSession, data_dir: str, *, url: str | None = None, table: str = "nodes"
) -> DataFrame:
    """Read the valid node coordinates over JDBC, as `load_pois_from_database` does for POIs."""
    return points.valid_points(
        _read_from_database(read_nodes(spark, data_dir), url, table, "id"), "id"
    )


def extract_coordinates_in_database(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    query: str | None = None,
) -> DataFrame:
    """Read node positions from a geometry table by pushing down a `query` that returns `id`, `x` and `y`.

    Without a JDBC `url`, an embedded database is populated from `data_dir`, which requires a local Spark session.
    """
    subquery = f"({query or COORDINATES_FROM_WKT}) extracted"
    if url:
        return points.valid_points(database.read_nodes_jdbc(spark, url, subquery), "id")
    with database.embedded_database(spark) as embedded_url:
        database.write_geometries_jdbc(
            read_nodes(spark, data_dir), embedded_url, "nodes"
        )
        return materialize(database.read_nodes_jdbc(spark, embedded_url, subquery))


def store_nodes_by_region(
    spark: SparkSession, data_dir: str, *, parts: int = 16, output: str | None = None
) -> DataFrame:
    """Partition the nodes into `parts` balanced regions, and write `<output>/points` and `<output>/manifest`."""
    store = RegionStore(spark, resolve_output_folder(spark, output))
    store.write(read_nodes(spark, data_dir), parts)
    # The manifest has one row per region, so it is small enough to broadcast.
    return (
        store.read()
        .join(F.broadcast(store.manifest()), "region")
        .select("id", "x", "y", "region", "region_size")
    )


def merge_poi_changes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the catalogue at `<output>/catalogue`, and return the updated catalogue."""
    catalogue = PoiCatalogue(spark, f"{resolve_output_folder(spark, output)}/catalogue")
    catalogue.load(read_table(spark, data_dir, "pois"))
    catalogue.merge(read_table(spark, data_dir, "poi_changes"))
    return catalogue.read()


def _read_from_database(
    fallback_df: DataFrame, url: str | None, table: str, key: str
) -> DataFrame:
    spark = fallback_df.sparkSession
    if url:
        return database.read_nodes_jdbc(spark, url, table, key)
    with database.embedded_database(spark) as embedded_url:
        database.write_points_jdbc(fallback_df, embedded_url, table, key)
        return materialize(database.read_nodes_jdbc(spark, embedded_url, table, key))
