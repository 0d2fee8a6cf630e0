"""Jobs that persist points partitioned by spatial region and query them in later runs.

Jobs in other modules that accept a `store` option query such a store instead of the POI table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.operators.knn import knn_join
from geocloak.operators.ranges import count_in_boxes
from geocloak.plans.inputs import (
    NN,
    resolve_output_folder,
    read_boxes,
    read_nodes,
    read_pois,
)
from geocloak.sources.regions import RegionStore


def store_poi_catalogue(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Writes the POIs to `output` by quadtree tile for later cloaking jobs and returns the distinct locations."""
    store = RegionStore(spark, resolve_output_folder(spark, output))
    store.write(read_pois(spark, data_dir))
    return store.places().index.points.selectExpr(
        "id AS first_id", "x", "y", "weight AS n_pois"
    )


def search_stored_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    nn: int = NN,
    parts: int = 16,
    store: str | None = None,
) -> DataFrame:
    """Counts the nodes in each box and lists those nearest to its centre, using a region store.

    The nodes are read and written to `store` in `parts` regions only if the store does not exist yet.
    """
    store = resolve_output_folder(spark, store)
    if not (region_store := RegionStore(spark, store)).exists():
        region_store.write(read_nodes(spark, data_dir), parts)
    return search_store(store, read_boxes(spark, data_dir), nn)


def search_store(store: str, boxes: DataFrame, nn: int) -> DataFrame:
    """Returns each box's edge-inclusive point count (`n_with_edges`) and the `nn` ranked `nearest_ids` to its centre.

    Reads only from `store` and does not modify it. Scans the regions that intersect a box's edge or may contain
    its centre's neighbours. Regions fully inside a box are counted from the partition metadata.
    """
    places = RegionStore(boxes.sparkSession, store).places()
    centres = boxes.selectExpr(
        "box_id AS id", "(min_x + max_x) / 2 AS x", "(min_y + max_y) / 2 AS y"
    )
    ranked_ids = F.expr(
        "sort_array(collect_list(struct(rank, target_id))).target_id AS ids"
    )
    nearest = (
        knn_join(centres, places, nn)
        .groupBy(F.col("query_id").alias("box_id"))
        .agg(ranked_ids)
    )
    joined = count_in_boxes(boxes, places).join(nearest, "box_id", "left")
    return joined.selectExpr(
        "box_id", "n_with_edges", "coalesce(ids, array()) AS nearest_ids"
    )
