"""Brute-force DuckDB reference queries for the jobs in `stores`."""

from geocloak.plans.inputs import NN
from geocloak.plans.inputs_sql import (
    BOXES_CTE,
    NODES_CTE,
    POINTS_CTE,
    in_box,
    knn_subquery,
)

STORE_POI_CATALOGUE = f"WITH {POINTS_CTE} SELECT min(id) AS first_id, x, y, count(*) AS n_pois FROM points GROUP BY x, y"

SEARCH_STORED_REGIONS = f"""WITH {BOXES_CTE}, {NODES_CTE},
centres AS (SELECT box_id AS id, (min_x + max_x) / 2 AS x, (min_y + max_y) / 2 AS y FROM boxes),
lists AS (SELECT user_id AS box_id, list(id ORDER BY rank) AS ids FROM {knn_subquery("centres", "usable", NN)} GROUP BY ALL),
counts AS (
    SELECT box_id, count(id) AS n_with_edges FROM boxes b LEFT JOIN usable p ON {in_box("b", "p", "<=")} GROUP BY ALL)
SELECT box_id, n_with_edges, coalesce(ids, []) AS nearest_ids FROM counts LEFT JOIN lists USING (box_id)"""
