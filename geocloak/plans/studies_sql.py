"""Brute-force DuckDB reference queries for the `studies` jobs that do not use random sampling."""

from geocloak.plans.inputs import NN
from geocloak.plans.inputs_sql import ANCHORS_CTE, knn_subquery

ANCHOR_ONLY_PRECISION = f"""WITH {ANCHORS_CTE},
homes AS (SELECT id, x, y FROM anchors), moved AS (SELECT id, cx AS x, cy AS y FROM anchors)
SELECT count(DISTINCT user_id) AS n_users, count(method.rank) AS hits, count(*) AS ground_total,
       {NN} * n_users AS expected, hits / nullif(expected, 0) AS precision,
       hits / nullif(ground_total, 0) AS recall
FROM {knn_subquery("homes", "homes", NN, by_id=False)} ground
LEFT JOIN {knn_subquery("moved", "moved", NN)} method USING (user_id, id)"""
