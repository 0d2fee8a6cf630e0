"""Brute-force DuckDB reference queries for the `private_search` results that do not depend on random sampling."""

from geocloak.plans.inputs import NN
from geocloak.plans.inputs_sql import (
    NODES_CTE,
    anchors_subquery,
    knn_subquery,
    squares_subquery,
)

GROUND_TRUTH_NEIGHBORS = f"""WITH {NODES_CTE}
SELECT user_id, rank, id AS nearest_neighbor_id, sqrt(d2) AS distance
FROM {knn_subquery("usable", "usable", NN)}"""

PRIVATE_RUN_REPORT = f"""WITH {NODES_CTE},
alone AS (SELECT id, x, y FROM usable QUALIFY count(*) OVER (PARTITION BY x, y) = 1),
anchors AS {anchors_subquery("alone", "usable")}, squares AS {squares_subquery("anchors", "usable")},
totals AS (SELECT count(*) AS n_cloaked, coalesce(max(rounds), 0) AS last_round FROM squares)
SELECT r.range::INT AS round, (SELECT count(*) FROM squares WHERE rounds > r.range) AS pending,
       (SELECT count(*) FROM usable) AS n_users, n_cloaked, n_cloaked * least({NN}, n_cloaked) AS n_pairs
FROM totals, range(900) r WHERE r.range <= last_round"""
