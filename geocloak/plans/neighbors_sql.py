"""Brute-force DuckDB reference queries for the deterministic jobs in `neighbors`."""

from geocloak.plans.inputs import NN, K
from geocloak.plans.inputs_sql import POINTS_CTE, USERS_CTE, d2, knn_subquery

_OTHER_USERS_CTE = (
    f"{USERS_CTE}, others AS {knn_subquery('users', 'users', NN, 'q.id != t.id')}"
)

KNN_QUERY = f"""WITH {POINTS_CTE}, centre AS (SELECT 0 AS id, 47.25::DOUBLE AS x, -31.5::DOUBLE AS y)
SELECT rank, id AS poi_id, sqrt(d2) AS distance FROM {knn_subquery("centre", "points", 50)}"""

KNN_JOIN = f"""WITH {USERS_CTE}, {POINTS_CTE}
SELECT user_id, rank, id AS poi_id, sqrt(d2) AS distance FROM {knn_subquery("users", "points", NN)}"""

KNN_JOIN_ALL_TIES = f"""WITH {USERS_CTE}, {POINTS_CTE}
SELECT user_id, id AS poi_id, rank, sqrt(d2) AS distance
FROM {knn_subquery("users", "points", NN, by_id=False)}"""

NEARBY_POIS_ELSEWHERE = f"SELECT * FROM ({KNN_JOIN}) WHERE distance > 0"

NEAREST_OTHER_USERS = f"""WITH {_OTHER_USERS_CTE}
SELECT user_id, rank, id AS nearest_neighbor_id, sqrt(d2) AS distance FROM others"""

PUBLISH_NEIGHBOR_TABLE = f"""WITH {USERS_CTE}
SELECT user_id, rank, id AS nearest_neighbor_id, sqrt(d2) AS distance
FROM {knn_subquery("users", "users", NN)}"""

EXPORT_NEIGHBOR_LISTS = f"""WITH {_OTHER_USERS_CTE},
lists AS (SELECT user_id, list(id ORDER BY rank) AS ids, sqrt(max(d2)) AS reach FROM others GROUP BY 1)
SELECT id AS user_id, coalesce(ids, []) AS neighbor_ids, reach
FROM users LEFT JOIN lists ON lists.user_id = users.id"""

REVERSE_NEIGHBOR_COUNTS = f"""WITH {_OTHER_USERS_CTE}
SELECT u.id AS user_id, count(fan.id) AS listed_by, count(back.id) AS n_mutual
FROM users u LEFT JOIN others fan ON fan.id = u.id
LEFT JOIN others back ON back.user_id = fan.id AND back.id = fan.user_id GROUP BY u.id"""

USERS_WITHIN_RADIUS = f"""WITH {USERS_CTE}
SELECT u.id AS user_id, count(*) - 1 AS n_users, count(friend_id) FILTER (u.id != v.id) AS n_friends
FROM users u JOIN users v ON {d2("u", "v")} <= 1e-6
LEFT JOIN (SELECT DISTINCT user_id, friend_id FROM friend_links) l
  ON l.user_id = u.id AND l.friend_id = v.id
GROUP BY u.id"""

MUTUAL_NEIGHBOR_GROUPS = f"""WITH RECURSIVE {_OTHER_USERS_CTE},
links AS MATERIALIZED (SELECT user_id, id FROM others INTERSECT SELECT id, user_id FROM others),
reached(id, origin) AS (
    SELECT id, id FROM users
    UNION SELECT l.id, r.origin FROM reached r JOIN links l ON l.user_id = r.id WHERE r.origin < l.id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT id AS user_id, min(origin) AS group_id FROM reached GROUP BY id)"""

POI_DENSITY_CLUSTERS = f"""WITH RECURSIVE {POINTS_CTE},
near AS MATERIALIZED (SELECT a.id, b.id AS other FROM points a, points b WHERE {d2("a", "b")} <= 2.5e-7),
cores AS MATERIALIZED (SELECT id FROM near GROUP BY id HAVING count(*) >= {K}),
reached(id, origin) AS (
    SELECT id, id FROM cores
    UNION SELECT n.other, r.origin FROM reached r JOIN near n USING (id)
    WHERE r.origin < n.other AND n.other IN (SELECT id FROM cores)),
clusters AS (SELECT id AS other, min(origin) AS cluster FROM reached GROUP BY id)
SELECT id AS poi_id, count(*) >= {K} AS is_core, min(cluster) AS cluster_id
FROM near LEFT JOIN clusters USING (other) GROUP BY id"""
