"""Brute-force DuckDB reference queries for the jobs in `squares`."""

from geocloak.plans.inputs import K
from geocloak.plans.inputs_sql import (
    ANCHORS_CTE,
    MERGED_POIS_CTE,
    NODES_CTE,
    SQUARES_CTE,
    anchors_subquery,
    square_bounds_sql,
    extent,
    in_square,
    squares_subquery,
)

NEAREST_DISTINCT_POI = f"""WITH {ANCHORS_CTE}
SELECT id AS user_id, anchor_id, cx AS anchor_x, cy AS anchor_y, sqrt(d2) AS distance,
       (SELECT count(*) FROM points p WHERE p.x = a.x AND p.y = a.y) AS n_skipped
FROM anchors a"""

NODE_SQUARE_CENTRES = f"""WITH {NODES_CTE},
alone AS (SELECT * FROM usable QUALIFY count(*) OVER (PARTITION BY x, y) = 1)
SELECT id AS user_id, anchor_id, cx, cy, d2 FROM {anchors_subquery("alone", "usable")}"""

FIRST_SQUARES = f"WITH {ANCHORS_CTE} SELECT id AS user_id, sqrt(d2) AS half_diag, {square_bounds_sql(0)} FROM anchors"

ENLARGED_SQUARES = f"WITH {ANCHORS_CTE} SELECT id AS user_id, 2 AS rounds, {square_bounds_sql(2)} FROM anchors"

FIRST_SQUARE_ANONYMITY = f"""WITH {ANCHORS_CTE}
SELECT a.id AS user_id, {square_bounds_sql(0)}, count(*) AS n_points, count(*) >= {K} AS satisfied
FROM anchors a JOIN points p ON {extent("a", "p")} < d2 GROUP BY ALL"""

FIXED_BLUR_ANONYMITY = f"""WITH {ANCHORS_CTE}
SELECT a.id AS user_id, count(*) AS n_points, count(*) >= {K} AS satisfied
FROM anchors a JOIN points p ON {extent("a", "p")} < d2 * 32 GROUP BY ALL"""

K_ANONYMOUS_SQUARES = f"""WITH {SQUARES_CTE}
SELECT id AS user_id, anchor_id, rounds, n_candidates, {square_bounds_sql()} FROM squares"""

ANONYMITY_SETS = f"""WITH {SQUARES_CTE}
SELECT s.id AS user_id, p.id AS poi_id, p.x, p.y FROM squares s JOIN points p ON {in_square("s", "p")}"""

TIERED_SQUARES = f"""WITH {ANCHORS_CTE}, wishes AS (SELECT *, unnest([{K}, 50]) AS k FROM anchors)
SELECT id AS user_id, k, rounds, n_candidates, {square_bounds_sql()} FROM {squares_subquery("wishes", "points", "k")}"""

PERSONAL_K_SQUARES = f"""WITH {ANCHORS_CTE},
levels AS (SELECT id, CASE WHEN k_level >= 1 THEN k_level ELSE {K} END AS k FROM users),
wishes AS (SELECT * FROM anchors JOIN levels USING (id))
SELECT id AS user_id, levels.k, rounds, n_candidates, sqrt(d2 * pow(2, rounds) / 2) AS half_side
FROM levels LEFT JOIN {squares_subquery("wishes", "points", "k")} USING (id)"""

DISTINCT_PLACE_SQUARES = f"""WITH {SQUARES_CTE}, places AS (SELECT DISTINCT x, y FROM points)
SELECT s.id AS user_id, s.rounds, s.n_candidates AS n_places, count(*) AS n_points,
       s.rounds - usual.rounds AS extra_rounds
FROM {squares_subquery("anchors", "places")} s JOIN squares usual USING (id)
JOIN points p ON {in_square("s", "p")} GROUP BY ALL"""

POPULATED_SQUARES = f"""WITH {SQUARES_CTE},
sizes AS (
    SELECT s.id, s.cx, s.cy, s.d2, min(r.range)::INT AS rounds
    FROM squares s JOIN {squares_subquery("anchors", "users", 5)} by_users USING (id), range(900) r
    WHERE r.range >= greatest(s.rounds, by_users.rounds) AND {extent("s", "s")} < s.d2 * pow(2, r.range)
    GROUP BY ALL)
SELECT s.id AS user_id, rounds, count(*) AS n_users, sqrt(d2 * pow(2, rounds) / 2) AS half_side
FROM sizes s JOIN users u ON {in_square("s", "u")} GROUP BY ALL"""

RESUME_SQUARE_EXPANSION = f"""WITH {SQUARES_CTE}
SELECT id AS user_id, rounds, n_candidates, CASE WHEN rounds <= 3 THEN 1 ELSE 2 END AS finished_in_run
FROM squares"""

REFRESH_SQUARES_AFTER_CHANGES = f"""WITH {SQUARES_CTE}, {MERGED_POIS_CTE},
new_anchors AS {anchors_subquery("users", "new_points")}
SELECT id AS user_id,
       a.anchor_id AS old_anchor_id, a.rounds AS old_rounds, a.n_candidates AS old_candidates,
       b.anchor_id AS new_anchor_id, b.rounds AS new_rounds, b.n_candidates AS new_candidates
FROM squares a FULL JOIN {squares_subquery("new_anchors", "new_points")} b USING (id)
WHERE (a.anchor_id, a.rounds, a.n_candidates) IS DISTINCT FROM (b.anchor_id, b.rounds, b.n_candidates)"""
