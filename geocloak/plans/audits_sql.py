"""Brute-force DuckDB reference queries for the deterministic jobs in `audits`."""

from geocloak.plans.inputs_sql import (
    POINTS_CTE,
    REPORTS_CTE,
    SQUARES_CTE,
    anchors_subquery,
    in_square,
    km,
    squares_subquery,
)

_CANDIDATES_JOIN = f"squares s JOIN points p ON {in_square('s', 'p')}"
_COUNT_AT_POSITION = "count(*) FILTER (p.x = s.x AND p.y = s.y)"

EXPANSION_PROFILE = f"""WITH {SQUARES_CTE}
SELECT range::INT AS round, count(*) FILTER (rounds = range) AS finished,
       count(*) FILTER (rounds > range) AS pending
FROM range(900) JOIN squares ON rounds >= range GROUP BY range"""

TRUE_LOCATION_EXPOSURE = f"""WITH {SQUARES_CTE}
SELECT s.id AS user_id, count(*) AS n_candidates, {_COUNT_AT_POSITION} AS n_at_position,
       {_COUNT_AT_POSITION} / count(*) AS exposure
FROM {_CANDIDATES_JOIN} GROUP BY s.id"""

USERS_PER_SQUARE = f"""WITH {SQUARES_CTE}
SELECT s.id AS user_id, count(*) FILTER (u.id != s.id AND {in_square("s", "u")}) AS n_others,
       any_value({in_square("s", "s")}) AS inside_own, n_others = 0 AS alone
FROM squares s, users u GROUP BY s.id"""

EXPECTED_DISPLACEMENT = f"""WITH {SQUARES_CTE}
SELECT user_id, min(km) AS min_km, avg(km) AS mean_km, max(km) AS max_km
FROM (SELECT s.id AS user_id, {km("s", "p")} AS km FROM {_CANDIDATES_JOIN}) GROUP BY user_id"""

CANDIDATE_CATEGORY_DIVERSITY = f"""WITH {SQUARES_CTE},
kinds AS (
    SELECT s.id, category, count(*) AS n, count(*) OVER (PARTITION BY s.id) AS n_kinds
    FROM {_CANDIDATES_JOIN} WHERE category IS NOT NULL GROUP BY s.id, category
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY n DESC, category) = 1)
SELECT id AS user_id, coalesce(n_kinds, 0) AS n_categories, category AS top_category,
       n / n_candidates AS top_share
FROM squares LEFT JOIN kinds USING (id)"""

SURROGATE_REIDENTIFICATION = f"""WITH {SQUARES_CTE}
SELECT p.id AS poi_id, count(*) AS n_users, sum(1 / n_candidates) AS expected_senders,
       first(s.id ORDER BY n_candidates, s.id) AS likeliest_user_id,
       max(1 / n_candidates) / sum(1 / n_candidates) AS confidence
FROM {_CANDIDATES_JOIN} GROUP BY p.id"""

REPEATED_REPORT_LEAKAGE = f"""WITH {REPORTS_CTE}, {POINTS_CTE},
signed AS (SELECT id, user_id, x, y FROM reports WHERE user_id IS NOT NULL),
anchors AS {anchors_subquery("signed", "points")},
squares AS {squares_subquery("anchors", "points")},
expected AS (
    SELECT s.id, s.user_id, {_COUNT_AT_POSITION} / count(*) AS reveals,
           avg(p.x - s.x) AS dx, avg(p.y - s.y) AS dy
    FROM {_CANDIDATES_JOIN} GROUP BY s.id, s.user_id)
SELECT user_id, count(*) AS n_reports, sum(reveals) AS expected_reveals,
       sqrt(pow(avg(dx), 2) + pow(avg(dy), 2)) AS averaging_error
FROM expected GROUP BY user_id"""

AREA_PRIVACY_REPORT = f"""WITH {SQUARES_CTE},
audited AS (SELECT s.*, {_COUNT_AT_POSITION} AS n_at_position FROM {_CANDIDATES_JOIN} GROUP BY ALL)
SELECT area_id, count(id) AS n_users, avg(rounds) AS mean_rounds,
       quantile_disc(sqrt(d2 * pow(2, rounds) / 2), 0.5) AS median_half_side,
       max(n_candidates) AS max_candidates, count(*) FILTER (n_at_position > 0) AS n_exposed
FROM service_areas LEFT JOIN audited ON x > min_x AND x < max_x AND y > min_y AND y < max_y
GROUP BY area_id"""
