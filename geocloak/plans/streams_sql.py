"""Brute-force DuckDB reference queries for the final results of the `streams` jobs that use no random sampling."""

from geocloak.plans.inputs import K
from geocloak.plans.inputs_sql import (
    BOXES_CTE,
    MERGED_POIS_CTE,
    NODES_CTE,
    POINTS_CTE,
    SQUARES_CTE,
    TRACKED_REPORTS_CTE,
    in_box,
    in_square,
)

STREAM_NODE_INGEST = f"""WITH {NODES_CTE}
SELECT id, usable.x IS NOT NULL AS accepted, usable.x, usable.y FROM parsed LEFT JOIN usable USING (id)"""

STREAM_LATEST_POSITIONS = f"""WITH {TRACKED_REPORTS_CTE}
SELECT user_id, report_id, reported_at, x, y FROM tracked
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reported_at DESC, report_id DESC) = 1"""

STREAM_AREA_OCCUPANCY = f"""WITH {TRACKED_REPORTS_CTE}
SELECT area_id, to_timestamp(floor(epoch(reported_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_reports, count(DISTINCT user_id) AS n_users, n_users < {K} AS too_few
FROM service_areas a JOIN tracked r ON {in_box("a", "r")} GROUP BY 1, 2"""

STREAM_BOX_ANONYMITY = f"""WITH {BOXES_CTE}, {POINTS_CTE}, {MERGED_POIS_CTE},
both_states AS (SELECT x, y, false AS is_new FROM points UNION ALL SELECT x, y, true FROM new_points)
SELECT box_id, count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_after,
       n_before >= {K} AND n_after < {K} AS lost_anonymity
FROM boxes b LEFT JOIN both_states p ON {in_box("b", "p")} GROUP BY box_id"""

STREAM_SQUARE_EXITS = f"""WITH {SQUARES_CTE}, {TRACKED_REPORTS_CTE},
visits AS (
    SELECT report_id, user_id, reported_at, {in_square("s", "r")} AS inside
    FROM tracked r JOIN squares s ON s.id = r.user_id)
SELECT report_id, user_id, reported_at, lag(report_id) OVER history AS previous_report_id
FROM visits WINDOW history AS (PARTITION BY user_id ORDER BY reported_at, report_id)
QUALIFY lag(inside) OVER history AND NOT inside"""
