"""Brute-force DuckDB reference queries for the jobs in `movement`."""

from geocloak.plans.inputs import NN
from geocloak.plans.inputs_sql import (
    REPORTS_CTE,
    TRACKED_REPORTS_CTE,
    USERS_CTE,
    d2,
    km,
)

_MOVED_REPORTS_CTE = f"""{REPORTS_CTE},
moved AS (
    SELECT report_id, x, y, x + speed * cos(radians(heading)) AS new_x,
           y + speed * sin(radians(heading)) AS new_y
    FROM reports WHERE isfinite(speed) AND isfinite(heading))"""

OFFSET_POINTS = f"WITH {_MOVED_REPORTS_CTE} SELECT report_id, new_x, new_y FROM moved"

MOVEMENT_BOXES = f"""WITH {_MOVED_REPORTS_CTE}
SELECT report_id, least(x, new_x) AS min_x, least(y, new_y) AS min_y,
       greatest(x, new_x) AS max_x, greatest(y, new_y) AS max_y
FROM moved"""

DISTANCES_FROM_HOME = f"""WITH {REPORTS_CTE}, {USERS_CTE}
SELECT report_id, user_id, sqrt({d2("r", "u")}) AS distance
FROM reports r JOIN users u ON u.id = r.user_id"""

HAVERSINE_DISTANCES = f"""WITH {USERS_CTE}
SELECT DISTINCT user_id, friend_id, {km("u", "f")} AS km, sqrt({d2("u", "f")}) AS distance
FROM friend_links JOIN users u ON u.id = user_id JOIN users f ON f.id = friend_id"""

DAILY_NEIGHBOR_CHANGES = f"""WITH {TRACKED_REPORTS_CTE},
daily AS (
    SELECT make_timestamp(epoch_us(reported_at))::DATE AS report_date, user_id, x, y FROM tracked
    QUALIFY row_number() OVER (
        PARTITION BY user_id, report_date ORDER BY reported_at DESC, report_id DESC) = 1),
lists AS (
    SELECT a.report_date, a.user_id,
           coalesce(min_by(b.user_id, ({d2("a", "b")}, b.user_id), {NN})
                    FILTER (a.user_id != b.user_id), []) AS neighbor_ids
    FROM daily a JOIN daily b USING (report_date) GROUP BY ALL)
SELECT today.*,
       CASE WHEN earlier.user_id IS NOT NULL
            THEN len(list_intersect(today.neighbor_ids, earlier.neighbor_ids)) END AS n_kept
FROM lists today LEFT JOIN lists earlier
  ON earlier.user_id = today.user_id AND earlier.report_date = today.report_date - 1"""
