"""Shared CTEs and SQL fragments for the brute-force DuckDB reference queries.

They compare all pairs, so they are only suitable for small tables. They share no logic with the Spark jobs.
"""

from geocloak.functions.geometry import EARTH_RADIUS_KM
from geocloak.plans.inputs import K

VALID_POSITION = "abs(x) <= 90 AND abs(y) <= 180"

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"
_NUMBER_PATTERN = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
_WKT_POINT_PATTERN = rf"(?i)^{_WHITESPACE_PATTERN}*point{_WHITESPACE_PATTERN}*\({_WHITESPACE_PATTERN}*{_NUMBER_PATTERN}{_WHITESPACE_PATTERN}+{_NUMBER_PATTERN}{_WHITESPACE_PATTERN}*\){_WHITESPACE_PATTERN}*$"


def d2(a: str, b: str) -> str:
    return f"(({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y))"


def km(a: str, b: str) -> str:
    lat_term, lon_term = (
        f"pow(sin(radians({b}.{axis} - {a}.{axis}) / 2), 2)" for axis in "xy"
    )
    haversine = f"{lat_term} + cos(radians({a}.x)) * cos(radians({b}.x)) * {lon_term}"
    return f"(2 * {EARTH_RADIUS_KM} * asin(least(sqrt({haversine}), 1)))"


def extent(square: str, point: str) -> str:
    """Return SQL for the squared half-diagonal at which the point lies on the square's boundary."""
    dx = f"({point}.x - {square}.cx)"
    dy = f"({point}.y - {square}.cy)"
    return f"(2 * greatest({dx} * {dx}, {dy} * {dy}))"


def in_square(square: str, point: str) -> str:
    return f"({extent(square, point)} < {square}.d2 * pow(2, {square}.rounds))"


def in_box(box: str, point: str, op: str = "<") -> str:
    conditions = (
        f"{box}.min_{axis} {op} {point}.{axis} AND {point}.{axis} {op} {box}.max_{axis}"
        for axis in "xy"
    )
    return f"({' AND '.join(conditions)})"


def knn_subquery(
    queries: str, targets: str, n: int, predicate: str = "true", by_id: bool = True
) -> str:
    """Build a subquery of `user_id`, `id`, `d2` and `rank` for the `n` nearest targets `t` of each query point `q`."""
    return f"""(SELECT * FROM (
        SELECT q.id AS user_id, t.id, {d2("q", "t")} AS d2,
               rank() OVER (PARTITION BY q.id ORDER BY {d2("q", "t")}{", t.id" * by_id})::INT AS rank
        FROM (SELECT q.id, q.x, q.y, list_max(min({d2("q", "t")}, {n})) AS bound
              FROM {queries} q, {targets} t WHERE {predicate} GROUP BY ALL) q, {targets} t
        WHERE {predicate} AND {d2("q", "t")} <= q.bound) WHERE rank <= {n})"""


def anchors_subquery(users: str, pois: str) -> str:
    """Build a subquery that adds each user's nearest POI at nonzero distance as `anchor_id`, `cx`, `cy` and `d2`."""
    return f"""(
        SELECT u.*, p.id AS anchor_id, p.x AS cx, p.y AS cy, n.d2
        FROM {knn_subquery(users, pois, 1, f"{d2('q', 't')} > 0")} n
        JOIN {users} u ON u.id = n.user_id JOIN {pois} p ON p.id = n.id)"""


def squares_subquery(anchors: str, pois: str, k: int | str = K) -> str:
    """Build a subquery that adds the final `rounds` and `n_candidates` to each anchor row."""
    return f"""(
        SELECT s.*, count(*) AS n_candidates
        FROM (SELECT a.* EXCLUDE (kth), min(r.range)::INT AS rounds
              FROM (SELECT a.*, list_sort(list({extent("a", "p")}))[any_value({k})] AS kth
                    FROM {anchors} a, {pois} p GROUP BY ALL) a, range(900) r
              WHERE kth < d2 * pow(2, r.range) GROUP BY ALL) s, {pois} p
        WHERE {in_square("s", "p")} GROUP BY ALL)"""


def square_bounds_sql(rounds: int | str = "rounds") -> str:
    half_side = f"sqrt(d2 * pow(2, {rounds}) / 2)"
    return f"cx - {half_side} AS min_x, cy - {half_side} AS min_y, cx + {half_side} AS max_x, cy + {half_side} AS max_y"


USERS_CTE = f"users AS (SELECT user_id AS id, x, y, k_level FROM app_users WHERE {VALID_POSITION})"
POINTS_CTE = (
    f"points AS (SELECT poi_id AS id, x, y, category FROM pois WHERE {VALID_POSITION})"
)
REPORTS_CTE = f"reports AS (SELECT DISTINCT report_id AS id, * FROM location_reports WHERE {VALID_POSITION})"
TRACKED_REPORTS_CTE = f"""{REPORTS_CTE},
tracked AS (SELECT * FROM reports WHERE user_id IS NOT NULL AND reported_at IS NOT NULL)"""

BOXES_CTE = """boxes AS (
    SELECT box_id, least(x1, x2) AS min_x, least(y1, y2) AS min_y,
           greatest(x1, x2) AS max_x, greatest(y1, y2) AS max_y
    FROM query_boxes WHERE abs(x1) <= 90 AND abs(x2) <= 90 AND abs(y1) <= 180 AND abs(y2) <= 180)"""

NODES_CTE = f"""parsed AS (
    SELECT id, geom, editor_id, count(*) AS copies,
           try_cast(regexp_extract(geom, '{_WKT_POINT_PATTERN}', 2) AS DOUBLE) AS x,
           try_cast(regexp_extract(geom, '{_WKT_POINT_PATTERN}', 1) AS DOUBLE) AS y,
           coalesce(regexp_full_match(geom, '{_WHITESPACE_PATTERN}*'), true) AS is_blank
    FROM nodes GROUP BY id, geom, editor_id),
usable AS (SELECT id, x, y, editor_id FROM parsed WHERE {VALID_POSITION})"""

ANCHORS_CTE = (
    f"{USERS_CTE}, {POINTS_CTE}, anchors AS {anchors_subquery('users', 'points')}"
)
SQUARES_CTE = f"{ANCHORS_CTE}, squares AS {squares_subquery('anchors', 'points')}"

MERGED_POIS_CTE = f"""winners AS (
    SELECT * FROM poi_changes
    QUALIFY row_number() OVER (PARTITION BY poi_id ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
    SELECT poi_id, x, y, category, changed_at FROM winners WHERE change_kind != 'delete'
    UNION ALL SELECT poi_id, x, y, category, NULL FROM pois ANTI JOIN winners USING (poi_id)),
new_points AS (SELECT poi_id AS id, x, y FROM merged WHERE {VALID_POSITION})"""
