"""Brute-force DuckDB reference queries for the deterministic jobs in `boxes`."""

from geocloak.plans.boxes import CAPITAL_QUARTER
from geocloak.plans.inputs import K
from geocloak.plans.inputs_sql import BOXES_CTE, POINTS_CTE, in_box

_CAPITAL_QUARTER_BOX = (
    f"(VALUES {tuple(CAPITAL_QUARTER)}) b(min_x, min_y, max_x, max_y)"
)

RANGE_QUERY = f"""WITH {POINTS_CTE}
SELECT id AS poi_id, x, y, NOT {in_box("b", "p")} AS on_edge
FROM points p, {_CAPITAL_QUARTER_BOX} WHERE {in_box("b", "p", "<=")}"""

RANGE_COUNT = f"""
SELECT count(*) AS n_with_edges, count(*) FILTER (NOT on_edge) AS n_inside FROM ({RANGE_QUERY})"""

BOXES_FROM_CORNERS = (
    f"WITH {BOXES_CTE} SELECT *, (max_x - min_x) * (max_y - min_y) AS area FROM boxes"
)

CONTAINMENT_JOIN = f"""WITH {BOXES_CTE}, {POINTS_CTE}
SELECT box_id, id AS poi_id, x, y FROM boxes b JOIN points p ON {in_box("b", "p")}"""

COUNT_IN_BOXES = f"""WITH {BOXES_CTE}, {POINTS_CTE}
SELECT box_id, count(id) FILTER ({in_box("b", "p")}) AS n_points, count(id) AS n_with_edges,
       n_points >= {K} AS satisfied
FROM boxes b LEFT JOIN points p ON {in_box("b", "p", "<=")} GROUP BY box_id"""

PAD_BOXES_UNTIL = f"""WITH {BOXES_CTE}, {POINTS_CTE},
padded AS (
    SELECT box_id, n_steps, min_x - pad AS min_x, min_y - pad AS min_y,
           max_x + pad AS max_x, max_y + pad AS max_y
    FROM boxes, (SELECT range::INT AS n_steps, range * 0.0001::DOUBLE AS pad FROM range(11))),
counted AS (
    SELECT b.*, count(id) AS n_points FROM padded b LEFT JOIN points p ON {in_box("b", "p")}
    GROUP BY ALL)
SELECT *, n_points >= {K} AS satisfied FROM counted WHERE n_points >= {K} OR n_steps = 10
QUALIFY row_number() OVER (PARTITION BY box_id ORDER BY n_steps) = 1"""
