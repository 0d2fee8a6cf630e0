"""Brute-force DuckDB reference queries for the jobs in `ingest`."""

from geocloak.plans.inputs_sql import (
    MERGED_POIS_CTE,
    NODES_CTE,
    POINTS_CTE,
    VALID_POSITION,
)

EXPORTED_NODES = (
    "SELECT id, revision, editor_id, tstamp, changeset_id, tags, geom FROM nodes"
)

LOAD_NODES_CSV = f"WITH {NODES_CTE} SELECT id, x, y FROM usable"

LOAD_NODES_FROM_DATABASE = LOAD_NODES_CSV

EXTRACT_COORDINATES_IN_DATABASE = LOAD_NODES_CSV

QUARANTINE_BAD_NODES = f"""WITH {NODES_CTE}
SELECT id, geom,
       CASE WHEN is_blank THEN 'missing' WHEN x IS NULL THEN 'malformed' ELSE 'out_of_range' END
       AS reason, copies
FROM parsed WHERE ({VALID_POSITION}) IS NOT TRUE"""

NODE_GEOMETRIES = f"WITH {NODES_CTE} SELECT id, y AS x, x AS y FROM parsed WHERE isfinite(x) AND isfinite(y)"

POIS_LONGITUDE_FIRST = (
    f"WITH {POINTS_CTE} SELECT id AS poi_id, y AS x, x AS y FROM points"
)

POIS_IN_ID_ORDER = (
    f"WITH {POINTS_CTE} SELECT id AS poi_id, x, y FROM points ORDER BY id"
)

LOAD_POIS_FROM_DATABASE = POIS_IN_ID_ORDER

POIS_UP_TO_ID = f"""WITH {POINTS_CTE}
SELECT id AS poi_id, x, y FROM points
QUALIFY row_number() OVER (ORDER BY id) <= ceil(count(*) OVER () / 2)"""

SELECT_POIS_AND_USERS = f"""WITH {NODES_CTE}
SELECT id, x, y, row_number() OVER (ORDER BY id) <= ceil(count(*) OVER () / 30) AS is_user
FROM usable QUALIFY row_number() OVER (ORDER BY id) <= ceil(count(*) OVER () / 2)"""

SHARED_LOCATIONS = f"""WITH {NODES_CTE}
SELECT x + 0 AS x, y + 0 AS y, count(*) AS n_nodes, min(id) AS first_id,
       count(DISTINCT editor_id) AS n_editors
FROM usable GROUP BY ALL HAVING count(*) > 1"""

MERGE_POI_CHANGES = f"WITH {MERGED_POIS_CTE} SELECT * FROM merged"
