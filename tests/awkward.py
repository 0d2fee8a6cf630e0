"""Small synthetic tables covering the edge cases that commonly break spatial jobs.

The data is skewed: a third of the rows share one location or one user. Other rows lie on an exact grid,
on a line, at the poles or across the date line, are isolated outliers, or have no valid position.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from geocloak.sources.tables import SCHEMAS

HOTSPOT_POSITION = (47.2578125, -31.5078125)
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
INVALID_POSITIONS = [
    (None, None),
    (None, 1.0),
    (math.nan, 1.0),
    (1.0, math.inf),
    (90.5, 0.0),
    (0.0, -999.0),
]
CATEGORIES = [
    "shop",
    "shop",
    "pharmacy",
    "Pharmacy",
    "café",
    "café",
    "ｚ",
    "\U0001f600",
    "",
    None,
]

# Deliberately malformed geometries and edge-case tags.
INVALID_GEOMETRIES = [
    None,
    "",
    " \t\n",
    " ",
    "POINT EMPTY",
    "POINT Z (1 2 3)",
    "POINT(1 2 3)",
    "POINT(1,2)",
    "POINT(1 2",
    "POINT(1 2) x",
    "POINT(NaN 1)",
    "POINT(1d 2)",
    "POINT(١ 2)",
    "POINT(1e999 2)",
    "POINT(10 91)",
    "LINESTRING(" + "1 2," * 3000 + "1 2)",
]
TAGS = [None, "", '"a"=>"b, c"', "ends in \\", '\\"', "two\nlines", "a\r\nb\rc", " x "]
TAGS += ['""', "#", "λ" * 12000]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every table in `SCHEMAS` as Parquet. Tables with no rows given are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in map(str.split, ddl.split(", "))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int) -> None:
    rng = random.Random(seed)
    sites = _generate_sites(rng)
    poi_positions = (
        sites + rng.sample(sites, 20) + [HOTSPOT_POSITION] * 150 + INVALID_POSITIONS
    )
    pois = [
        (i, x, y, rng.choice(CATEGORIES))
        for i, (x, y) in _with_random_ids(rng, poi_positions)
    ]
    user_positions = (
        rng.sample(sites, 70)
        + rng.sample(_generate_sites(rng), 70)
        + [HOTSPOT_POSITION] * 70
        + INVALID_POSITIONS
    )
    privacy_levels = [
        None,
        -1,
        0,
        1,
        2,
        10,
        25,
        200,
        len(poi_positions) - len(INVALID_POSITIONS),
        len(poi_positions),
        2**31 - 1,
    ]
    users = [
        (i, x, y, rng.choice(privacy_levels))
        for i, (x, y) in _with_random_ids(rng, user_positions)
    ]
    write_tables(
        folder,
        pois=pois,
        app_users=users,
        nodes=_generate_nodes(rng, sites),
        location_reports=_generate_reports(rng, users, sites),
        friend_links=_generate_friend_links(rng, users),
        query_boxes=_boxes(rng, sites),
        poi_changes=_generate_poi_changes(rng, pois, sites),
        service_areas=[
            (1, "world", -1000.0, -1000.0, 1000.0, 1000.0),
            (2, "town", 47.0, -32.0, 48.0, -31.0),
            (3, "town", 47.25, -31.5625, HOTSPOT_POSITION[0], -31.5),
            (4, "empty", -60.0, 10.0, -59.9, 10.1),
            (5, "inside out", 48.0, -31.0, 47.0, -32.0),
            (6, "origin", -4.0, -4.0, 4.0, 4.0),
        ],
    )


def _generate_sites(rng: random.Random) -> list[tuple[float, float]]:
    grid = [
        (47.25 + i / 4096, -31.5 - j / 4096) for i in range(-2, 8) for j in range(-2, 8)
    ]
    cluster = [
        (rng.gauss(HOTSPOT_POSITION[0], 0.0008), rng.gauss(HOTSPOT_POSITION[1], 0.0008))
        for _ in range(110)
    ]
    collinear = [(10.0, 20.0 + i * 0.00009) for i in range(40)]
    date_line = [
        (rng.gauss(-17, 0.01), rng.choice((-1, 1)) * rng.uniform(179.99, 180))
        for _ in range(20)
    ]
    polar = [(rng.uniform(89.99, 90), rng.uniform(-180, 180)) for _ in range(12)]
    outliers = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(15)]
    corner_cases = [
        (90.0, 180.0),
        (-90.0, -180.0),
        (0.0, 0.0),
        (-0.0, 0.0),
        (1e-30, 0.0),
        (47.4, -31.5),
    ]
    return grid + cluster + collinear + date_line + polar + outliers + corner_cases


def _with_random_ids(rng: random.Random, rows: list) -> list[tuple]:
    """Pair each row with a unique random id, mixing negative, small and larger-than-32-bit values."""
    base_ids = rng.sample(range(-20, 2 * len(rows)), len(rows))
    return [(n + (n % 3 == 0) * 5_000_000_000, row) for n, row in zip(base_ids, rows)]


def _with_duplicates(rng: random.Random, rows: list) -> list:
    all_rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 20
    return rng.sample(all_rows, len(all_rows))


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        days=rng.choice((0, 1, 2, 4)), minutes=rng.choice((0, 30, 60, 1140, 1439))
    )


def _generate_nodes(rng: random.Random, sites: list) -> list[tuple]:
    wkt_templates = [
        "POINT({y!r} {x!r})",
        " Point ( {y!r}\t\x0b{x!r} )\n",
        "point({y:+.17e} {x:.17E})",
    ]
    geometries = [
        rng.choice(wkt_templates).format(x=x, y=y)
        for x, y in sites + [HOTSPOT_POSITION] * 150
    ]
    geometries += ["POINT(.5 5.)", "POINT(0.50 5e0)", *INVALID_GEOMETRIES]
    editor_ids = [None, 7, 7, 8, 9]
    rows = [
        (
            i,
            rng.choice((None, 1)),
            rng.choice(editor_ids),
            _random_timestamp(rng),
            1,
            rng.choice(TAGS),
            geom,
        )
        for i, geom in _with_random_ids(rng, geometries)
    ]
    return _with_duplicates(rng, rows)


def _generate_reports(rng: random.Random, users: list, sites: list) -> list[tuple]:
    senders = [users[0]] * 200 + rng.choices(users, k=400)
    senders += [(None, *HOTSPOT_POSITION, None), (999, 1.0, 1.0, None)] * 5
    rows = []
    for report_id, (user_id, *user_position, _) in _with_random_ids(rng, senders):
        x, y = rng.choice(
            [
                user_position,
                user_position,
                rng.choice(sites),
                rng.choice(sites + INVALID_POSITIONS * 9),
            ]
        )
        reported_at = None if rng.random() < 0.03 else _random_timestamp(rng)
        heading = rng.choice([None, math.inf, 0.0, 90.0, -45.0, 725.5, 180.0])
        speed = rng.choice([None, math.nan, 0.0, -0.001, 0.002, 3.0])
        rows.append(
            (
                report_id,
                user_id,
                reported_at,
                _random_timestamp(rng),
                x,
                y,
                heading,
                speed,
            )
        )
    pre_epoch_time = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    rows.append(
        (9_000_000_000, users[1][0], pre_epoch_time, START_TIME, 1.0, 1.0, 0.0, 0.0)
    )
    return _with_duplicates(rng, rows)


def _generate_friend_links(rng: random.Random, users: list) -> list[tuple]:
    ids = [user[0] for user in users]
    pairs = [(rng.choice(ids), rng.choice([*ids, None, 999])) for _ in range(300)]
    pairs += [(ids[0], friend_id) for friend_id in ids] + [
        (user_id, ids[0]) for user_id in ids[::2]
    ]
    return _with_duplicates(
        rng, [(*pair, rng.choice((None, _random_timestamp(rng)))) for pair in pairs]
    )


def _boxes(rng: random.Random, sites: list) -> list[tuple]:
    corners = [(*rng.choice(sites[:210]), *rng.choice(sites[:210])) for _ in range(60)]
    corners += [
        (x - 1e-4, y + 2e-4, x + 1e-4, y - 1e-4) for x, y in rng.sample(sites, 40)
    ]
    corners += [(*site, *site) for site in rng.sample(sites, 10)] + [
        (*invalid, 1.0, 1.0) for invalid in INVALID_POSITIONS
    ]
    corners += [(47.25, -31.52, 47.26, -31.5)] * 60 + [
        (*HOTSPOT_POSITION, *HOTSPOT_POSITION),
        (10.0, 19.0, 10.0, 21.0),
    ]
    corners += [(90.0, 180.0, -90.0, -180.0), (-60.0, 10.0, -59.9, 10.1)]
    return [(i, *box) for i, box in _with_random_ids(rng, corners)]


def _generate_poi_changes(rng: random.Random, pois: list, sites: list) -> list[tuple]:
    target_ids = [
        poi[0] for poi in rng.sample(pois, 70) + pois[-len(INVALID_POSITIONS) :]
    ] + list(range(2000, 2010))
    rows = []
    for change_id, poi_id in _with_random_ids(
        rng, rng.choices(target_ids, k=150) + [target_ids[0]] * 70
    ):
        change_type = rng.choice(["create", "modify", "delete", "delete", "DELETE"])
        new_values = (
            *rng.choice(sites + INVALID_POSITIONS * 4),
            rng.choice(CATEGORIES),
        )
        rows.append(
            (
                change_id,
                poi_id,
                change_type,
                _random_timestamp(rng),
                *((None,) * 3 if change_type == "delete" else new_values),
            )
        )
    return _with_duplicates(rng, rows)
