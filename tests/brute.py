"""Brute-force reference implementations of searches that SQL cannot express. Points are {id: (x, y)}."""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from geocloak.functions.geometry import EARTH_RADIUS_KM
from geocloak.plans import inputs_sql
from tests.compare import rows, run_sql

Points = dict[int, tuple[float, float]]


class Square(NamedTuple):
    anchor_id: int
    rounds: int
    candidates: set[int]


def load(data_dir: str, name: str) -> Points:
    """Load the valid rows of `users`, `points` (POIs), `usable` (nodes) or `reports`."""
    ctes = ", ".join(
        [
            inputs_sql.USERS_CTE,
            inputs_sql.POINTS_CTE,
            inputs_sql.NODES_CTE,
            inputs_sql.REPORTS_CTE,
        ]
    )
    return {
        i: (x, y)
        for i, x, y in rows(
            run_sql(f"WITH {ctes} SELECT id, x, y FROM {name}", data_dir)
        )
    }


def to_dataframe(spark, points: Points):
    ids, coords = _to_arrays(points)
    return spark.createDataFrame(
        pa.table({"id": ids, "x": coords[:, 0], "y": coords[:, 1]})
    )


def neighbors(
    queries: Points, targets: Points, k: int, all_ties: bool = False
) -> dict[int, list[int]]:
    """Return the ids of each query's k nearest targets, ordered by distance and then id."""
    ids, coords = _to_arrays(targets)
    neighbor_ids = {}
    for query_id, position in queries.items():
        d2 = ((coords - position) ** 2).sum(axis=1)
        order = np.lexsort((ids, d2))
        neighbor_ids[query_id] = ids[
            order[: (d2 <= d2[order[:k]].max()).sum() if all_ties else k]
        ].tolist()
    return neighbor_ids


def hits(
    original: Points, perturbed: Points, k: int, all_ties: bool = False
) -> dict[int, int]:
    """Count how many of each user's true nearest neighbors are preserved after perturbation."""
    before = neighbors(original, original, k, all_ties)
    after = neighbors(perturbed, perturbed, k, all_ties)
    return {
        user_id: len(set(before[user_id]) & set(after[user_id]))
        for user_id in perturbed
    }


def squares(
    users: Points, pois: Points, k: int = 10, with_edges: bool = False
) -> dict[int, Square]:
    """Find each user's anchor POI, then double the square's area until it contains at least k POIs."""
    ids, coords = _to_arrays(pois)
    is_inside = np.less_equal if with_edges else np.less
    squares_by_user = {}
    for user_id, position in users.items():
        d2 = ((coords - position) ** 2).sum(axis=1)
        if d2.any() and k <= len(ids):
            anchor = np.lexsort((ids, d2, d2 == 0))[0]
            extents = 2 * ((coords - coords[anchor]) ** 2).max(axis=1)
            rounds = 0
            while (inside := is_inside(extents, d2[anchor] * 2.0**rounds)).sum() < k:
                rounds += 1
            squares_by_user[user_id] = Square(
                int(ids[anchor]), rounds, set(ids[inside].tolist())
            )
    return squares_by_user


def alone(points: Points) -> Points:
    """Return the points whose location is unique."""
    counts = Counter(points.values())
    return {i: position for i, position in points.items() if counts[position] == 1}


def haversine_km(origin: tuple[float, float], positions) -> np.ndarray:
    (lat1, lon1), (lat2, lon2) = np.radians(origin), np.radians(np.asarray(positions)).T
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(haversine), 1))


def assert_uniform(samples: list, choices) -> None:
    """Assert uniformity with a chi-squared test whose false positive rate is about one in a million."""
    counts = Counter(samples)
    expected = len(samples) / len(choices)
    dof = len(choices) - 1
    assert set(counts) <= set(choices)
    statistic = sum((counts[choice] - expected) ** 2 / expected for choice in choices)
    assert abs(statistic - dof) < 5 * (2 * dof) ** 0.5 + 12


def _to_arrays(points: Points) -> tuple[np.ndarray, np.ndarray]:
    return np.array(list(points), np.int64), np.array(
        list(points.values()), float
    ).reshape(-1, 2)
