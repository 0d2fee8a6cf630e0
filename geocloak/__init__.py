"""Privacy-preserving nearest-neighbour analytics on Spark DataFrames.

This module re-exports the most commonly used operators. See `geocloak.operators` for the full set and
`geocloak.plans` for predefined jobs.
"""

from geocloak.operators.anonymity import (
    anonymity_sets,
    assign_surrogates,
    nearest_distinct_poi,
    squares_for,
    surrogate_lookup,
)
from geocloak.operators.evaluation import compare_neighbors
from geocloak.operators.knn import knn_join, knn_self_join
from geocloak.operators.places import Places
from geocloak.operators.points import node_points, valid_points
from geocloak.operators.range_nearest import possible_nearest
from geocloak.operators.ranges import containment_join, count_in_boxes
from geocloak.session import get_session
from geocloak.sources.nodes_csv import read_nodes_csv
from geocloak.sources.regions import RegionStore
from geocloak.sources.results import read_results, write_results

__all__ = [
    "Places",
    "RegionStore",
    "anonymity_sets",
    "assign_surrogates",
    "compare_neighbors",
    "containment_join",
    "count_in_boxes",
    "get_session",
    "knn_join",
    "knn_self_join",
    "nearest_distinct_poi",
    "node_points",
    "possible_nearest",
    "read_nodes_csv",
    "read_results",
    "squares_for",
    "surrogate_lookup",
    "valid_points",
    "write_results",
]
