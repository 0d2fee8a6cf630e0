"""Distributed spatial search underlying the join operators.

Spark has no nearest-neighbour or range join, and plans a range condition as a nested loop join.
`index.PointIndex` implements both as ordinary shuffles: points are partitioned by tile, each probe is routed to its
home tile and then to any other tile in range, and the partial results are merged with windows and aggregates.
`search.PointScan` handles a small number of probes without shuffling the points, and `stored.StoredIndex` reads only
the required tiles from storage. The other modules implement the vectorised per-tile operations.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
