"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and packing.

Each operator has its own module and takes DataFrames. `jobs` applies them to the tables in a data directory.
Operators select only the columns they need, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
