"""Arrow function that labels connected components within blocks of edges."""

import numpy as np
import pyarrow as pa

from geocloak.spatial.packs import Batches, in_blocks


def make_component_labeler(edges_per_block: int):
    """Return a function that labels each vertex of (`src`, `dst`) edges with the lowest connected id in its block."""

    def label_batches(batches: Batches) -> Batches:
        return map(_label_components, in_blocks(batches, edges_per_block))

    return label_batches


def _label_components(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find: attach each root to its lowest neighbouring root and compress paths until convergence."""
    ids, endpoints = np.unique(
        np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"id": ids, "component": ids[root]})
