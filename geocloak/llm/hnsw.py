"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2016) over one shard's unit vectors.

Search is vectorized across a batch of queries, so each traversal step is only a few numpy calls. Nodes are
inserted in batches for the same reason.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from geocloak.llm.arrays import concat_ranges, find_run_starts

# A new node links to DEGREE neighbours in each of its layers, and stores up to twice as many links.
# Each layer holds 1/DEGREE of the nodes in the layer below.
DEGREE = 16
BUILD_BEAM_WIDTH = 32

_QUERY_BATCH_SIZE = 512
_MAX_BEAM_SLOTS = 1 << 15

# Each beam slot is bit-packed into one integer, so a plain sort orders slots by distance. From high bits to low,
# it holds the distance, the node, and a flag for whether the node has been expanded.
_DISTANCE_SCALE = 1 << 29
_EMPTY_SLOT = np.iinfo(np.int64).max
_NO_NODE = -1


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. `layers[0]` holds the links of all nodes; each higher layer covers a shorter prefix of them.

    Nodes are inserted in random order, so every prefix is a random sample. Node 0 is the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam_width` nearest nodes found for each query, and their cosine similarities.

        Unused slots have node -1 and a similarity below -1.
        """
        return _unpack_slots(self._descend(queries, [beam_width])[0])

    def within(
        self, queries: np.ndarray, min_cosines: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, nodes) that meet each query's threshold. Full beams are retried at double the width."""
        pending = np.arange(len(queries))
        while len(pending):
            batch_size = int(
                np.clip(_MAX_BEAM_SLOTS // beam_width, 1, _QUERY_BATCH_SIZE)
            )
            to_retry = []
            for batch in np.split(pending, range(batch_size, len(pending), batch_size)):
                nodes, cosines = self.search(queries[batch], beam_width)
                is_match = cosines >= min_cosines[batch, None]
                is_full = is_match[:, -1] & (beam_width < len(self.vectors))
                rows, slots = np.nonzero(
                    is_match & ~is_full[:, None] & (nodes != _NO_NODE)
                )
                to_retry.append(batch[is_full])
                yield batch[rows], nodes[rows, slots]
            pending = np.concatenate(to_retry)
            beam_width = min(2 * beam_width, len(self.vectors))

    def _descend(self, queries: np.ndarray, widths: list[int]) -> list[np.ndarray]:
        """Return each layer's final beam. `widths` applies to the lowest layers; higher layers use greedy search."""
        queries = queries.astype(np.float32)
        if widths[0] >= len(self.vectors):
            all_slots = _pack_slots(
                np.arange(len(self.vectors)), queries @ self.vectors.T
            )
            return [
                np.sort(all_slots[:, : len(links)], axis=1) for links in self.layers
            ]
        beams = [_pack_slots(np.zeros((1, 1), int), queries @ self.vectors[:1].T)]
        for level in reversed(range(len(self.layers))):
            width = widths[level] if level < len(widths) else 1
            beams.insert(
                0, self._walk(self.layers[level], queries, beams[0][:, :width], width)
            )
        return beams[:-1]

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding the nearest nodes until every node in each beam is expanded."""
        beams = np.full((len(queries), width), _EMPTY_SLOT)
        beams[:, : entry_points.shape[1]] = np.where(
            entry_points == _EMPTY_SLOT, _EMPTY_SLOT, entry_points & ~1
        )
        # The last column is a sentinel for missing links.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, _NO_NODE] = True
        active = np.arange(len(queries))
        visited[active[:, None], _unpack_slots(entry_points)[0]] = True
        while True:
            unexpanded = beams[active] & 1 == 0
            unfinished = unexpanded.any(axis=1)
            active = active[unfinished]
            unexpanded = unexpanded[unfinished]
            if not len(active):
                return beams
            # Wide beams expand several nodes per iteration.
            slots = np.argsort(~unexpanded, axis=1, kind="stable")[:, : width // 16 + 1]
            beams[active[:, None], slots] |= 1
            nodes = _unpack_slots(beams[active[:, None], slots])[0]
            neighbours = np.sort(
                links[np.maximum(nodes, 0)].reshape(len(active), -1), axis=1
            )
            unvisited = ~visited[active[:, None], neighbours]
            unvisited[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]
            query_indices = np.repeat(active, unvisited.sum(axis=1))
            new_nodes = neighbours[unvisited]
            visited[query_indices, new_nodes] = True
            candidates = np.full(neighbours.shape, _EMPTY_SLOT)
            candidates[unvisited] = _pack_slots(
                new_nodes,
                np.einsum(
                    "ij,ij->i",
                    queries.take(query_indices, 0),
                    self.vectors.take(new_nodes, 0),
                ),
            )
            beams[active] = np.sort(np.hstack([beams[active], candidates]), axis=1)[
                :, :width
            ]


def build_graph(
    vectors: np.ndarray, same_from: float
) -> tuple[list[np.ndarray], np.ndarray]:
    """Build the graph from unit vectors, which must be in random order. Return the layers and each vector's node.

    A vector whose cosine similarity to a node is at least `same_from` is assigned to that node. Each node is thus
    a tight cluster around its first vector, so near-duplicates neither saturate the beams nor disconnect the graph.
    """
    vectors = vectors.astype(np.float32)
    centres, n_nodes, assignments = (
        np.empty_like(vectors),
        1,
        np.zeros(len(vectors), np.int32),
    )
    centres[0] = vectors[0]
    layer_sizes = (
        len(vectors) // DEGREE**level for level in range(len(vectors).bit_length())
    )
    layers = [_LayerBuilder(size) for size in layer_sizes if size]

    start = 1
    while start < len(vectors):
        batch = np.arange(
            start, min(start + min(start, _QUERY_BATCH_SIZE), len(vectors))
        )
        start += len(batch)
        graph = HnswGraph(
            centres[:n_nodes], [layer.links[:n_nodes] for layer in layers]
        )
        unfilled_layers = [layer for layer in layers if len(layer.links) > n_nodes]
        beams = graph._descend(
            vectors[batch], [BUILD_BEAM_WIDTH] * len(unfilled_layers)
        )
        pairwise_cosines = vectors[batch] @ vectors[batch].T
        assignments[batch], centre_indices = _assign_nodes(
            *_unpack_slots(beams[0][:, 0]), pairwise_cosines, same_from, n_nodes
        )
        new_nodes = n_nodes + np.arange(len(centre_indices))
        centres[new_nodes] = vectors[batch[centre_indices]]
        for layer, beam in zip(unfilled_layers, beams):
            inserted = centre_indices[: len(layer.links) - n_nodes]
            batch_candidates = _pack_slots(
                new_nodes[: len(inserted)], pairwise_cosines[np.ix_(inserted, inserted)]
            )
            np.fill_diagonal(batch_candidates, _EMPTY_SLOT)
            layer.connect(
                new_nodes[: len(inserted)],
                np.sort(np.hstack([beam[inserted], batch_candidates]), axis=1)[
                    :, :BUILD_BEAM_WIDTH
                ],
                centres,
            )
        n_nodes += len(new_nodes)
    return [layer.links[:n_nodes] for layer in layers], assignments


def _assign_nodes(
    nearest: np.ndarray,
    cosines: np.ndarray,
    pairwise_cosines: np.ndarray,
    same_from: float,
    n_nodes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node of each vector in a batch, and the indices of the vectors that become new node centres."""
    nodes = np.where(cosines >= same_from, nearest, _NO_NODE)
    centre_indices = []
    is_near_duplicate = pairwise_cosines >= same_from
    np.fill_diagonal(is_near_duplicate, True)
    for position in range(len(nodes)):
        if nodes[position] == _NO_NODE:
            nodes[is_near_duplicate[position] & (nodes == _NO_NODE)] = n_nodes + len(
                centre_indices
            )
            centre_indices.append(position)
    return nodes, np.array(centre_indices, int)


class _LayerBuilder:
    """Builds one layer. The first half of a node's links are its selected neighbours, the rest its nearest backlinks."""

    def __init__(self, capacity: int):
        self.links = np.full((capacity, 2 * DEGREE), _NO_NODE, np.int32)
        self._chosen_by = np.full((capacity, DEGREE), _EMPTY_SLOT)

    def connect(
        self, nodes: np.ndarray, candidates: np.ndarray, centres: np.ndarray
    ) -> None:
        """Link new nodes. To bridge clusters, prefer candidates closer to the node than to any closer candidate."""
        targets, cosines = _unpack_slots(candidates)
        target_vectors = centres[np.maximum(targets, 0)]
        occluded = np.tril(
            target_vectors @ target_vectors.transpose(0, 2, 1) > cosines[:, :, None], -1
        ).any(axis=2)
        selected = np.argsort(occluded | (targets == _NO_NODE), axis=1, kind="stable")[
            :, :DEGREE
        ]
        targets, cosines = (
            np.take_along_axis(column, selected, 1) for column in (targets, cosines)
        )
        self.links[nodes, : targets.shape[1]] = targets

        rows, slots = np.nonzero(targets != _NO_NODE)
        targets, backlinks = targets[rows, slots], _pack_slots(
            nodes[rows], cosines[rows, slots]
        )
        order = np.lexsort((backlinks, targets))
        run_starts = find_run_starts(targets[order])
        unique_targets = targets[order[run_starts]]
        counts = np.minimum(np.diff(run_starts, append=len(order)), DEGREE)
        top_backlinks = np.full((len(unique_targets), DEGREE), _EMPTY_SLOT)
        top_backlinks[np.arange(DEGREE) < counts[:, None]] = backlinks[
            order[concat_ranges(run_starts, counts)]
        ]
        self._chosen_by[unique_targets] = np.sort(
            np.hstack([self._chosen_by[unique_targets], top_backlinks]), axis=1
        )[:, :DEGREE]
        self.links[unique_targets, DEGREE:] = _unpack_slots(
            self._chosen_by[unique_targets]
        )[0]


def _pack_slots(nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    return ((1 - cosines) * _DISTANCE_SCALE).astype(np.int64) << 32 | nodes.astype(
        np.int64
    ) << 1


def _unpack_slots(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.where(slots == _EMPTY_SLOT, _NO_NODE, (slots & 0xFFFFFFFF) >> 1),
        1 - (slots >> 32) / _DISTANCE_SCALE,
    )
