"""Collectors that aggregate probe-point pairs over whole tree nodes, without enumerating the pairs.

Their cost scales with the perimeter of a probe's region, regardless of how many points it contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql.types import DoubleType, StructField

from geocloak.spatial.kdtree import concat_ranges
from geocloak.spatial.reports import ResultCollector, Tile, select_fields


class Histograms(NamedTuple):
    """The `weight` of each `value` per `owner`. A value is encoded as the index of its first row in the tile."""

    owner: np.ndarray
    value: np.ndarray
    weight: np.ndarray

    def summed(self) -> Histograms:
        """Sum the weights by owner and value, and return the entries sorted by that key."""
        key = self.owner * (self.value.max() + 1) + self.value
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        first_entries = order[starts]
        return Histograms(
            self.owner[first_entries],
            self.value[first_entries],
            np.add.reduceat(self.weight[order], starts),
        )


class _BoundaryCostModel(ResultCollector):
    def effort(self, n_candidates, is_covered):
        return np.where(is_covered, 1.0, 1 + np.sqrt(n_candidates) / 16)


@dataclass(frozen=True)
class ValueCounts(_BoundaryCostModel):
    """Sums the `weight` of matching points by probe and `column` value. Nulls form their own group."""

    column: str

    def fields(self, points):
        return [
            *select_fields(points, [self.column], "point_"),
            *select_fields(points, ["weight"]),
        ]

    def answer(self, query):
        histograms, starts, sizes = query.tile.derived(
            _build_node_histograms, self.column
        )
        for batch_hits in query.tile.hits(query.shape):
            for hits in batch_hits.in_parts(sizes):
                entry = concat_ranges(starts[hits.node], sizes[hits.node])
                probe = np.repeat(hits.probe, sizes[hits.node])
                probe, value, weight = Histograms(
                    probe, histograms.value[entry], histograms.weight[entry]
                ).summed()
                yield probe, query.tile.describe(value, [self.column]) | {
                    "weight": weight
                }


@dataclass(frozen=True)
class PerPointSums(_BoundaryCostModel):
    """Aggregates by point: emits each matched point's `columns` and the totals of its probes' `sums` columns.

    A point gets one row per batch of probes, attributed to the first matching probe when sorted by `order`.
    """

    columns: Sequence[str]
    sums: Sequence[str]
    order: Sequence[str]

    def fields(self, points):
        return select_fields(points, self.columns, "point_") + [
            StructField(name, DoubleType()) for name in self.sums
        ]

    def answer(self, query):
        tree = query.tile.tree
        probe_order = np.lexsort([query.probes[name] for name in reversed(self.order)])
        rank = np.argsort(probe_order)
        min_rank = np.full(len(tree.size), len(probe_order))
        node_sums = {name: np.zeros(len(tree.size)) for name in self.sums}
        for hits in query.tile.hits(query.shape):
            np.minimum.at(min_rank, hits.node, rank[hits.probe])
            for name, totals in node_sums.items():
                np.add.at(
                    totals, hits.node, query.probes[name][hits.probe].astype(float)
                )
        min_rank = tree.handed_down(min_rank, np.minimum)
        matched_rows = np.flatnonzero(min_rank < len(probe_order))
        sums = {
            name: tree.handed_down(totals, np.add)[matched_rows]
            for name, totals in node_sums.items()
        }
        yield probe_order[min_rank[matched_rows]], query.tile.describe(
            matched_rows, self.columns
        ) | sums


def _build_node_histograms(
    tile: Tile, column: str
) -> tuple[Histograms, np.ndarray, np.ndarray]:
    """Build the histograms of all nodes bottom-up, and return them with each one's start offset and size."""
    codes = tile.rows[column].dictionary_encode("encode").indices.to_numpy()
    tree = tile.tree
    value = np.unique(codes, return_index=True)[1][codes]
    levels = [
        Histograms(
            tree.first_point + np.arange(len(codes)), value, tile.columns["weight"]
        )
    ]
    for _ in range(tree.depth + 1):
        levels.insert(
            0, levels[0]._replace(owner=tree.parents(levels[0].owner)).summed()
        )
    histograms = Histograms(*map(np.concatenate, zip(*levels)))
    sizes = np.bincount(histograms.owner)
    return histograms, np.cumsum(sizes) - sizes, sizes
