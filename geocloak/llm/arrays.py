"""Small numpy building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers: the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs begins, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of all items. Without its last item, each weighs less than `limit`."""
    cuts = find_run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(weights)]))


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> RaggedArray:
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
    ) -> RaggedArray:
        """Reads strings or binary values, none of them null, as rows of `dtype`."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def sums(self) -> np.ndarray:
        """The sum of each row of integers or booleans. Unsigned sums wrap around."""
        running = np.cumsum(self.values)
        return np.diff(
            np.concatenate([np.zeros(1, running.dtype), running])[self.offsets]
        )

    def take(self, rows: np.ndarray | slice) -> RaggedArray:
        starts = self.offsets[:-1][rows]
        lengths = self.offsets[1:][rows] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def substitute(self, table: RaggedArray) -> RaggedArray:
        """Replaces each value by the whole row of `table` that it numbers."""
        pieces = table.take(self.values)
        return RaggedArray(pieces.values, pieces.offsets[self.offsets])

    def distinct(self) -> RaggedArray:
        """Each row sorted, without repeats."""
        ordered = self.with_values(self.values.copy())
        for row in range(len(ordered)):
            ordered[row].sort()
        firsts = find_run_starts(ordered.values, self.owners)
        return RaggedArray(
            ordered.values[firsts], np.searchsorted(firsts, self.offsets)
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
