"""Search regions, vectorized over a batch of probes.

A shape assigns every point a *grade*, where lower is closer: either a squared distance or the index of
the first of several nested regions that contains the point. A probe matches points up to grade `limit`.
If it also has a `need`, the search stops at the lowest grade whose cumulative weight reaches it.

`span` bounds the grades inside a box with the same arithmetic that `grade` uses for a point. Rounding is
monotonic, so the bounds hold exactly in double precision and no search needs a safety margin.
Coordinates are arrays of shape (axes, n), and `rows` gives the probe index of each column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

Columns = Mapping[str, np.ndarray]

MANTISSA_BITS = 52


def gather_columns(coords: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `coords[:, indices]`, using the fastest NumPy equivalent."""
    return coords.take(indices, axis=1, mode="wrap")


class Shape:
    """The search regions of a batch of probes, built from their columns. `limit` and `need` are optional columns."""

    # Points up to this grade match but do not count towards `need`.
    free_grade = -1.0

    def __init__(self, probes: Columns, centre: np.ndarray, max_grade: float):
        if not np.isfinite(centre).all():
            raise ValueError("every probe needs finite coordinates")
        self.centre = centre
        self.limit = np.minimum(
            probes.get("limit", max_grade), np.full(centre.shape[1], max_grade, float)
        )
        self.need = probes.get("need")

    def grade(self, rows: np.ndarray, coords: np.ndarray) -> np.ndarray:
        """Return the grade of each point."""
        return self.span(rows, coords, coords)[0]

    def span(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Return lower and upper bounds on the grade of any point in each box."""
        raise NotImplementedError


class Balls(Shape):
    """Grades points by their squared Euclidean distance from the probe."""

    def __init__(self, probes: Columns, centre: Sequence[str] = ("x", "y")):
        super().__init__(
            probes, np.stack([probes[axis] for axis in centre]), np.finfo(float).max
        )

    def measure(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the grade at the given offsets from the centre. It is non-decreasing in each offset's magnitude."""
        return (offsets * offsets).sum(axis=0)

    def grade(self, rows, coords):
        return self.measure(rows, coords - gather_columns(self.centre, rows))

    def span(self, rows, low, high):
        centre = gather_columns(self.centre, rows)
        below, above = low - centre, centre - high
        nearest = np.maximum(np.maximum(below, above), 0.0)
        return self.measure(rows, nearest), self.measure(rows, np.minimum(below, above))


class PuncturedBalls(Balls):
    """Balls in which only points at a nonzero distance count towards `need`."""

    free_grade = 0.0


class ChebyshevBalls(Balls):
    """Grades points by their squared Chebyshev distance from the probe."""

    def measure(self, rows, offsets):
        return (offsets * offsets).max(axis=0)


class Discs(Balls):
    """Matches only points with a squared distance of at most `radius2`, all at grade 0."""

    def __init__(self, probes: Columns, radius2: float):
        super().__init__(probes)
        self.radius2 = radius2
        self.limit[:] = 0.0

    def measure(self, rows, offsets):
        return (super().measure(rows, offsets) > self.radius2).astype(float)


class Squares(ChebyshevBalls):
    """Grades a point by how many more times the square around (cx, cy) must double in area to contain it.

    The square contains the points with 2 * max(dx^2, dy^2) < d2 * 2^rounds.
    """

    def __init__(self, probes: Columns, with_edges: bool = False):
        super().__init__(probes, ("cx", "cy"))
        max_inside_bits = self._bits(probes["d2"], 1.0) - (not with_edges)
        self.edge = max_inside_bits + (
            probes["rounds"].astype(np.int64) << MANTISSA_BITS
        )

    def measure(self, rows, offsets):
        bits_to_edge = self.edge[rows] - self._bits(super().measure(rows, offsets), 2.0)
        return np.maximum(-(bits_to_edge >> MANTISSA_BITS), 0).astype(float)

    @staticmethod
    def _bits(values: np.ndarray, factor: float) -> np.ndarray:
        """Encode `values * factor` as order-preserving integers where doubling adds exactly 2^52, like a logarithm.

        This holds for the bit patterns of normal doubles, and the extra scaling makes subnormal values normal.
        """
        return (values * (factor * 2.0**MANTISSA_BITS)).view(np.int64)


class Wedges(PuncturedBalls):
    """Balls restricted to the 45-degree sector numbered `wedge` (0 to 3) in the upper half-plane."""

    def __init__(self, probes: Columns):
        super().__init__(probes)
        self.mirrored = probes["wedge"] >= 2
        self.steep = probes["wedge"] % 2 == 1

    grade = Shape.grade

    def span(self, rows, low, high):
        min_grade, max_grade = super().span(rows, low, high)
        centre = gather_columns(self.centre, rows)
        along, across = np.stack([low - centre, high - centre], axis=1)
        # Reflect every wedge onto the one with 0 <= across <= along.
        along = np.where(self.mirrored[rows], -along[::-1], along)
        along, across = np.where(self.steep[rows], (across, along), (along, across))
        intersects = (across[1] >= 0.0) & (np.maximum(across[0], 0.0) <= along[1])
        covers = (across[0] >= 0.0) & (across[1] <= along[0])
        return np.where(intersects, min_grade, np.inf), np.where(
            covers, max_grade, np.inf
        )


class Rectangles(Shape):
    """Grades a point by the index of the first of the ascending `margins` whose padded box strictly contains it."""

    def __init__(self, probes: Columns, margins: Sequence[float] = (0.0,)):
        low = np.stack([probes["min_x"], probes["min_y"]])
        high = np.stack([probes["max_x"], probes["max_y"]])
        self.outlines = [(low - margin, high + margin) for margin in margins]
        super().__init__(probes, (low + high) / 2.0, len(margins) - 1)

    def span(self, rows, low, high):
        min_grade, max_grade = np.zeros((2, len(rows)))
        # All grades above a probe's limit are equivalent, so stop counting there.
        active = np.arange(len(rows))
        for grade, (start, end) in enumerate(self.outlines):
            start = gather_columns(start, rows)
            end = gather_columns(end, rows)
            not_contained = ~((start < low) & (high < end)).all(axis=0)
            min_grade[active] += ~((start < high) & (low < end)).all(axis=0)
            max_grade[active] += not_contained
            remaining = np.flatnonzero(not_contained & (grade < self.limit[rows]))
            active = active[remaining]
            rows = rows[remaining]
            low = gather_columns(low, remaining)
            high = gather_columns(high, remaining)
        return min_grade, max_grade


class ClosedRectangles(Rectangles):
    """Assigns grade 0 to points strictly inside the box and grade 1 to points on an edge or corner."""

    def __init__(self, probes: Columns):
        super().__init__(probes, margins=(0.0, 0.0))
        low, high = self.outlines[1]
        self.outlines[1] = np.nextafter(low, -np.inf), np.nextafter(high, np.inf)


class RangeNearestBoxes(Shape):
    """Rectangles for range nearest-neighbour queries, which find the nearest points of every position they contain.

    A box's minimum grade is its squared distance from the rectangle, and its maximum is the squared distance between
    their farthest corners. The resulting limit is therefore sufficient for every position in the rectangle.
    """

    def __init__(self, probes: Columns):
        self.low = np.stack([probes["min_x"], probes["min_y"]])
        self.high = np.stack([probes["max_x"], probes["max_y"]])
        super().__init__(probes, (self.low + self.high) / 2.0, np.finfo(float).max)

    def span(self, rows, low, high):
        below = low - gather_columns(self.high, rows)
        above = gather_columns(self.low, rows) - high
        nearest = np.maximum(np.maximum(below, above), 0.0)
        farthest = np.minimum(below, above)
        return (nearest * nearest).sum(axis=0), (farthest * farthest).sum(axis=0)
