"""Helpers for building expressions with Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty integer array in O(log n) passes."""

    def add_shifted(sums, exponent):
        return F.transform(
            sums,
            lambda x, i: x
            + F.coalesce(F.get(sums, i - F.pow(2, exponent).cast("int")), F.lit(0)),
        )

    def scan(values):
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, add_shifted
        )

    return let(numbers, scan)
