"""Hilbert curve sort key that preserves spatial locality."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from geocloak.functions.literals import array_literal_sql

# Bits of each axis encoded per step. Six steps give a resolution of about 4 cm.
BITS_PER_STEP = 5
NUM_STEPS = 6

# Hilbert curve state transitions, indexed by orientation (0-3) and quadrant (2 * x bit + y bit).
# Each entry is (index of the quadrant along the curve, orientation within that quadrant).
_HILBERT_TRANSITIONS = (
    ((0, 1), (1, 0), (3, 2), (2, 0)),
    ((0, 0), (3, 3), (1, 1), (2, 1)),
    ((2, 2), (1, 2), (3, 0), (0, 3)),
    ((2, 3), (3, 1), (1, 3), (0, 2)),
)


def with_hilbert_key(df: DataFrame, steps: int = NUM_STEPS) -> DataFrame:
    """Add a `key` column with the Hilbert index of the coordinates `x`, `y`, given in degrees."""
    grid_size = 1 << BITS_PER_STEP
    num_cells = 1 << (BITS_PER_STEP * steps)
    lookup_sql = array_literal_sql(_build_lookup_table())
    cell_exprs = (
        f"least(bigint(({axis} + 180) / 360 * {num_cells}), {num_cells - 1}) AS cell_{axis}"
        for axis in "xy"
    )
    # `state` packs the partial key into the high bits and the orientation into the low two bits.
    keyed_df = df.selectExpr("*", *cell_exprs, "0L AS state")
    for step in reversed(range(steps)):
        x, y = (f"cell_{axis} div {grid_size**step} % {grid_size}" for axis in "xy")
        entry_sql = (
            f"{lookup_sql}[int((state % 4 * {grid_size} + {x}) * {grid_size} + {y})]"
        )
        keyed_df = keyed_df.selectExpr(
            "* EXCEPT (state)",
            f"state div 4 * {4 * grid_size**2} + {entry_sql} AS state",
        )
    return keyed_df.selectExpr(*df.columns, "state div 4 AS key")


def _build_lookup_table() -> np.ndarray:
    """Precompute `BITS_PER_STEP` transitions, mapping (orientation, x, y) to 4 * Hilbert index + next orientation."""
    orientation, x, y = np.indices((4, 1 << BITS_PER_STEP, 1 << BITS_PER_STEP)).reshape(
        3, -1
    )
    hilbert_index = 0
    for bit in reversed(range(BITS_PER_STEP)):
        quadrant, orientation = np.array(_HILBERT_TRANSITIONS)[
            orientation, 2 * (x >> bit & 1) + (y >> bit & 1)
        ].T
        hilbert_index = 4 * hilbert_index + quadrant
    return 4 * hilbert_index + orientation
