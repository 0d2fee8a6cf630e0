"""Lookup tables as SQL literals."""

from __future__ import annotations

import json

import numpy as np


def array_literal_sql(values: np.ndarray) -> str:
    """Return a SQL expression for a constant array of ints or finite doubles.

    Spark constant-folds it into a single literal during planning, whereas `array(...)` needs one expression per value.
    """
    element_type = "double" if values.dtype.kind == "f" else "int"
    return f"from_json('{json.dumps(values.tolist())}', 'array<{element_type}>')"
