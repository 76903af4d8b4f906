"""NumPy views of array columns, for work on whole blocks of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix_of(column: pa.ListArray) -> np.ndarray:
    """An array column whose arrays have equal length, one row each."""
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every point to every centre.

    Summed over the differences, so equal points are exactly 0 apart.
    """
    total = np.zeros((len(points), len(centres)))
    for x, c in zip(points.T, centres.T):
        difference = x[:, None] - c
        total += difference * difference
    return total
