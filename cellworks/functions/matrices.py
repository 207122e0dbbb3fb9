"""Conversions between Arrow arrays of equal-length lists and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_numpy_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
