"""Batch conversion between Spark array columns and NumPy matrices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_products(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``rows @ weights.T`` with a fixed summation order.

    BLAS rounding depends on the other rows in the batch, which would make near ties nondeterministic.
    """
    return np.einsum(
        "ni,oi->no", np.ascontiguousarray(rows), np.ascontiguousarray(weights)
    )


def argmax_row_products(
    rows: np.ndarray,
    weights: np.ndarray,
    row_max_abs: np.ndarray,
    offsets: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Compute ``(row_products(rows, weights) + offsets).argmax(axis=1)``.

    ``row_max_abs`` is the maximum absolute value of each row. The BLAS result is used where the top
    score's margin exceeds the rounding error bound. Other rows are recomputed with ``row_products``.
    """
    scores = weights @ rows.T
    scores += np.reshape(offsets, (-1, 1))
    score_bounds = (
        np.abs(weights).sum(axis=1).max() * row_max_abs + np.abs(offsets).max()
    )
    is_candidate = (
        scores
        >= scores.max(axis=0)
        - 4 * np.finfo(float).eps * (rows.shape[1] + 1) * score_bounds
    )
    n_candidates, best_indices = (
        np.vander(np.arange(len(weights), dtype=float), 2, True).T @ is_candidate
    ).astype(np.int64)
    if len(ambiguous_indices := np.flatnonzero(n_candidates != 1)):
        best_indices[ambiguous_indices] = (
            row_products(rows[ambiguous_indices], weights) + offsets
        ).argmax(axis=1)
    return best_indices


def map_rows(
    array_col: Column, func: Callable[[np.ndarray], np.ndarray], element_type: str
) -> Column:
    """Apply a matrix-to-matrix function to an array column as an Arrow UDF, returning an array column."""

    def apply(batch: pa.Array) -> pa.Array:
        return from_matrix(func(to_matrix(batch)))

    return F.arrow_udf(apply, f"array<{element_type}>")(array_col)
