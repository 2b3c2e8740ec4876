"""Linear models as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.functions.matrices import map_rows, row_products
from basketlens.functions.numeric import to_double_array, to_sql_double

# Whole-stage codegen puts a stage's arithmetic into one method. Above this many terms, that method is too
# large for the JVM to JIT-compile, and a matrix product over Arrow batches is several times faster.
MAX_GENERATED_TERMS = 100


@dataclass(frozen=True)
class LinearMap:
    """The affine transform ``weights @ inputs + offsets``, with one row of weights per output."""

    inputs: Sequence[str]
    weights: np.ndarray
    offsets: np.ndarray

    def outputs(self) -> Column:
        """Return all outputs as an array column. Inputs must be non-null."""
        if np.count_nonzero(self.weights) > MAX_GENERATED_TERMS:
            return map_rows(to_double_array(self.inputs), self._apply, "double")
        return F.expr(
            f"array({', '.join(map(self._sum, self.weights, self.offsets))})"
        ).cast("array<double>")

    def then(self, next_map: LinearMap) -> LinearMap:
        """Return the composed map that applies this map, then ``next_map``."""
        weights = np.einsum("om,mi->oi", next_map.weights, self.weights)
        return LinearMap(self.inputs, weights, next_map._apply(self.offsets[None])[0])

    def _apply(self, rows: np.ndarray) -> np.ndarray:
        return row_products(rows, self.weights) + self.offsets

    def _sum(self, weights: np.ndarray, offset: float) -> str:
        terms = [
            f"{to_sql_double(weight)} * `{name}`"
            for name, weight in zip(self.inputs, weights)
            if weight
        ]
        return " + ".join([to_sql_double(offset), *terms])


def argmax_option(scores: Column, options: Sequence[int]) -> Column:
    """Return the option at the index of the highest score. Ties resolve to the lowest index.

    The ``coalesce`` marks the result as non-nullable. Otherwise a downstream join on it would push a
    null filter down to the scan, duplicating the entire score computation.
    """
    index = F.array_position(scores, F.array_max(scores)).cast("int") - 1
    return F.coalesce(
        F.get(F.lit(list(options)).cast("array<int>"), index),
        F.lit(next(iter(options), 0)),
    )
