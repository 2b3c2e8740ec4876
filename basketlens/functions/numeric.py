"""Numeric column expression helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from basketlens.schema import SIZE_CLASSES

# Values beyond this many standard deviations suggest that the data was never standardized.
STANDARD_RANGE = 5.0


def to_sql_double(value: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def is_finite(col_name: str) -> Column:
    """Return false for infinite values and NaN (which Spark sorts above infinity), and null for null."""
    return F.expr(f"abs(`{col_name}`) < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def all_finite(fields: Iterable[StructField]) -> Column:
    """Return true where none of the columns is null, NaN or infinite."""
    conditions = [
        (
            f"abs(`{field.name}`) < double('inf')"
            if isinstance(field.dataType, (FloatType, DoubleType))
            else f"`{field.name}` IS NOT NULL"
        )
        for field in fields
    ]
    return F.expr(" AND ".join(conditions))


def to_double_array(col_names: Iterable[str]) -> Column:
    """Combine the columns into a single array of doubles."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in col_names)})")


def array_to_columns(array_col_name: str, col_names: Iterable[str]) -> list[Column]:
    """Split an array column into one named column per element."""
    return [
        F.expr(f"`{array_col_name}`[{index}] AS `{name}`")
        for index, name in enumerate(col_names)
    ]


def uniform_hash(salt: str, seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1).

    Unlike ``rand``, the result is stable across task retries and repartitioning. Different salts give
    independent values.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), 11) / float(
        1 << 53
    )


def classify_size(size: Column, upper_bounds: Sequence[int]) -> Column:
    """Return the first size class whose inclusive upper bound covers ``size``, or null if none does."""
    return F.coalesce(
        *(
            F.when(size <= bound, name)
            for name, bound in zip(SIZE_CLASSES, upper_bounds)
        )
    )
