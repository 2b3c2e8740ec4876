"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII input uses ``lower``, which is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def uniform_from_key(key: Column, seed: int) -> Column:
    """Hash the key and seed to a uniform value in (0, 1). Deterministic, so task retries get the same value."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / 2.0**52
