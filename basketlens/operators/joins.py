"""Skew-resistant joins from a large fact table to a dimension table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from basketlens.sources.small import create_small_dataframe

BROADCAST_BYTES = 64 << 20
# A key with more rows than this is hot, and is salted into buckets of about this size.
HOT_KEY_ROWS = 500_000
# Only the hottest keys are salted, so any other key holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
# A stream can't be sampled in advance, so every key gets this many salt values.
STREAM_SALTS = 16
_SAMPLED_ROWS_PER_PART = 100
_FIELD_BYTES = 8


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the dimension is small enough, and a salted join otherwise.

    If the dimension is expensive to compute, pass ``bounded_by`` to measure that table's size instead.
    It must have at least as many rows as the dimension, and all of its string and array data.
    """
    if fits_broadcast(dimension, bounded_by):
        return facts.join(F.broadcast(dimension), list(on), how)
    return salted_join(facts, dimension, on, how)


def fits_broadcast(table: DataFrame, bounded_by: DataFrame | None = None) -> bool:
    """Check whether the table's measured size is within the broadcast threshold."""
    return (
        _measure_size_bytes(table.schema, table if bounded_by is None else bounded_by)
        <= BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Intended for joins without hot keys."""
    return F.broadcast(table) if fits_broadcast(table) else table


def salted_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting each hot key of ``facts`` across several tasks."""
    facts, dimension, join_keys = salt_hot_keys(facts, dimension, on, HOT_KEY_ROWS)
    return facts.join(dimension, join_keys, how).drop("salt")


def salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], rows_per_part: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys on both sides of a join or cogroup, and return both sides with the join keys.

    A hot key's fact rows are distributed over several ``salt`` values, and its dimension rows are
    replicated for each value. Hot keys are detected by sampling, which affects the plan but never the result.
    """
    key = F.xxhash64(*(F.col(name).cast(facts.schema[name].dataType) for name in on))
    if facts.isStreaming:
        sides = [
            side.withColumn("n_salts", F.lit(STREAM_SALTS))
            for side in (facts, dimension)
        ]
    elif hot_keys := _find_hot_keys(facts, key, rows_per_part):
        hot_keys_df = F.broadcast(
            create_small_dataframe(
                facts.sparkSession, hot_keys, "hot_key long, n_salts int"
            )
        )
        sides = [
            side.join(hot_keys_df, key == F.col("hot_key"), "left")
            .drop("hot_key")
            .fillna({"n_salts": 1})
            for side in (facts, dimension)
        ]
    else:
        return facts, dimension, list(on)
    # Hashing the partition id spreads out exact duplicates. Both it and the row values are stable across task retries.
    fact_salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), "n_salts")
    dimension_salt = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    return (
        sides[0].withColumn("salt", fact_salt).drop("n_salts"),
        sides[1].withColumn("salt", dimension_salt).drop("n_salts"),
        [*on, "salt"],
    )


def _find_hot_keys(
    facts: DataFrame, key: Column, rows_per_part: int
) -> list[tuple[int, int]]:
    """Return the hash of each hot key with the number of salt values it needs."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_PART / rows_per_part)
    n_salts = F.ceil(F.count("*") / (fraction * rows_per_part))
    salt_counts = (
        facts.select(key.alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .agg(n_salts.alias("n"))
    )
    return (
        salt_counts.filter("n > 1")
        .orderBy(F.desc("n"), "key")
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def _measure_size_bytes(schema: StructType, table: DataFrame) -> int:
    """Return the uncompressed size in bytes of the table's rows under the given schema."""
    row_bytes = sum(
        (_value_bytes(F.col(field.name), field.dataType) for field in schema),
        F.lit(_FIELD_BYTES),
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _value_bytes(value: Column, kind: DataType) -> Column:
    fixed_bytes = F.lit(_FIELD_BYTES).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return fixed_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            fixed_bytes,
        )
    if isinstance(kind, ArrayType):
        total = F.aggregate(
            value,
            fixed_bytes,
            lambda acc, element: acc + _value_bytes(element, kind.elementType),
        )
        return F.coalesce(total, fixed_bytes)
    return fixed_bytes
