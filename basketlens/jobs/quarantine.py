"""Quarantine orders that violate the source's data quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.audits import with_rule_violations
from basketlens.sources.store import VersionedStore


def quarantine_orders(orders: DataFrame, output_path: str) -> DataFrame:
    """Commit each order, with its ``broken_rules``, to the ``verdict=sound`` or ``verdict=offending`` partition.

    A single write produces both partitions, so every order lands in exactly one. Returns the written orders.
    """
    validation_status = F.when(F.size("broken_rules") == 0, "sound").otherwise(
        "offending"
    )
    with VersionedStore(orders.sparkSession, output_path).new_version() as version:
        return version.write(
            "orders",
            with_rule_violations(orders).withColumn("verdict", validation_status),
            "verdict",
        )
