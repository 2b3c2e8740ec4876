"""Validate and apply manual edits to order type descriptions. Each edit file is applied atomically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.schema import ORDER_TYPE_LABELS

MAX_DESCRIPTION_LENGTH = 240


def find_rejected_files(
    edits: DataFrame, labels: Sequence[int] = ORDER_TYPE_LABELS
) -> DataFrame:
    """Return the files that fail validation, each with its first invalid ``edit_id`` and the ``reason``."""
    reason = (
        F.when(F.col("label").isNull(), "missing_label")
        .when(~F.col("label").isin(*labels), "unknown_label")
        .when(F.length("description") > MAX_DESCRIPTION_LENGTH, "too_long")
    )
    invalid_edits = edits.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
    return invalid_edits.groupBy("file_id").agg(
        F.min("edit_id").alias("edit_id"), F.min_by("reason", "edit_id").alias("reason")
    )


def get_latest_edits(
    edits: DataFrame, labels: Sequence[int] = ORDER_TYPE_LABELS
) -> DataFrame:
    """Return the latest edit for each label, excluding rejected files."""
    edit = F.struct("file_id", "edit_id", "description")
    latest_per_file = edits.groupBy("file_id", "label").agg(F.max(edit).alias("edit"))
    accepted = latest_per_file.join(
        find_rejected_files(edits, labels), "file_id", "left_anti"
    )
    latest = accepted.groupBy("label").agg(F.max("edit").alias("edit"))
    return latest.select("label", "edit.description", "edit.edit_id")


def apply_edits(order_types: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Update ``description`` and ``edit_id`` for the edited labels, leaving other rows and columns unchanged."""
    changes = latest_edits.select(
        "label", F.struct("description", "edit_id").alias("change")
    )
    is_edited = F.col("change").isNotNull()
    updated_columns = {
        name: F.when(is_edited, F.col("change")[name]).otherwise(F.col(name))
        for name in ("description", "edit_id")
    }
    return (
        order_types.join(changes, "label", "left")
        .withColumns(updated_columns)
        .drop("change")
    )
