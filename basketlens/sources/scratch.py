"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table to Parquet truncates its lineage, makes it resilient to executor loss, and enables
column pruning in later scans.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from basketlens.sources.files import ManagedFolder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketlens-"))
    return sc.getCheckpointDir()


def _new_managed_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(
        spark, f"{get_checkpoint_folder(spark)}/basketlens-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits, and return its URI."""
    folder = _new_managed_folder(spark)
    folder.remove_at_exit()
    return folder.uri


def write_and_read(table: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a table to Parquet and read it back. The path must not already exist."""
    table.write.partitionBy(*partition_by).parquet(path)
    stored_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return stored_df.select(table.columns) if partition_by else stored_df


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to scratch storage so that it can be reused without recomputation."""
    return write_and_read(table, f"{create_scratch_folder(table.sparkSession)}/table")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    folder = _new_managed_folder(spark)
    try:
        yield lambda table, *partition_by: write_and_read(
            table, f"{folder.uri}/{uuid.uuid4().hex}", *partition_by
        )
    finally:
        folder.remove()


@contextmanager
def temporary_table(table: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize a single table for the duration of the context."""
    with scratch_tables(table.sparkSession) as materialize_fn:
        yield materialize_fn(table, *partition_by)
