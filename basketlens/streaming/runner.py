"""Shared streaming utilities: a file source and an idempotent sink that applies each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketlens.schema import TABLE_SCHEMAS
from basketlens.sources.store import VersionedStore

# Late data is never dropped, so streams have no watermark and state is never evicted. RocksDB keeps the
# state off-heap, and changelog checkpointing persists only each micro-batch's changes.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_folder_stream(
    spark: SparkSession, input_path: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_path)
    )


def make_idempotent_batch_writer(
    store: VersionedStore, commit_fn: Callable[[DataFrame, str], object]
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent ``foreachBatch`` function. ``commit_fn`` must commit to the store under the given tag.

    Spark replays a batch that was committed but not yet checkpointed; the tag prevents a second commit.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if store.has_applied(tag):
            # The batch must still be executed, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit_fn(batch_df, tag)

    return write_batch


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that resumes from the checkpoint under ``output_path``.

    It runs every ``trigger_interval``, such as '1 minute'. Without one, it processes the available files and stops.
    """
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults(spark):
        return writer.option("checkpointLocation", f"{output_path}/checkpoint").start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options. A query copies the session config when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_OPTIONS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_OPTIONS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
