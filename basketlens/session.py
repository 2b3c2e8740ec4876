"""SparkSession setup tuned for these jobs. Results do not depend on this configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the call site of every expression adds seconds of overhead on tables with 51 features.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs repeat many stages. Caching their generated classes also reuses the JVM's JIT-compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("basketlens").config(
        map={**_DEFAULT_SPARK_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], at_once: int = 6
) -> list[T]:
    """Run independent tasks in a thread pool so their Spark jobs overlap, and return the results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
