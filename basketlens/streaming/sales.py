"""Streaming aggregations of best sellers, baskets and shopper habits from orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators import baskets, catalogue, shoppers, tallies
from basketlens.schema import STREAMING_SHARE_COLUMNS
from basketlens.settings import BasketSettings
from basketlens.sources.store import VersionedStore
from basketlens.sources.tables import CatalogueTables
from basketlens.sources.upserts import KeyedTable
from basketlens.streaming.runner import make_idempotent_batch_writer, start


def start_popular_products_stream(
    lines_df: DataFrame,
    products_df: DataFrame,
    output_path: str,
    trigger_interval: str | None = None,
    settings: BasketSettings = BasketSettings(),
) -> StreamingQuery:
    """Start a stream that maintains each department's best sellers. The state holds one count per product."""
    store = VersionedStore(lines_df.sparkSession, output_path)

    def commit_ranking(counts_df: DataFrame, tag: str) -> None:
        store.replace(
            "ranking",
            catalogue.rank_best_sellers(
                products_df, counts_df, settings.popular_per_department
            ),
            tag,
        )
        store.expire()

    writer = catalogue.count_product_orders(lines_df).writeStream.outputMode("complete")
    return start(
        store.spark,
        writer.foreachBatch(make_idempotent_batch_writer(store, commit_ranking)),
        output_path,
        trigger_interval,
    )


def read_popular_products(spark: SparkSession, output_path: str) -> DataFrame:
    return VersionedStore(spark, output_path).read("ranking")


def start_baskets_stream(
    lines_df: DataFrame,
    catalogue_tables: CatalogueTables,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains each order's size and shares. Late-arriving lines always update their order."""
    aggregated_df = baskets.aggregate_running_shares(lines_df, catalogue_tables)
    updates_df = aggregated_df.select(
        "order_id",
        F.col("n_lines").alias("order_size"),
        *tallies.means(STREAMING_SHARE_COLUMNS),
    )
    return _start_upsert_stream(updates_df, "order_id", output_path, trigger_interval)


def read_baskets(spark: SparkSession, output_path: str) -> DataFrame:
    return KeyedTable(VersionedStore(spark, output_path), "order_id").read()


def start_shopper_habits_stream(
    orders_df: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains each shopper's prior order counts by weekday and hour."""
    return _start_upsert_stream(
        shoppers.compute_order_time_counts(orders_df),
        "user_id",
        output_path,
        trigger_interval,
    )


def read_shopper_habits(spark: SparkSession, output_path: str) -> DataFrame:
    return KeyedTable(VersionedStore(spark, output_path), "user_id").read()


def _start_upsert_stream(
    updates_df: DataFrame, key: str, output_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a stream that upserts the rows changed by each micro-batch."""
    store = VersionedStore(updates_df.sparkSession, output_path)
    sink = make_idempotent_batch_writer(store, KeyedTable(store, key).upsert)
    return start(
        store.spark,
        updates_df.writeStream.outputMode("update").foreachBatch(sink),
        output_path,
        trigger_interval,
    )
