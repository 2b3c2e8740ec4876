"""Queries on orders, order lines and basket features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import baskets, profiling
from basketlens.plans.inputs import load_order_totals
from basketlens.sources.tables import SalesTables, read_order_lines, read_table

PREVIEW_ROWS = 5
HISTOGRAM_BINS = 20
PERCENTILES = (10, 25, 50, 75, 90, 99)


def orders_with_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its line count and size class."""
    return baskets.orders_with_size(
        read_table(spark, data_dir, "grocery_orders"), read_order_lines(spark, data_dir)
    )


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with its order, product and aisle attributes."""
    return baskets.enriched_lines(SalesTables.read(spark, data_dir))


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each order's lines that are reordered, organic, popular or in each category."""
    return baskets.basket_features(load_order_totals(spark, data_dir))


def complete_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled baskets with no missing values, the training data for order type clustering."""
    return baskets.complete_baskets(load_order_totals(spark, data_dir))


def basket_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each basket column to show why baskets are dropped."""
    counts = profiling.count_missing_values(
        basket_features(spark, data_dir).drop("order_id")
    )
    return counts.withColumnRenamed("n_rows", "n_baskets")


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five order lines in a deterministic order, independent of storage layout."""
    sort_order = [
        F.asc_nulls_last(name)
        for name in ("order_id", "add_to_cart_order", "product_id", "reordered")
    ]
    return profiling.top_n_rows(
        read_order_lines(spark, data_dir), PREVIEW_ROWS, sort_order, "row_no"
    )


def order_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of order sizes with 20 equal-width bins."""
    return profiling.size_histogram(
        baskets.order_sizes(read_order_lines(spark, data_dir)), HISTOGRAM_BINS
    )


def approx_order_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order size percentiles for checking the size class boundaries."""
    return profiling.size_percentiles(
        baskets.order_sizes(read_order_lines(spark, data_dir)), PERCENTILES
    )
