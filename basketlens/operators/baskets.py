"""Aggregate order lines into baskets: one row per order, with features describing its contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numeric import finite_or_null, classify_size
from basketlens.operators import catalogue, tallies
from basketlens.operators.joins import join_dimension, salted_join
from basketlens.schema import (
    BASKET_COLUMNS,
    ORDER_GAP_COLUMN,
    ORDER_ATTRIBUTE_COLUMNS,
    STREAMING_SHARE_COLUMNS,
    SHARE_COLUMNS,
)
from basketlens.settings import BasketSettings
from basketlens.sources.tables import CatalogueTables, SalesTables


def clean_orders(orders: DataFrame) -> DataFrame:
    """Replace NaN and infinite order gaps with null."""
    return orders.withColumn(ORDER_GAP_COLUMN, finite_or_null(ORDER_GAP_COLUMN))


def order_sizes(lines: DataFrame) -> DataFrame:
    """Return the line count, ``order_size``, for each order id in ``lines``."""
    return lines.groupBy("order_id").agg(F.count("*").alias("order_size"))


def orders_with_size(
    orders: DataFrame, lines: DataFrame, settings: BasketSettings = BasketSettings()
) -> DataFrame:
    """Add each order's size and size category. Both are null for orders with no lines."""
    sized_orders = clean_orders(orders).join(order_sizes(lines), "order_id", "left")
    return sized_orders.withColumn(
        "size_cat", classify_size(F.col("order_size"), settings.size_limits)
    )


def enriched_lines(
    sales: SalesTables, settings: BasketSettings = BasketSettings()
) -> DataFrame:
    """Denormalise order lines with their order, product and aisle attributes for ad hoc analysis.

    The lines are shuffled once, before the joins widen them. No feature depends on this table.
    """
    catalogue_tables = sales.catalogue
    orders = orders_with_size(sales.orders, sales.lines, settings)
    counts = catalogue.count_product_orders(sales.lines)
    products = catalogue.product_features(
        catalogue_tables.products, counts, settings.popular_per_department
    )
    aisles = catalogue.aisle_category_flags(
        catalogue_tables.aisles, catalogue_tables.taxonomy
    )

    lines = salted_join(sales.lines, orders, ["order_id"])
    lines = join_dimension(
        lines, products, ["product_id"], bounded_by=catalogue_tables.products
    )
    lines = join_dimension(
        lines, aisles, ["aisle_id"], bounded_by=catalogue_tables.aisles
    )
    return lines.select(
        *dict.fromkeys(
            sales.lines.columns + orders.columns + products.columns + aisles.columns
        )
    )


def aggregate_orders(
    sales: SalesTables, settings: BasketSettings = BasketSettings()
) -> DataFrame:
    """Return one row per order id with lines, holding its share aggregates and any matching order attributes.

    Lines are partially aggregated before the shuffle, and orders are joined only to the aggregates.
    """
    flagged = catalogue.with_product_flags(
        sales.lines, sales.catalogue, settings.popular_per_department
    )
    order_totals = flagged.groupBy("order_id").agg(
        *tallies.line_total_exprs(SHARE_COLUMNS)
    )
    size = F.when(F.col("user_id").isNotNull(), F.col("n_lines"))
    return order_totals.join(
        clean_orders(sales.orders), "order_id", "left"
    ).withColumns(
        {"order_size": size, "size_cat": classify_size(size, settings.size_limits)}
    )


def aggregate_running_shares(
    lines: DataFrame, catalogue_tables: CatalogueTables
) -> DataFrame:
    """Compute per-order aggregates that can be updated incrementally. Also supports streaming DataFrames."""
    flagged = catalogue.with_product_flags(
        lines, catalogue_tables, popular_per_department=None
    )
    return flagged.groupBy("order_id").agg(
        *tallies.line_total_exprs(STREAMING_SHARE_COLUMNS)
    )


def basket_features(order_totals: DataFrame) -> DataFrame:
    """Return the shares and order attributes of every basket, including incomplete ones."""
    return order_totals.select("*", *tallies.means(SHARE_COLUMNS)).select(
        *BASKET_COLUMNS
    )


def is_complete(settings: BasketSettings = BasketSettings()) -> Column:
    """Check that an aggregated order has no missing values. Only complete orders feed clustering and shopper history."""
    has_gap = F.col(ORDER_GAP_COLUMN).isNotNull()
    if settings.keep_first_orders:
        has_gap |= F.col("order_number") == 1
    has_attributes = " AND ".join(
        f"{name} IS NOT NULL"
        for name in (*ORDER_ATTRIBUTE_COLUMNS, "size_cat")
        if name != ORDER_GAP_COLUMN
    )
    return has_gap & F.expr(has_attributes) & tallies.has_all_measures(SHARE_COLUMNS)


def complete_baskets(
    order_totals: DataFrame, settings: BasketSettings = BasketSettings()
) -> DataFrame:
    """Return the basket features for complete baskets only."""
    return basket_features(order_totals.filter(is_complete(settings)))
