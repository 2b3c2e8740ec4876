"""Recommend best sellers from a shopper's next order type, excluding products they have already bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.joins import join_dimension
from basketlens.sources.scratch import materialize


def collect_products_by_order(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each known order's ``user_id`` and distinct known ``products``. The catalogue size bounds the array."""
    matched_lines = join_dimension(
        lines, products.select("product_id"), ["product_id"], "left_semi"
    )
    order_products = matched_lines.groupBy("order_id").agg(
        F.collect_set("product_id").alias("products")
    )
    return order_products.join(orders.select("order_id", "user_id"), "order_id")


def rank_best_sellers_by_type(
    order_products: DataFrame, labelled_baskets: DataFrame
) -> DataFrame:
    """Return ``n_baskets`` and a 1-based ``sales_rank`` per label and product; ties go to the lowest product id."""
    labelled_orders = order_products.join(
        labelled_baskets.select("order_id", "label"), "order_id"
    )
    sales = labelled_orders.select("label", F.explode("products").alias("product_id"))
    counts = sales.groupBy("label", "product_id").agg(F.count("*").alias("n_baskets"))
    rank_window = Window.partitionBy("label").orderBy(F.desc("n_baskets"), "product_id")
    return counts.withColumn("sales_rank", F.row_number().over(rank_window))


def recommend_products(
    next_labels: DataFrame,
    order_products: DataFrame,
    labelled_baskets: DataFrame,
    n_wanted: int,
) -> DataFrame:
    """For each (user_id, label) row, return the label's best sellers that the user has never ordered.

    This avoids a cross join of users and products: if a user has bought b of the ranked products, all
    their recommendations are within the top b + ``n_wanted`` ranks.
    """
    best_sellers = materialize(
        rank_best_sellers_by_type(order_products, labelled_baskets)
    )
    purchases = order_products.select(
        "user_id", F.explode("products").alias("product_id")
    )
    histories = purchases.groupBy("user_id").agg(
        F.collect_set("product_id").alias("products")
    )
    user_products = next_labels.join(histories, "user_id", "left").withColumn(
        "product_id", F.explode_outer("products")
    )
    ranks_by_user = join_dimension(
        user_products.drop("products"), best_sellers, ["label", "product_id"]
    ).groupBy("user_id", "label")
    unpurchased_ranks = F.expr(
        f"slice(array_except(sequence(1, size(taken) + {n_wanted}), taken), 1, {n_wanted})"
    )
    candidates = ranks_by_user.agg(F.collect_set("sales_rank").alias("taken")).select(
        "user_id", "label", F.posexplode(unpurchased_ranks).alias("place", "sales_rank")
    )
    return join_dimension(
        candidates, best_sellers, ["label", "sales_rank"], "inner"
    ).selectExpr(
        "user_id", "place + 1 AS suggestion_rank", "label", "product_id", "n_baskets"
    )
