"""Data quality checks to run on the raw tables before building features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.joins import salted_join
from basketlens.schema import ORDER_GAP_COLUMN
from basketlens.sources.scratch import materialize, temporary_table

# SQL conditions that a valid order must satisfy, keyed by rule name. Spark treats NaN as greater than 30.
ORDER_RULES = {
    "eval_set": "eval_set IN ('prior', 'train', 'test')",
    "weekday": "order_dow BETWEEN 0 AND 6",
    "hour": "order_hour_of_day BETWEEN 0 AND 23",
    "gap": f"IF(order_number = 1, {ORDER_GAP_COLUMN} IS NULL OR isnan({ORDER_GAP_COLUMN}), {ORDER_GAP_COLUMN} BETWEEN 0 AND 30)",
    "sequence": "n_with_number = 1 AND (order_number = 1 OR order_number > 1 AND has_predecessor)",
    "last_order": """
        CASE WHEN eval_set = 'prior' THEN order_number < last_number
             WHEN eval_set IN ('train', 'test') THEN order_number = last_number
             ELSE true END
    """,
}


def count_unmatched_keys(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return a single row counting child rows, null foreign keys, and orphaned rows and keys.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew.
    """
    parent_keys = parents.select(key).distinct().withColumn("known", F.lit(True))
    is_unmatched = F.col(key).isNotNull() & F.col("known").isNull()
    key_counts = children.groupBy(key).count().join(parent_keys, key, "left")
    return key_counts.agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("count"))).alias("n_null"),
        F.sum(F.when(is_unmatched, F.col("count"))).alias("n_unmatched"),
        F.count_if(is_unmatched).alias("n_unmatched_ids"),
    ).fillna(0)


def with_rule_violations(orders: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that each order violates.

    Order sequences are validated by aggregating and joining back, because a window would sort
    all orders of a high-volume user in a single task.
    """
    # Emit two rows per order: one for its own order number and one marking the next number as having a predecessor.
    sequence_markers = orders.selectExpr(
        "user_id",
        "stack(2, order_number, true, try_add(order_number, 1), false) AS (order_number, own)",
    )
    sequence_stats = sequence_markers.groupBy("user_id", "order_number").agg(
        F.expr("count_if(own) AS n_with_number"),
        F.expr("any(NOT own) AS has_predecessor"),
    )
    last_numbers = orders.groupBy("user_id").agg(
        F.max("order_number").alias("last_number")
    )
    enriched = salted_join(orders, sequence_stats, ["user_id", "order_number"])
    enriched = salted_join(enriched, last_numbers, ["user_id"])
    violations = [
        F.expr(f"IF({condition}, NULL, '{rule}')")
        for rule, condition in ORDER_RULES.items()
    ]
    return enriched.select(
        *orders.columns, F.array_compact(F.array(*violations)).alias("broken_rules")
    )


def find_invalid_reorder_flags(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order lines whose ``reordered`` flag is inconsistent with the user's order history."""
    sequence = orders.select("order_id", "user_id", "order_number")
    with temporary_table(
        salted_join(lines.dropna(subset="product_id"), sequence, ["order_id"], "inner")
    ) as purchases:
        first_purchases = purchases.groupBy("user_id", "product_id").agg(
            F.min("order_number").alias("first")
        )
        return materialize(
            salted_join(purchases, first_purchases, ["user_id", "product_id"], "inner")
            .select(
                *lines.columns,
                "user_id",
                F.expr("int(order_number > first) AS expected"),
            )
            .filter("NOT reordered <=> expected")
        )
