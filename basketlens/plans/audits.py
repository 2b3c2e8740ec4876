"""Data quality checks on the raw tables, run before feature generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.jobs.quarantine import quarantine_orders
from basketlens.operators import audits, profiling
from basketlens.plans.inputs import resolve_output_folder
from basketlens.sources.tables import read_order_lines, read_table


def dataset_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each raw table and the number of distinct shoppers."""
    orders = read_table(spark, data_dir, "grocery_orders")
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("products", "aisles", "departments")
    }
    users = orders.select("user_id").distinct()
    return profiling.row_counts(
        tables
        | {
            "orders": orders,
            "order_products": read_order_lines(spark, data_dir),
            "users": users,
        }
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a null or unmatched join key for each relationship between the raw tables."""
    lines = read_order_lines(spark, data_dir)
    orders, products, aisles, departments = (
        read_table(spark, data_dir, name)
        for name in ("grocery_orders", "products", "aisles", "departments")
    )
    unmatched_counts = {
        "lines_to_orders": audits.count_unmatched_keys(lines, orders, "order_id"),
        "lines_to_products": audits.count_unmatched_keys(lines, products, "product_id"),
        "products_to_aisles": audits.count_unmatched_keys(products, aisles, "aisle_id"),
        "products_to_departments": audits.count_unmatched_keys(
            products, departments, "department_id"
        ),
        "orders_to_lines": audits.count_unmatched_keys(
            orders.filter("eval_set != 'test'"), lines, "order_id"
        ),
    }
    return profiling.union_named_tables(unmatched_counts, "relation")


def validate_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid orders separately, and return one row per invalid order and violated rule."""
    validated_orders = quarantine_orders(
        read_table(spark, data_dir, "grocery_orders"),
        resolve_output_folder(spark, output),
    )
    invalid_orders = validated_orders.filter("verdict = 'offending'")
    return invalid_orders.select(
        "order_id", F.explode("broken_rules").alias("rule"), "user_id"
    )


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose reordered flag is inconsistent with the shopper's purchase history."""
    return audits.find_invalid_reorder_flags(
        read_order_lines(spark, data_dir), read_table(spark, data_dir, "grocery_orders")
    )
