"""Queries on product sales and catalogue structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import catalogue, profiling
from basketlens.settings import BasketSettings
from basketlens.sources.tables import read_order_lines, read_table

TOP_PLACES = 5


def _load_products_and_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "products"), catalogue.count_product_orders(
        read_order_lines(spark, data_dir)
    )


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its order line count and its popular and organic flags."""
    products, counts = _load_products_and_counts(spark, data_dir)
    return catalogue.product_features(
        products, counts, BasketSettings().popular_per_department
    )


def top_products_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most ordered products in each department."""
    ranked = catalogue.rank_best_sellers(
        *_load_products_and_counts(spark, data_dir), TOP_PLACES
    )
    with_department = ranked.join(
        read_table(spark, data_dir, "departments"), "department_id", "left"
    )
    return with_department.select(
        "department_id",
        "product_rank",
        "department",
        "product_id",
        "product_name",
        "n_orders",
    )


def top_products_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the best sellers to one row per department and one column per rank."""
    return catalogue.pivot_best_sellers(
        top_products_per_department(spark, data_dir), TOP_PLACES
    )


def aisle_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aisle with a flag for each of the eight food categories."""
    taxonomy = read_table(spark, data_dir, "aisle_categories")
    return catalogue.aisle_category_flags(
        read_table(spark, data_dir, "aisles"), taxonomy
    )


def grocery_department_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department with its order line count and a flag for whether it sells food."""
    departments = read_table(spark, data_dir, "departments")
    return catalogue.department_sales(
        departments, *_load_products_and_counts(spark, data_dir)
    )


def top_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five aisle names by order line count."""
    counts_by_id = catalogue.count_lines_by(
        "aisle_id", *_load_products_and_counts(spark, data_dir)
    )
    with_aisle = counts_by_id.join(
        read_table(spark, data_dir, "aisles").dropna(), "aisle_id"
    )
    counts_by_name = with_aisle.groupBy("aisle").agg(F.sum("n_lines").alias("n_lines"))
    return profiling.top_n_rows(
        counts_by_name, TOP_PLACES, [F.desc("n_lines"), F.asc("aisle")], "aisle_rank"
    )


def aisle_department_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each aisle maps to exactly one department, based on the products sold."""
    return profiling.departments_per_aisle(*_load_products_and_counts(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each product attribute column."""
    product_attributes = read_table(spark, data_dir, "products").drop("product_id")
    return profiling.profile_columns(product_attributes).select(
        "column_name", "n_distinct"
    )


def department_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct product names and aisles in each department."""
    return profiling.department_cardinality(read_table(spark, data_dir, "products"))


def organic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of catalogue products that are organic."""
    return profiling.organic_share(read_table(spark, data_dir, "products"))


def approx_shopper_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate number of distinct shoppers who buy from each aisle."""
    orders, products = (
        read_table(spark, data_dir, name) for name in ("grocery_orders", "products")
    )
    return profiling.count_shoppers_per_aisle(
        read_order_lines(spark, data_dir), orders, products
    )
