"""Product and aisle features, computed on the catalogue before it is joined to order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.text import to_flag, grocery_flag, organic_flag
from basketlens.operators.joins import join_dimension
from basketlens.schema import CATEGORIES
from basketlens.sources.tables import CatalogueTables


def count_product_orders(lines: DataFrame) -> DataFrame:
    """Return the line count, ``n_orders``, for each product id in ``lines``."""
    return lines.groupBy("product_id").agg(F.count("*").alias("n_orders"))


def rank_best_sellers(
    products: DataFrame, counts: DataFrame, per_department: int
) -> DataFrame:
    """Return each department's most ordered products with their ``product_rank``, breaking ties by lowest id.

    Spark applies the rank limit before the shuffle, so large departments cause no skew.
    """
    by_sales = Window.partitionBy("department_id").orderBy(
        F.desc("n_orders"), "product_id"
    )
    return (
        products.filter(F.col("department_id").isNotNull())
        .join(counts, "product_id")
        .withColumn("product_rank", F.row_number().over(by_sales))
        .filter(F.col("product_rank") <= per_department)
        .select(
            "department_id", "product_rank", "product_id", "product_name", "n_orders"
        )
    )


def pivot_best_sellers(ranked: DataFrame, per_department: int) -> DataFrame:
    """Pivot ranked products to one row per department, with a product name column per rank."""
    rank_columns = [
        F.max(F.when(F.col("product_rank") == rank, F.col("product_name"))).alias(
            f"rank_{rank}"
        )
        for rank in range(1, per_department + 1)
    ]
    return ranked.groupBy("department_id", "department").agg(*rank_columns)


def with_popular_flag(
    products: DataFrame, counts: DataFrame, per_department: int
) -> DataFrame:
    """Add ``popular``, which is 1 for best sellers and for products of the same name in any department."""
    best_sellers = rank_best_sellers(products, counts, per_department).select(
        F.col("product_name").alias("winner")
    )
    return (
        products.join(
            best_sellers.distinct(), F.col("product_name") == F.col("winner"), "left"
        )
        .withColumn("popular", to_flag(F.col("winner").isNotNull()))
        .drop("winner")
    )


def product_features(
    products: DataFrame, counts: DataFrame, popular_per_department: int
) -> DataFrame:
    """Add ``n_orders`` (null if unsold) and the ``popular`` and ``organic`` flags to each product."""
    return (
        with_popular_flag(products, counts, popular_per_department)
        .join(counts, "product_id", "left")
        .select(*products.columns, "n_orders", "popular")
        .withColumn("organic", organic_flag(F.col("product_name")))
    )


def aisle_category_flags(aisles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return every aisle with a 0/1 column per food category, matched on the exact aisle name."""
    memberships = (
        taxonomy.select("category", F.explode("aisle_names").alias("aisle"))
        .groupBy("aisle")
        .agg(
            *(F.expr(f"max(int(category = '{name}')) AS {name}") for name in CATEGORIES)
        )
    )
    flagged = aisles.join(memberships, "aisle", "left")
    return flagged.select("aisle_id", "aisle", *CATEGORIES).fillna(0, list(CATEGORIES))


def with_product_flags(
    lines: DataFrame, catalogue: CatalogueTables, popular_per_department: int | None
) -> DataFrame:
    """Add product flags to each order line. Flags are null where the product or its aisle is unknown.

    Computing ``popular`` requires a scan of the lines. Pass None to omit that flag, as streaming input requires.
    """
    products = catalogue.products
    if popular_per_department is not None:
        products = with_popular_flag(
            products, count_product_orders(lines), popular_per_department
        )
    flags = (
        products.withColumn("organic", organic_flag(F.col("product_name")))
        .join(
            aisle_category_flags(catalogue.aisles, catalogue.taxonomy),
            "aisle_id",
            "left",
        )
        .drop("product_name", "aisle_id", "department_id", "aisle")
    )
    return join_dimension(lines, flags, ["product_id"], bounded_by=catalogue.products)


def count_lines_by(column: str, products: DataFrame, counts: DataFrame) -> DataFrame:
    """Roll product counts up to ``n_lines`` per value of a catalogue column."""
    return (
        products.join(counts, "product_id")
        .groupBy(column)
        .agg(F.sum("n_orders").alias("n_lines"))
    )


def department_sales(
    departments: DataFrame, products: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return every department with its ``grocery`` flag and order line count."""
    return (
        departments.withColumn("grocery", grocery_flag(F.col("department")))
        .join(
            count_lines_by("department_id", products, counts), "department_id", "left"
        )
        .fillna({"n_lines": 0})
    )
