"""Read the input tables from a root directory with one Parquet file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketlens.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Return the union of the prior and train order lines, keeping duplicates."""
    prior_df = read_table(spark, root, "order_products_prior")
    return prior_df.unionByName(read_table(spark, root, "order_products_train"))


@dataclass(frozen=True)
class CatalogueTables:
    """Products, aisles, and the taxonomy that maps aisles to food categories."""

    products: DataFrame
    aisles: DataFrame
    taxonomy: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> CatalogueTables:
        return cls(
            *(
                read_table(spark, root, name)
                for name in ("products", "aisles", "aisle_categories")
            )
        )


@dataclass(frozen=True)
class SalesTables:
    """The input tables for building baskets and shopper profiles."""

    lines: DataFrame
    orders: DataFrame
    catalogue: CatalogueTables

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> SalesTables:
        orders = read_table(spark, root, "grocery_orders")
        return cls(
            read_order_lines(spark, root), orders, CatalogueTables.read(spark, root)
        )
