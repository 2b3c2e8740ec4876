"""Ingest raw deliveries, external feature files and manually maintained reference data into typed tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, StructField, StructType

from basketlens.operators.profiling import (
    profile_columns,
    union_named_tables,
    value_ranges,
)
from basketlens.operators.ranks import rank_values
from basketlens.schema import ORDER_GAP_COLUMN, TABLE_SCHEMAS
from basketlens.sources.csv_files import (
    read_csv_by_position,
    read_csv,
    read_header,
    record_sort_key,
)
from basketlens.sources.files import StoragePath
from basketlens.sources.scratch import materialize
from basketlens.sources.small import create_small_dataframe
from basketlens.sources.store import VersionedStore, Version
from basketlens.sources.tables import CatalogueTables, SalesTables

# Delivery file names keyed by table name. Each may also be a directory of part files.
DELIVERY_FILES = {
    "order_products_prior": "order_products__prior.csv",
    "order_products_train": "order_products__train.csv",
    "grocery_orders": "orders.csv",
    "products": "products.csv",
    "aisles": "aisles.csv",
    "departments": "departments.csv",
}
RAW_TABLES = ("order_products", "grocery_orders", "products", "aisles", "departments")


def load_delivery(spark: SparkSession, delivery_path: str, output_path: str) -> Version:
    """Load a delivery's six files into the five raw tables, unioning the two order line files.

    All headers are validated before anything is written. Empty strings and NaN become null.
    """
    source_dfs = {
        name: read_csv(spark, f"{delivery_path}/{file_name}", TABLE_SCHEMAS[name])
        for name, file_name in DELIVERY_FILES.items()
    }
    tables = source_dfs | {
        "order_products": source_dfs["order_products_prior"].unionByName(
            source_dfs["order_products_train"]
        ),
        "grocery_orders": source_dfs["grocery_orders"].withColumn(
            ORDER_GAP_COLUMN, F.nanvl(ORDER_GAP_COLUMN, F.lit(None))
        ),
    }
    with VersionedStore(spark, output_path).new_version() as version:
        for name in RAW_TABLES:
            version.write(name, tables[name])
    return version


def load_sales(raw_version: Version, taxonomy: DataFrame) -> SalesTables:
    """Build the feature job's input from the raw tables of a loaded delivery."""
    catalogue = CatalogueTables(
        raw_version.read("products"), raw_version.read("aisles"), taxonomy
    )
    return SalesTables(
        raw_version.read("order_products"),
        raw_version.read("grocery_orders"),
        catalogue,
    )


def restore_feature_files(
    spark: SparkSession, shopper_file: str, factor_file: str, output_path: str
) -> Version:
    """Load CSV files into ``shoppers`` and ``factors`` tables that match the feature job's output.

    The factor file has one row per factor, and its header lists the features. Either file may start
    with an unnamed index column, and may format integers as decimals, such as '3.0'.
    """
    feature_names = [name for name in read_header(spark, factor_file) if name]
    feature_fields = [StructField(name, DoubleType()) for name in feature_names]
    user_id_field, label_field = (
        StructField(name, DecimalType(38, 9)) for name in ("user_id", "label")
    )
    shoppers = read_csv(
        spark, shopper_file, StructType([user_id_field, *feature_fields, label_field])
    ).withColumns(
        {"user_id": F.col("user_id").cast("long"), "label": F.col("label").cast("int")}
    )
    numbered_factors = _union_with_record_numbers(
        [read_csv(spark, factor_file, StructType(feature_fields))]
    )
    factors = numbered_factors.unpivot(
        F.expr("int(record) AS factor"), feature_names, "feature", "loading"
    )
    with VersionedStore(spark, output_path).new_version() as version:
        version.write("shoppers", shoppers)
        version.write("factors", factors)
    return version


def read_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained JSON or YAML file that maps each food category to a list of aisle names."""
    text = StoragePath(spark, path).read()
    if path.endswith(".json"):
        categories = json.loads(text)
    else:
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                f"Install PyYAML to read {path}, or give the taxonomy as JSON"
            ) from error
        categories = yaml.safe_load(text)
    return create_small_dataframe(
        spark, categories.items(), TABLE_SCHEMAS["aisle_categories"]
    )


def read_order_types(
    spark: SparkSession, path: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Read an external CSV summary of order types. Modes are read as integers and other aggregates as doubles."""
    column_ddls = [
        f"`{name}` {'int' if aggregate == 'mode' else 'double'}"
        for name, aggregate in aggregates.items()
    ]
    return read_csv(
        spark, path, DataType.fromDDL(", ".join(["label int", *column_ddls]))
    )


def read_description_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read manually written CSV files as description edits, with 1-based file and per-file record numbers.

    The first column is the label and the second is the description. Non-integer labels become null.
    """
    if not paths:
        return create_small_dataframe(spark, [], TABLE_SCHEMAS["description_edits"])
    records = _union_with_record_numbers(
        [
            read_csv_by_position(spark, path, "label string, description string")
            for path in paths
        ]
    )
    return records.selectExpr(
        "record AS edit_id",
        "file AS file_id",
        "try_cast(label AS int) AS label",
        "description",
    )


def _union_with_record_numbers(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union file-backed DataFrames, adding 1-based ``file`` and ``record`` numbers that capture the source order."""
    keyed_dfs = {
        file_number: df.withColumn("value", record_sort_key())
        for file_number, df in enumerate(dfs, 1)
    }
    unioned = materialize(union_named_tables(keyed_dfs, "measure"))
    ranked = unioned.join(rank_values(unioned), ["measure", "value"])
    return ranked.select(
        F.expr("bigint(measure) AS file"),
        F.expr("n_below + 1 AS record"),
        *dfs[0].columns,
    )


def profile_raw_tables(raw_version: Version) -> DataFrame:
    """Compute row, null, distinct value and character counts per raw column, for reconciliation with the source."""
    return union_named_tables(
        {name: profile_columns(raw_version.read(name)) for name in RAW_TABLES},
        "table_name",
    )


def profile_restored_features(restored_version: Version) -> DataFrame:
    """Report the missing value count, range, mean and factor loadings of each restored feature and the label."""
    shoppers = restored_version.read("shoppers").drop("user_id")
    columns_df = create_small_dataframe(
        restored_version.spark,
        enumerate(shoppers.columns, 1),
        "column_no int, column_name string",
    )
    loadings = (
        restored_version.read("factors")
        .selectExpr(
            "feature AS column_name", "concat('loading_', factor) AS factor", "loading"
        )
        .groupBy("column_name")
        .pivot("factor")
        .max("loading")
    )
    column_stats = columns_df.join(
        value_ranges(shoppers, shoppers.columns), "column_name", "left"
    )
    return column_stats.fillna({"n_missing": 0}).join(loadings, "column_name", "left")
