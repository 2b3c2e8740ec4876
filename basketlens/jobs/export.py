"""Export the feature tables as CSV files with headers, for external tools and ``ingest.restore_feature_files``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from basketlens.jobs.features import generate_features
from basketlens.learning.factors import to_loading_matrix
from basketlens.operators.profiling import union_named_tables
from basketlens.schema import BASKET_COLUMNS, CATEGORIES, SHOPPER_FEATURES
from basketlens.session import run_concurrently
from basketlens.settings import FeatureSettings
from basketlens.sources.csv_files import read_csv, record_sort_key, write_csv
from basketlens.sources.small import create_small_dataframe
from basketlens.sources.store import VersionedStore, Version
from basketlens.sources.tables import SalesTables


def export_feature_files(
    sales: SalesTables, output_path: str, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Run the feature job, atomically commit four CSV files under ``<output_path>/files``, and profile them."""
    feature_version = generate_features(sales, f"{output_path}/features", settings)
    with VersionedStore(
        feature_version.spark, f"{output_path}/files"
    ).new_version() as version:
        schemas = write_feature_files(feature_version, version.folder)
    return profile_feature_files(feature_version.spark, version.folder, schemas)


def write_feature_files(feature_version: Version, folder: str) -> dict[str, StructType]:
    """Write the available feature tables as CSV, with one row per factor in the factor file.

    Returns the schemas keyed by file name.
    """
    tables = {
        name: feature_version.read(name)
        for name in ("baskets", "order_types", "shoppers")
        if feature_version.has(name)
    }
    if "baskets" in tables:
        column_order = dict.fromkeys(
            ["order_id", *CATEGORIES, *BASKET_COLUMNS, "label"]
        )
        tables["baskets"] = tables["baskets"].select(*column_order)
    loadings = to_loading_matrix(
        feature_version.read("factors"), SHOPPER_FEATURES
    ).tolist()
    factor_schema = ", ".join(f"{name} double" for name in SHOPPER_FEATURES)
    tables["factors"] = create_small_dataframe(
        feature_version.spark, loadings, factor_schema
    ).coalesce(1)
    run_concurrently(
        feature_version.spark,
        [partial(write_csv, tables[name], f"{folder}/{name}.csv") for name in tables],
    )
    return {f"{name}.csv": table.schema for name, table in tables.items()}


def profile_feature_files(
    spark: SparkSession, folder: str, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Compute control totals per file and column: row count, null count, ``abs_sum`` and per-label ``means``.

    Each row of the factor file is its own group, so its means are the loadings themselves. Sums that depend
    on the clustering (the label column and the order types file) are left null.
    """
    profiles = {}
    for name, schema in schemas.items():
        df = read_csv(spark, f"{folder}/{name}", schema, keep_empty_text=True)
        profiles[name] = _profile_records(
            df, F.col("label") if "label" in schema.names else record_sort_key()
        )
    include_sum = F.expr("column_name != 'label' AND file_name != 'order_types.csv'")
    return union_named_tables(profiles, "file_name").withColumn(
        "abs_sum", F.when(include_sum, F.col("abs_sum"))
    )


def _profile_records(df: DataFrame, group_key: Column) -> DataFrame:
    is_text = {field.name: field.dataType == StringType() for field in df.schema}
    numeric_cols = [
        (F.length(name) if is_text[name] else F.col(name)).cast("double")
        for name in df.columns
    ]
    unpivoted = df.withColumn("group", group_key).select(
        "group", F.posexplode(F.array(*numeric_cols)).alias("place", "value")
    )
    group_stats = unpivoted.groupBy("place", "group").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(value IS NULL) AS n_null"),
        F.expr("sum(abs(value)) AS abs_sum"),
        F.expr("avg(value) AS mean"),
    )
    totals = group_stats.groupBy("place").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_null", "abs_sum")),
        F.expr("sort_array(collect_list((group, mean))).mean AS means"),
    )
    column_metadata = [(index, *column) for index, column in enumerate(is_text.items())]
    columns_df = create_small_dataframe(
        df.sparkSession,
        column_metadata,
        "place int, column_name string, is_text boolean",
    )
    return columns_df.join(totals, "place", "left").selectExpr(
        "column_name",
        "place + 1 AS column_no",
        "zeroifnull(n_rows) AS n_rows",
        "zeroifnull(n_null) AS n_null",
        "IF(is_text, NULL, zeroifnull(abs_sum)) AS abs_sum",
        "IF(is_text, NULL, coalesce(means, array())) AS means",
    )
