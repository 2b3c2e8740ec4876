"""Data profiling: row counts, cardinalities, missing values and the order size distribution."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from basketlens.functions.numeric import finite_or_null
from basketlens.functions.text import organic_flag
from basketlens.operators.joins import join_dimension, salted_join
from basketlens.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%; the quantile sketch has a rank error of 1/10,000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def union_named_tables(
    tables: Mapping[str | int, DataFrame], name_column: str
) -> DataFrame:
    """Union tables that share a schema, adding each table's name as the first column."""
    named_dfs = [
        df.select(F.lit(name).alias(name_column), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, named_dfs)


def top_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column], rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows in the given order, numbered from 1. Each task keeps only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias(rank_column)
    return df.orderBy(*order_by).limit(n).select(row_number, "*")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name as ``measure`` and its row count as ``n``."""
    return union_named_tables(
        {name: df.agg(F.count("*").alias("n")) for name, df in tables.items()},
        "measure",
    )


def _aggregate_per_column(
    df: DataFrame, stats_by_column: Mapping[str, Iterable[Column]]
) -> DataFrame:
    """Compute all column statistics in a single aggregation and return one row per column."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *stats)
        for name, stats in stats_by_column.items()
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, plus total characters for string columns."""

    def build_stat_exprs(field: StructField) -> list[Column]:
        column = F.col(field.name)
        is_string = field.dataType == StringType()
        n_chars = (
            F.zeroifnull(F.sum(F.length(column)))
            if is_string
            else F.lit(None).cast("long")
        )
        return [
            F.count("*").alias("n_rows"),
            F.count_if(column.isNull()).alias("n_null"),
            F.count_distinct(column).alias("n_distinct"),
            n_chars.alias("n_chars"),
        ]

    return _aggregate_per_column(
        df, {field.name: build_stat_exprs(field) for field in df.schema}
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's null or NaN count (``n_missing``) and the total row count (``n_rows``)."""

    def build_stat_exprs(field: StructField) -> list[Column]:
        is_missing = F.col(field.name).isNull()
        if field.dataType == DoubleType():
            is_missing |= F.isnan(field.name)
        return [F.count_if(is_missing).alias("n_missing"), F.count("*").alias("n_rows")]

    return _aggregate_per_column(
        df, {field.name: build_stat_exprs(field) for field in df.schema}
    )


def value_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's count of null or non-finite values, and the min, max and mean of the rest."""
    values = df.unpivot([], list(columns), "column_name", "value").withColumn(
        "value", finite_or_null("value")
    )
    return values.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.avg("value").alias("mean"),
    )


def department_cardinality(products: DataFrame) -> DataFrame:
    """Count the distinct product names and aisles in each department."""
    by_department = products.dropna(subset="department_id").groupBy("department_id")
    return by_department.agg(
        F.count_distinct("product_name").alias("n_product_names"),
        F.count_distinct("aisle_id").alias("n_aisles"),
    )


def organic_share(products: DataFrame) -> DataFrame:
    """Return the number of organic products and their share of the catalogue."""
    organic = organic_flag(F.col("product_name"))
    return products.agg(
        F.count("*").alias("n_products"),
        F.count_if(organic == 1).alias("n_organic"),
        F.avg(organic).alias("organic_share"),
    )


def departments_per_aisle(products: DataFrame, product_counts: DataFrame) -> DataFrame:
    """Count the distinct departments among each aisle's sold products."""
    department_if_sold = F.when(F.col("n_orders").isNotNull(), F.col("department_id"))
    return (
        products.dropna(subset="aisle_id")
        .join(product_counts, "product_id", "left")
        .groupBy("aisle_id")
        .agg(F.count_distinct(department_if_sold).alias("n_departments"))
        .withColumn("one_department", F.col("n_departments") == 1)
    )


def size_histogram(order_sizes: DataFrame, n_bins: int) -> DataFrame:
    """Count orders in equal-width bins from the minimum to the maximum size. The last bin includes its upper edge."""
    frequencies = materialize(order_sizes.groupBy("order_size").count())
    min_size, max_size = frequencies.agg(
        F.min("order_size"), F.max("order_size")
    ).first()
    bins = order_sizes.sparkSession.range(1, n_bins + 1).selectExpr("int(id) AS bin")
    if min_size is None:
        min_size, max_size, bins = 0, 0, bins.limit(0)
    # Double the sizes so binning stays in integer arithmetic, even when a single-value range is padded by 0.5.
    low, span = (
        (2 * min_size, 2 * (max_size - min_size))
        if max_size > min_size
        else (2 * min_size - 1, 2)
    )
    bin_expr = F.expr(
        f"int(least((2 * order_size - {low}) * {n_bins} DIV {span} + 1, {n_bins})) AS bin"
    )
    counts = frequencies.groupBy(bin_expr).agg(F.sum("count").alias("n_orders"))
    return bins.join(counts, "bin", "left").selectExpr(
        "bin",
        f"({low} + (bin - 1L) * {span} / {n_bins}) / 2 AS bin_low",
        f"({low} + bigint(bin) * {span} / {n_bins}) / 2 AS bin_high",
        "zeroifnull(n_orders) AS n_orders",
    )


def size_percentiles(order_sizes: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return approximate order size percentiles, computed with a mergeable quantile sketch."""
    quantiles = F.percentile_approx(
        "order_size", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    summary = order_sizes.agg(
        F.lit(list(percentiles)).alias("percentile"),
        quantiles.alias("order_size"),
        F.count("*").alias("n_orders"),
    )
    return summary.select(
        F.inline(F.arrays_zip("percentile", "order_size")), "n_orders"
    )


def count_shoppers_per_aisle(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each aisle's exact order line count and approximate distinct shopper count (HyperLogLog)."""
    product_aisles = products.select("product_id", "aisle_id").dropna()
    lines_with_aisle = join_dimension(lines, product_aisles, ["product_id"], "inner")
    return (
        salted_join(
            lines_with_aisle,
            orders.select("order_id", "user_id"),
            ["order_id"],
            "inner",
        )
        .groupBy("aisle_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _SKETCH_BITS)).alias(
                "approx_shoppers"
            ),
        )
    )
