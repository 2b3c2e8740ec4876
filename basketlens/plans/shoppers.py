"""Queries that build profiles of the grocer's own shoppers from their order history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from basketlens.jobs import export, features
from basketlens.jobs.affinities import AffinityTable
from basketlens.operators import baskets, order_types, scoring, shoppers, suggestions
from basketlens.operators.joins import join_dimension
from basketlens.operators.scaling import standardize
from basketlens.plans.baskets import orders_with_size
from basketlens.plans.inputs import (
    resolve_output_folder,
    get_output_store,
    load_latest_model,
    load_order_totals,
)
from basketlens.schema import SHOPPER_FEATURES
from basketlens.settings import FeatureSettings
from basketlens.sources.files import fingerprint_files
from basketlens.sources.scratch import materialize, temporary_table, scratch_tables
from basketlens.sources.tables import SalesTables, read_table, table_path


def shopper_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each shopper's 51 features, covering order timing, order size and product affinities."""
    return shoppers.shopper_features(load_order_totals(spark, data_dir))


def shopper_affinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product affinities over all order lines per shopper, including shoppers too new to have a profile."""
    return shoppers.compute_affinities(
        shoppers.aggregate_user_totals(load_order_totals(spark, data_dir))
    )


def shopper_affinities_history_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product affinities from prior orders only, to avoid leakage from the target order."""
    return shoppers.compute_prior_order_affinities(load_order_totals(spark, data_dir))


def shopper_order_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each shopper's prior orders by weekday, hour and size, including first orders."""
    return shoppers.compute_order_habits(orders_with_size(spark, data_dir))


def profiles_from_tallies(
    spark: SparkSession, data_dir: str, order_totals: DataFrame
) -> DataFrame:
    """Build training profiles from materialized order totals, labelled using the latest saved centroids."""
    labelled_baskets = order_types.assign_clusters(
        baskets.complete_baskets(order_totals),
        load_latest_model(spark, data_dir, "centroids"),
    )
    return shoppers.build_training_profiles(
        shoppers.shopper_features(order_totals), labelled_baskets
    )


def shopper_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table: each shopper's 51 features, labelled with their next order type."""
    with temporary_table(load_order_totals(spark, data_dir)) as order_totals:
        return get_output_store(spark, output).replace(
            "shoppers", profiles_from_tallies(spark, data_dir, order_totals)
        )


def generate_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Run the full feature job and return the shopper profiles it wrote."""
    sales = SalesTables.read(spark, data_dir)
    return features.generate_features(
        sales, resolve_output_folder(spark, output), settings
    ).read("shoppers")


def export_feature_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Run the feature job, export its four tables as CSV, and return control totals computed from the written files."""
    return export.export_feature_files(
        SalesTables.read(spark, data_dir),
        resolve_output_folder(spark, output),
        settings,
    )


def discover_products(
    spark: SparkSession, data_dir: str, n_wanted: int = 5
) -> DataFrame:
    """Predict each shopper's next order type and recommend that type's best sellers they have never bought."""
    sales = SalesTables.read(spark, data_dir)
    products = sales.catalogue.products
    with scratch_tables(spark) as write_scratch:
        order_totals = write_scratch(baskets.aggregate_orders(sales))
        labelled_baskets = order_types.assign_clusters(
            baskets.complete_baskets(order_totals),
            load_latest_model(spark, data_dir, "centroids"),
        )
        profiles = standardize(
            write_scratch(
                shoppers.filter_scorable_profiles(
                    shoppers.shopper_features(order_totals)
                )
            ),
            SHOPPER_FEATURES,
        )
        predictions = scoring.classify(
            profiles, load_latest_model(spark, data_dir, "classifier")
        )
        products_by_order = write_scratch(
            suggestions.collect_products_by_order(sales.lines, sales.orders, products)
        )
        recommendations = suggestions.recommend_products(
            predictions.selectExpr("user_id", "prediction AS label"),
            products_by_order,
            labelled_baskets,
            n_wanted,
        )
        with_product_name = join_dimension(
            recommendations,
            products.select("product_id", "product_name"),
            ["product_id"],
        )
        return materialize(
            with_product_name.select(
                *recommendations.columns[:-1], "product_name", "n_baskets"
            )
        )


def merge_latest_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the affinity table from prior order lines, then incrementally merge the latest orders' lines.

    A batch is identified by the names, sizes and modification times of its files. The latest batch is
    submitted twice to simulate a retry; the merge is idempotent, so it is counted only once.
    """
    sales = SalesTables.read(spark, data_dir)
    affinity_table = AffinityTable(spark, resolve_output_folder(spark, output))
    for table_name in (
        "order_products_prior",
        "order_products_train",
        "order_products_train",
    ):
        batch_id = (
            f"{table_name} {fingerprint_files(spark, table_path(data_dir, table_name))}"
        )
        affinity_table.merge(
            batch_id, replace(sales, lines=read_table(spark, data_dir, table_name))
        )
    return affinity_table.read()
