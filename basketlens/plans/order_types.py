"""Queries that assign, summarize and publish order types using the latest saved centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.jobs.serving import ServingTable
from basketlens.operators import order_types, shoppers
from basketlens.plans.inputs import (
    resolve_output_folder,
    get_output_store,
    load_labelled_baskets,
)
from basketlens.schema import ORDER_TYPE_LABELS
from basketlens.settings import FeatureSettings
from basketlens.sources.small import create_small_dataframe
from basketlens.sources.tables import read_table


def assign_order_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each complete basket to its nearest saved centroid, without refitting, and write the result."""
    assignments = load_labelled_baskets(spark, data_dir).select(
        "order_id", "user_id", "label", "distance"
    )
    return get_output_store(spark, output).replace("baskets", assignments)


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket count and the mean of each measure per order type."""
    return order_types.cluster_means(load_labelled_baskets(spark, data_dir))


def centroid_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the mean shares across order types to show what distinguishes each type."""
    return order_types.standardize_cluster_means(cluster_means(spark, data_dir))


def order_type_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders over the week for each order type."""
    return order_types.weekly_traffic(load_labelled_baskets(spark, data_dir))


def order_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order type transitions between shoppers' consecutive orders, as a baseline for model evaluation."""
    return order_types.count_transitions(load_labelled_baskets(spark, data_dir))


def next_order_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order type of each known next order, including for shoppers too new to have a profile."""
    return shoppers.get_next_order_labels(load_labelled_baskets(spark, data_dir))


def _publish_serving_table(
    spark: SparkSession, data_dir: str, output: str | None
) -> ServingTable:
    table = ServingTable(spark, resolve_output_folder(spark, output))
    table.publish(
        order_types.summarize_clusters(
            load_labelled_baskets(spark, data_dir), FeatureSettings().summary
        )
    )
    return table


def publish_order_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each order type's mean shares and most frequent timing and size, and return the published table."""
    return _publish_serving_table(spark, data_dir, output).read().drop("edit_id")


def apply_descriptions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the manual description edits to the serving table, initializing it with the six labels if empty."""
    table = ServingTable(spark, resolve_output_folder(spark, output))
    if table.store.is_empty():
        table.publish(
            create_small_dataframe(
                spark, [(label,) for label in ORDER_TYPE_LABELS], "label int"
            )
        )
    table.describe(read_table(spark, data_dir, "description_edits"), ORDER_TYPE_LABELS)
    return table.read().select("label", "description", "edit_id")


def order_type_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the order types, apply description edits, and format the report shown with each prediction."""
    table = _publish_serving_table(spark, data_dir, output)
    table.describe(read_table(spark, data_dir, "description_edits"), ORDER_TYPE_LABELS)
    return order_types.format_report(table.read())
