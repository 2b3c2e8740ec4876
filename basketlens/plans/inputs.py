"""Input loaders and helpers shared by the queries."""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import Concatenate, ParamSpec

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlens.learning.blocks import EmptyTrainingSetError
from basketlens.operators import baskets, order_types, shoppers
from basketlens.operators.scaling import standardize
from basketlens.schema import BASKET_FEATURES, SHOPPER_FEATURES
from basketlens.sources.scratch import materialize, create_scratch_folder
from basketlens.sources.small import create_small_dataframe
from basketlens.sources.store import VersionedStore
from basketlens.sources.tables import SalesTables, read_table
from basketlens.sources.weights import ModelRevision, load_latest_revision

P = ParamSpec("P")
Query = Callable[Concatenate[SparkSession, P], DataFrame]


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_folder(spark)


def get_output_store(spark: SparkSession, output: str | None) -> VersionedStore:
    return VersionedStore(spark, resolve_output_folder(spark, output))


def load_latest_model(spark: SparkSession, data_dir: str, kind: str) -> ModelRevision:
    """Load the latest saved model revision of the given kind."""
    return load_latest_revision(read_table(spark, data_dir, "model_weights"), kind)


def load_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.aggregate_orders(SalesTables.read(spark, data_dir))


def scaled_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete baskets and standardize their 12 clustering features."""
    complete_baskets = baskets.complete_baskets(load_order_totals(spark, data_dir))
    return standardize(
        materialize(complete_baskets.select("order_id", *BASKET_FEATURES)),
        BASKET_FEATURES,
    )


def load_labelled_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete baskets, unscaled, and assign order types using the latest saved centroids."""
    complete_baskets = materialize(
        baskets.complete_baskets(load_order_totals(spark, data_dir))
    )
    return order_types.assign_clusters(
        complete_baskets, load_latest_model(spark, data_dir, "centroids")
    )


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_shoppers")


def load_trainable_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled panel profiles that have no missing values."""
    return shoppers.filter_trainable_profiles(load_panel(spark, data_dir))


def scaled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trainable panel profiles and standardize their 51 features."""
    return standardize(load_trainable_profiles(spark, data_dir), SHOPPER_FEATURES)


def return_empty_on_no_rows(schema: StructType | str) -> Callable[[Query[P]], Query[P]]:
    """Make a model-fitting query return an empty DataFrame on an empty training set, consistent with other queries."""

    def decorator(query: Query[P]) -> Query[P]:
        @functools.wraps(query)
        def wrapper(
            spark: SparkSession, *args: P.args, **kwargs: P.kwargs
        ) -> DataFrame:
            try:
                return query(spark, *args, **kwargs)
            except EmptyTrainingSetError:
                return create_small_dataframe(spark, [], schema)

        return wrapper

    return decorator
