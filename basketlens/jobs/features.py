"""Feature job that builds baskets, order types, shopper profiles and factor loadings from raw sales."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.learning.cluster_scores import calinski_harabasz
from basketlens.learning.clustering import scale_and_cluster
from basketlens.learning.factors import fit_factor_loadings
from basketlens.operators import baskets, order_types, shoppers
from basketlens.operators.scaling import Scaling
from basketlens.session import run_concurrently
from basketlens.settings import FactorSettings, FeatureSettings
from basketlens.sources.scratch import temporary_table
from basketlens.sources.store import VersionedStore, Version
from basketlens.sources.tables import SalesTables

logger = logging.getLogger(__name__)


def generate_features(
    sales: SalesTables, output_path: str, settings: FeatureSettings = FeatureSettings()
) -> Version:
    """Cluster the baskets once and atomically commit the following tables:

    - ``baskets``: complete baskets with their order type as ``label``;
    - ``order_types``: summary statistics for each label;
    - ``profiles``: the 51 features of every user with order history, used for forecasting;
    - ``shoppers``: profiles labelled with their known next order type, used for training;
    - ``factors``: factor loadings that reduce the dimensionality of those shoppers' features;
    - ``report``: dropped basket count, cluster sizes and Calinski-Harabasz score.

    Order lines are scanned twice, for popularity and for the per-order aggregates. All downstream steps
    read one row per order.
    """
    spark = sales.lines.sparkSession
    with (
        temporary_table(
            baskets.aggregate_orders(sales, settings.baskets)
        ) as order_totals,
        VersionedStore(spark, output_path).new_version() as version,
    ):
        shopper_features = shoppers.shopper_features(
            order_totals, settings.baskets, settings.history_only
        )
        (labelled_baskets, scaling), profiles = run_concurrently(
            spark,
            [
                lambda: _cluster_and_write_baskets(version, order_totals, settings),
                lambda: version.write("profiles", shopper_features),
            ],
        )
        *_, report = run_concurrently(
            spark,
            [
                lambda: _write_shoppers_and_factors(
                    version, profiles, labelled_baskets, settings.factors
                ),
                lambda: version.write(
                    "order_types",
                    order_types.summarize_clusters(labelled_baskets, settings.summary),
                ),
                lambda: version.write(
                    "report",
                    _build_clustering_report(order_totals, labelled_baskets, scaling),
                ).first(),
            ],
        )
    logger.info("Features are in %s: %s", version.folder, report.asDict())
    return version


def _cluster_and_write_baskets(
    version: Version, order_totals: DataFrame, settings: FeatureSettings
) -> tuple[DataFrame, Scaling]:
    """Cluster and write the complete baskets. Returns the labelled baskets and the scaling used for clustering."""
    labelled_baskets, scaling = scale_and_cluster(
        baskets.complete_baskets(order_totals, settings.baskets), settings.clustering
    )
    return version.write("baskets", labelled_baskets), scaling


def _write_shoppers_and_factors(
    version: Version,
    profiles: DataFrame,
    labelled_baskets: DataFrame,
    settings: FactorSettings,
) -> None:
    training_profiles = version.write(
        "shoppers", shoppers.build_training_profiles(profiles, labelled_baskets)
    )
    version.write(
        "factors",
        fit_factor_loadings(
            shoppers.filter_scorable_profiles(training_profiles), settings
        ),
    )


def _build_clustering_report(
    order_totals: DataFrame, labelled_baskets: DataFrame, scaling: Scaling
) -> DataFrame:
    n_baskets = order_totals.agg(F.count("*")).scalar()
    cluster_sizes = (
        labelled_baskets.groupBy("label")
        .count()
        .agg(F.expr("sort_array(collect_list(count), false)"))
        .scalar()
    )
    return calinski_harabasz(scaling.apply(labelled_baskets), scaling.columns).select(
        F.zeroifnull("n_rows").alias("n_baskets"),
        (n_baskets - F.zeroifnull("n_rows")).alias("n_dropped"),
        cluster_sizes.alias("cluster_sizes"),
        F.col("score").alias("calinski_harabasz"),
    )
