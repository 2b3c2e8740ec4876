"""Evaluate candidate clusterings before one of them replaces the current order types."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.learning.cluster_scores import adjusted_rand_index, calinski_harabasz
from basketlens.learning.clustering import scale_and_cluster
from basketlens.operators.profiling import union_named_tables
from basketlens.session import run_concurrently
from basketlens.settings import ClusterSettings
from basketlens.sources.store import VersionedStore, Version

logger = logging.getLogger(__name__)


def compare_clusterings(
    labelled_baskets: DataFrame, runs: Mapping[str, ClusterSettings], output_path: str
) -> Version:
    """Recluster baskets that already have a ``label`` with each named configuration, and commit two tables:

    - ``labels``: each basket's new ``label`` and its ``current_label``, per ``run_name``;
    - ``report``: each run's cluster sizes, Calinski-Harabasz score and ``agreement`` with the current labels.
    """
    spark = labelled_baskets.sparkSession
    current = labelled_baskets.withColumnRenamed("label", "current_label")

    def run_trial(settings: ClusterSettings) -> tuple[DataFrame, DataFrame]:
        labelled, scaler = scale_and_cluster(
            current.select("order_id", "current_label", *settings.columns), settings
        )
        score = calinski_harabasz(scaler.apply(labelled), settings.columns).selectExpr(
            "score AS calinski_harabasz"
        )
        return labelled.select("order_id", "label", "current_label"), score

    results = zip(
        *run_concurrently(
            spark, [partial(run_trial, settings) for settings in runs.values()]
        )
    )
    labels, scores = (
        union_named_tables(dict(zip(runs, dfs)), "run_name") for dfs in results
    )
    with VersionedStore(spark, output_path).new_version() as version:
        labels = version.write("labels", labels)
        sizes = labels.groupBy("run_name", "label").count().groupBy("run_name")
        sizes = sizes.agg(
            F.expr("sort_array(collect_list(count), false) AS cluster_sizes")
        )
        ari_scores = adjusted_rand_index(labels, "label", "current_label", ["run_name"])
        report = version.write(
            "report", sizes.join(scores, "run_name").join(ari_scores, "run_name")
        )
    for run in report.collect():
        logger.info("Clustering trial: %s", run.asDict())
    return version
