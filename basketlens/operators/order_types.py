"""Assign baskets to order-type clusters using saved centroids, and summarize the clusters."""

from __future__ import annotations

import operator
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.linear import LinearMap, argmax_option
from basketlens.functions.numeric import to_double_array, to_sql_double
from basketlens.functions.text import (
    description_or_placeholder,
    format_percentage,
    format_time_of_week,
)
from basketlens.operators.scaling import Scaling
from basketlens.schema import (
    BASKET_FEATURES,
    CATEGORIES,
    ORDER_GAP_COLUMN,
    SCALED_BASKET_FEATURES,
    SHARE_COLUMNS,
)
from basketlens.sources.weights import ModelRevision

_AGGREGATES = {
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "std": F.stddev_samp,
}
# Relative tolerance: floating-point summation order alone can make means of equal values differ by this much.
_FLOAT_TOLERANCE = 1e-12


def assign_clusters(baskets: DataFrame, centroids: ModelRevision) -> DataFrame:
    """Add the nearest centroid's ``label`` and ``distance`` to complete baskets; ties go to the lowest label.

    Distances are computed on standardized features, but the output keeps the unscaled values. The input
    is scanned twice, so pass a materialized DataFrame.
    """
    centroid_matrix = centroids.matrix
    # Minimizing |x - c|^2 is equivalent to maximizing x.c - |c|^2 / 2.
    score_map = LinearMap(
        SCALED_BASKET_FEATURES,
        centroid_matrix,
        -0.5 * np.square(centroid_matrix).sum(axis=1),
    )
    return (
        Scaling.fit(baskets, BASKET_FEATURES)
        .apply(
            baskets if centroids.components else baskets.limit(0),
            into=SCALED_BASKET_FEATURES,
        )
        .withColumn("closeness", score_map.outputs())
        .withColumn("label", argmax_option(F.col("closeness"), centroids.components))
        .select(
            *baskets.columns,
            "label",
            _distance_to_assigned_centroid(centroids).alias("distance"),
        )
    )


def _distance_to_assigned_centroid(centroids: ModelRevision) -> Column:
    centroid_arrays = [
        F.expr(f"array({', '.join(map(to_sql_double, vector))})")
        for vector in centroids.matrix
    ]
    centroid_by_label = F.map_from_arrays(
        F.lit(list(centroids.components)), F.array(*centroid_arrays)
    )
    centroid = centroid_by_label.cast("map<int, array<double>>")[F.col("label")]
    squared_diffs = F.zip_with(
        to_double_array(SCALED_BASKET_FEATURES),
        centroid,
        lambda x, c: (x - c) * (x - c),
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), operator.add))


def summarize_clusters(
    labelled_baskets: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    """Return one row per order type, applying each column's configured aggregate in a single scan.

    The mode is the most frequent value, cast to an integer; ties go to the smallest. Spark's built-in
    ``mode`` is avoided because it holds all of a label's distinct values in one task's memory.
    """
    unknown = set(aggregates.values()) - {"mode", *_AGGREGATES}
    if unknown:
        raise ValueError(
            f"Unknown aggregates {sorted(unknown)}; choose from mode, {', '.join(_AGGREGATES)}"
        )
    mode_columns = [
        name for name, aggregate in aggregates.items() if aggregate == "mode"
    ]
    # Explode each basket into one row per mode column, plus one extra row for the other aggregates.
    slots = F.posexplode(F.array(*mode_columns, F.lit(None).cast("double"))).alias(
        "slot", "value"
    )

    def when_slot(slot: int, value: Column) -> Column:
        return F.when(F.col("slot") == slot, value)

    def build_final_agg(name: str) -> Column:
        if name not in mode_columns:
            return F.max(name)
        sort_key = F.when(
            F.col("value").isNotNull() & ~F.isnan("value"),
            F.struct(-F.col("count"), "value"),
        )
        return F.min_by("value", when_slot(mode_columns.index(name), sort_key)).cast(
            "int"
        )

    non_mode_aggs = [
        _AGGREGATES[aggregate](when_slot(len(mode_columns), F.col(name))).alias(name)
        for name, aggregate in aggregates.items()
        if aggregate != "mode"
    ]
    value_counts = labelled_baskets.select("label", *aggregates, slots).groupBy(
        "label", "slot", "value"
    )
    value_counts = value_counts.agg(F.count("*").alias("count"), *non_mode_aggs)
    summary = value_counts.groupBy("label").agg(
        F.count("*"), *(build_final_agg(name).alias(name) for name in aggregates)
    )
    return summary.select("label", *aggregates)


def cluster_means(labelled_baskets: DataFrame) -> DataFrame:
    """Return the basket count and the mean of every measure for each order type."""
    measures = (
        *BASKET_FEATURES,
        "order_dow",
        "order_hour_of_day",
        ORDER_GAP_COLUMN,
        "order_number",
    )
    mean_exprs = [F.avg(name).alias(name) for name in measures]
    return labelled_baskets.groupBy("label").agg(
        F.count("*").alias("n_baskets"), *mean_exprs
    )


def standardize_cluster_means(means: DataFrame) -> DataFrame:
    """Compute the z-score of each mean share across order types, to show what distinguishes each type."""
    feature_window = Window.partitionBy("feature")
    mean = F.avg("mean_share").over(feature_window)
    stddev = F.stddev_pop("mean_share").over(feature_window)
    z_score = F.when(
        stddev > _FLOAT_TOLERANCE * F.abs(mean), (F.col("mean_share") - mean) / stddev
    ).otherwise(0.0)
    shares = means.unpivot("label", list(SHARE_COLUMNS), "feature", "mean_share")
    return shares.select("feature", "label", "mean_share", z_score.alias("z"))


def format_report(order_types: DataFrame) -> DataFrame:
    """Format serving table rows as the display text shown with a prediction."""
    return order_types.select(
        "label",
        *(
            format_percentage(F.col(share)).alias(f"{share}_pct")
            for share in SHARE_COLUMNS
        ),
        format_time_of_week(F.col("order_dow"), F.col("order_hour_of_day")).alias(
            "ordered_at"
        ),
        description_or_placeholder(F.col("description")).alias("description"),
    )


def mean_lines_per_category(labelled_baskets: DataFrame) -> DataFrame:
    """Return the mean number of order lines per food category for each order type."""
    mean_exprs = [
        F.avg(F.col(category) * F.col("order_size")).alias(category)
        for category in CATEGORIES
    ]
    return labelled_baskets.groupBy("label").agg(*mean_exprs)


def weekly_traffic(labelled_baskets: DataFrame) -> DataFrame:
    """Return each order type's basket count and share of baskets for all 168 hours of the week."""
    valid_baskets = labelled_baskets.filter(
        "order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23"
    )
    counts = valid_baskets.groupBy(
        "label", F.expr("order_dow * 24 + order_hour_of_day AS hour")
    ).count()
    count_maps = counts.groupBy("label").agg(
        F.expr("map_from_entries(collect_list((hour, count))) AS by_hour")
    )
    hourly_counts = count_maps.withColumn(
        "hour", F.expr("explode(sequence(0, 167))")
    ).selectExpr(
        "label",
        "int(hour DIV 24) AS order_dow",
        "hour % 24 AS order_hour_of_day",
        "zeroifnull(by_hour[hour]) AS n_baskets",
    )
    hourly_total = F.sum("n_baskets").over(
        Window.partitionBy("order_dow", "order_hour_of_day")
    )
    return hourly_counts.withColumn(
        "share_of_hour", F.try_divide("n_baskets", hourly_total)
    )


def count_transitions(labelled_baskets: DataFrame) -> DataFrame:
    """Count transitions between the order types of each user's consecutive orders.

    Each basket emits one row for its incoming transition and one for its outgoing transition, and an
    aggregation pairs them up. Unlike a window partitioned by user, this never shuffles a user's entire
    history to a single task.
    """
    endpoints = labelled_baskets.select(
        "user_id",
        "order_id",
        "label",
        F.expr(
            "stack(2, bigint(order_number), true, order_number - 1L, false) AS (step, leaves)"
        ),
    )
    transitions = endpoints.groupBy("user_id", "step").agg(
        F.expr("max_by(label, order_id) FILTER (WHERE leaves) AS from_label"),
        F.expr("min_by(label, order_id) FILTER (WHERE NOT leaves) AS to_label"),
    )
    counts = (
        transitions.dropna()
        .groupBy("from_label", "to_label")
        .agg(F.count("*").alias("n_transitions"))
    )
    outgoing_total = F.sum("n_transitions").over(Window.partitionBy("from_label"))
    return counts.withColumn("share", F.col("n_transitions") / outgoing_total)


def match_previous_labels(labelled_baskets: DataFrame) -> DataFrame:
    """Return each ``label``'s basket count, most frequent ``old_label`` and their overlap; ties go to the lowest."""
    overlap_counts = labelled_baskets.groupBy("label", "old_label").count()
    return overlap_counts.groupBy("label").agg(
        F.sum("count").alias("n_baskets"),
        F.min_by("old_label", F.struct(-F.col("count"), "old_label")).alias(
            "old_label"
        ),
        F.max("count").alias("n_shared"),
    )
