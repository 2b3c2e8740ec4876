"""Build shopper profiles from baskets. Each is one aggregation by user, with partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numeric import all_finite
from basketlens.operators import baskets, tallies
from basketlens.schema import (
    AFFINITY_COLUMNS,
    HOUR_COUNT_COLUMNS,
    SHOPPER_FEATURES,
    SIZE_CLASSES,
    WEEKDAY_COUNT_COLUMNS,
)
from basketlens.settings import BasketSettings

# A user's last order is marked 'train' or 'test'; all earlier orders are marked 'prior'.
IS_PRIOR_ORDER = "eval_set = 'prior'"


def timing_counts() -> list[Column]:
    """Return aggregate expressions that count orders by weekday and by hour. Out-of-range values are ignored."""
    return [
        F.expr(f"count_if({column} = {value}) AS {name}")
        for column, names in (
            ("order_dow", WEEKDAY_COUNT_COLUMNS),
            ("order_hour_of_day", HOUR_COUNT_COLUMNS),
        )
        for value, name in enumerate(names)
    ]


def _order_size_aggregates() -> list[Column]:
    return [
        F.avg("order_size").alias("order_size_mean"),
        F.stddev_samp("order_size").alias("order_size_std"),
        F.max("order_size").alias("order_size_amax"),
        F.min("order_size").alias("order_size_amin"),
        *(F.expr(f"count_if(size_cat = '{name}') AS {name}") for name in SIZE_CLASSES),
    ]


def compute_order_time_counts(orders: DataFrame) -> DataFrame:
    """Count each user's prior orders in total, by weekday and by hour. Supports streaming DataFrames."""
    prior_by_user = orders.filter(IS_PRIOR_ORDER).groupBy("user_id")
    return prior_by_user.agg(F.count("*").alias("n_orders"), *timing_counts())


def compute_order_habits(sized_orders: DataFrame) -> DataFrame:
    """Compute timing and size features over all of a user's prior orders, including first and incomplete ones."""
    prior_by_user = sized_orders.filter(IS_PRIOR_ORDER).groupBy("user_id")
    return prior_by_user.agg(
        F.count("*").alias("n_orders"), *timing_counts(), *_order_size_aggregates()
    )


def aggregate_user_totals(
    order_totals: DataFrame, measures: Sequence[str] = AFFINITY_COLUMNS
) -> DataFrame:
    """Roll up order totals to one row per user, skipping orders with a null ``user_id``."""
    orders_with_user = order_totals.filter(F.col("user_id").isNotNull()).withColumns(
        tallies.gap_total_exprs()
    )
    return orders_with_user.groupBy("user_id").agg(*tallies.merge_total_exprs(measures))


def compute_affinities(
    user_totals: DataFrame, measures: Sequence[str] = AFFINITY_COLUMNS
) -> DataFrame:
    """Compute each user's mean order gap and shares, weighting every order line equally."""
    return user_totals.select("user_id", "n_lines", *tallies.means(measures))


def compute_prior_order_affinities(order_totals: DataFrame) -> DataFrame:
    """Compute affinities over prior orders only, including incomplete ones."""
    return compute_affinities(
        aggregate_user_totals(order_totals.filter(IS_PRIOR_ORDER))
    )


def shopper_features(
    order_totals: DataFrame,
    settings: BasketSettings = BasketSettings(),
    history_only: bool = False,
) -> DataFrame:
    """Build ``n_orders`` and the 51 features for every user with a complete prior basket.

    Habit features use only complete prior baskets. Affinities use all of the user's order lines, including
    those of the target order that a model will predict, unless ``history_only`` is set.
    """
    is_complete_prior = F.col("counted")
    habit_columns = ("order_dow", "order_hour_of_day", "order_size", "size_cat")
    users = (
        order_totals.filter(F.col("user_id").isNotNull())
        .withColumns(
            {"counted": baskets.is_complete(settings) & F.expr(IS_PRIOR_ORDER)}
        )
        .withColumns(
            tallies.gap_total_exprs()
            | {name: F.when(is_complete_prior, F.col(name)) for name in habit_columns}
        )
        .groupBy("user_id")
        .agg(
            F.count_if(is_complete_prior).alias("n_orders"),
            *timing_counts(),
            *_order_size_aggregates(),
            *tallies.merge_total_exprs(
                AFFINITY_COLUMNS, where=IS_PRIOR_ORDER if history_only else "true"
            ),
        )
    )
    eligible_users = users.filter("n_orders > 0")
    return eligible_users.select("*", *tallies.means(AFFINITY_COLUMNS)).drop(
        *tallies.total_column_names(AFFINITY_COLUMNS)
    )


def get_next_order_labels(labelled_baskets: DataFrame) -> DataFrame:
    """Return the label of each user's 'train' order, using the earliest if there are several."""
    earliest_label = F.min_by("label", F.struct("order_number", "order_id"))
    return (
        labelled_baskets.filter("eval_set = 'train'")
        .groupBy("user_id")
        .agg(earliest_label.alias("label"))
    )


def build_training_profiles(
    features: DataFrame, labelled_baskets: DataFrame
) -> DataFrame:
    """Join the 51 features to the next order's ``label``, keeping only users who have both."""
    return features.join(get_next_order_labels(labelled_baskets), "user_id").drop(
        "n_orders"
    )


def filter_scorable_profiles(profiles: DataFrame) -> DataFrame:
    """Keep profiles whose features are all finite, imputing 0 for the ``order_size_std`` of single-order users."""
    feature_fields = [profiles.schema[name] for name in SHOPPER_FEATURES]
    return profiles.fillna({"order_size_std": 0.0}).filter(all_finite(feature_fields))


def filter_trainable_profiles(profiles: DataFrame) -> DataFrame:
    """Keep profiles that are both scorable and labelled."""
    return filter_scorable_profiles(profiles.filter(F.col("label").isNotNull()))
