"""Small test cases with expected results computed by hand, independently of the SQL statements."""

import pytest
from basketlens.operators import order_types, suggestions
from basketlens.schema import SHARE_COLUMNS
from basketlens.sources.small import create_small_dataframe
from tests.support import collect_sorted_tuples


def test_transitions_count_only_consecutive_orders(spark):
    rows = [
        (1, 10, 2, 1),
        (1, 11, 3, 2),
        (1, 12, 4, 1),
        (1, 13, 6, 2),
        (2, 20, 2, 1),
        (2, 21, 3, 2),
        (2, 22, 1, 1),
    ]
    labelled_df = create_small_dataframe(
        spark, rows, "user_id long, order_id long, order_number int, label int"
    )
    assert collect_sorted_tuples(order_types.count_transitions(labelled_df)) == [
        (1, 1, 1, 1 / 3),
        (1, 2, 2, 2 / 3),
        (2, 1, 1, 1),
    ]


def test_weekly_traffic_fills_missing_hours_and_skips_invalid_times(spark):
    rows = [
        (1, 0, 9),
        (1, 0, 9),
        (1, 0, 9),
        (2, 0, 9),
        (2, 6, 23),
        (2, 7, 9),
        (2, 0, 24),
    ]
    traffic_df = order_types.weekly_traffic(
        create_small_dataframe(
            spark, rows, "label int, order_dow int, order_hour_of_day int"
        )
    )
    expected_non_null = [
        (1, 0, 9, 3, 0.75),
        (1, 6, 23, 0, 0),
        (2, 0, 9, 1, 0.25),
        (2, 6, 23, 1, 1),
    ]
    assert (
        traffic_df.count() == 2 * 168
        and collect_sorted_tuples(traffic_df.dropna()) == expected_non_null
    )


def test_cluster_means_are_standardized_across_order_types(spark):
    schema = ", ".join(["label int", *(f"{column} double" for column in SHARE_COLUMNS)])
    means_df = create_small_dataframe(
        spark,
        [(label, share, *[0.1] * 10) for label, share in enumerate([0, 0, 0, 0, 0.5])],
        schema,
    )
    z_scores_df = order_types.standardize_cluster_means(means_df)
    assert dict(
        collect_sorted_tuples(z_scores_df.filter("feature = 'reordered'"), "label", "z")
    ) == pytest.approx({0: -0.5, 1: -0.5, 2: -0.5, 3: -0.5, 4: 2})
    assert set(
        collect_sorted_tuples(z_scores_df.filter("feature != 'reordered'"), "z")
    ) == {(0,)}


def test_recommendations_exclude_products_purchased_in_any_order(spark):
    orders = [
        (1, [10, 11, 12], 7),
        (2, [12, 13], 7),
        (3, [12, 13, 14], 8),
        (4, [10], 8),
        (5, [15], 8),
    ]
    order_products_df = create_small_dataframe(
        spark, orders, "order_id long, products array<long>, user_id long"
    )
    labelled_df = create_small_dataframe(
        spark, [(1, 1), (2, 1), (3, 1), (5, 2)], "order_id long, label int"
    )
    next_types_df = create_small_dataframe(
        spark, [(7, 3), (8, 1), (9, 1)], "user_id long, label int"
    )
    recommendations_df = suggestions.recommend_products(
        next_types_df, order_products_df, labelled_df, n_wanted=3
    )
    assert collect_sorted_tuples(recommendations_df) == [
        (8, 1, 1, 11, 1),
        (9, 1, 1, 12, 3),
        (9, 2, 1, 13, 2),
        (9, 3, 1, 10, 1),
    ]
