"""Test basket and shopper features against hand-computed values, and the feature job end to end."""

import logging
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.functions.numeric import all_finite, classify_size
from basketlens.jobs import features
from basketlens.learning.factors import to_loading_matrix
from basketlens.operators import baskets, catalogue, order_types, shoppers
from basketlens.operators.scaling import Scaling
from basketlens.schema import ORDER_GAP_COLUMN, SHOPPER_FEATURES
from basketlens.settings import BasketSettings, ClusterSettings, FeatureSettings
from basketlens.sources.small import create_small_dataframe
from basketlens.sources.store import VersionedStore
from basketlens.sources.tables import CatalogueTables, SalesTables
from tests import brute_force
from tests.support import (
    collect_sorted_tuples,
    to_indexed_pandas,
    make_points_df,
    sql_to_pandas,
    table,
)

TOP_ONE_POPULAR_SETTINGS = BasketSettings(popular_per_department=1)
PRODUCTS = [
    (1, "Organic Pear", 1, 1),
    (2, "Plum", 1, 1),
    (3, "Inorganic Brie", 2, 2),
    (4, "Plum", 2, 2),
    (5, "Unsold Feta", 2, 2),
]
# Maps each order row to its order lines as (product_id, reordered).
ORDERS = {
    (1, 1, "prior", 1, 0, 8, None): [(1, 0), (3, 0)],
    (2, 1, "prior", 2, 1, 9, 7.0): [(1, 1)],
    (3, 1, "prior", 3, 1, 10, 14.0): [(1, 1), (2, 0), (4, 0)],
    (4, 1, "train", 4, 6, 20, 30.0): [(1, 1), (3, 1)],
    (5, 2, "prior", 1, 2, 8, None): [(2, 0)],
    (6, 2, "prior", 2, 2, 8, 0.0): [(2, 1)],
    (7, 2, "test", 3, 3, 9, 5.0): [],
    (8, 3, "prior", 1, 4, 12, None): [(3, 0)],
    (9, 3, "prior", 2, 5, 13, 3.0): [(4, 0)],
    (10, 3, "train", 3, 5, 13, 4.0): [(4, 1)],
}


@pytest.fixture(scope="module")
def sales(spark):
    lines = [
        (order[0], product_id, cart_position, reordered)
        for order, items in ORDERS.items()
        for cart_position, (product_id, reordered) in enumerate(items, 1)
    ]
    catalogue_tables = CatalogueTables(
        table(spark, "products", PRODUCTS),
        table(spark, "aisles", [(1, "orchard"), (2, "cheeses")]),
        table(
            spark, "aisle_categories", [("veg", ["orchard"]), ("dairy", ["cheeses"])]
        ),
    )
    return SalesTables(
        table(spark, "order_products_prior", lines),
        table(spark, "grocery_orders", ORDERS),
        catalogue_tables,
    )


@pytest.fixture(scope="module")
def tallied(sales):
    return baskets.aggregate_orders(sales, TOP_ONE_POPULAR_SETTINGS).cache()


def test_popularity_ties_break_by_lowest_id_and_organic_matches_substrings(sales):
    flagged_df = catalogue.product_features(
        sales.catalogue.products, catalogue.count_product_orders(sales.lines), 1
    )
    assert collect_sorted_tuples(
        flagged_df, "product_id", "n_orders", "popular", "organic"
    ) == [
        (1, 4, 1, 1),
        (2, 3, 0, 0),
        (3, 3, 1, 1),
        (4, 3, 0, 0),
        (5, None, 0, 0),
    ]


def test_product_with_same_name_as_best_seller_is_popular(spark, sales):
    products_df = table(
        spark,
        "products",
        [*PRODUCTS, (6, "Organic Pear", None, None), (7, "organic pear", 1, 1)],
    )
    flagged_df = catalogue.with_popular_flag(
        products_df, catalogue.count_product_orders(sales.lines), 1
    )
    assert collect_sorted_tuples(flagged_df.where("popular = 1"), "product_id") == [
        (1,),
        (3,),
        (6,),
    ]


def test_size_class_upper_bounds_are_inclusive(spark):
    expected = {
        None: None,
        1: "small",
        5: "small",
        6: "medium",
        10: "medium",
        20: "large",
        21: "xl",
        10_001: None,
    }
    sizes_df = create_small_dataframe(spark, zip(expected), "size long")
    assert (
        dict(
            sizes_df.select(
                "size",
                classify_size(F.col("size"), TOP_ONE_POPULAR_SETTINGS.size_limits),
            ).collect()
        )
        == expected
    )


def test_complete_baskets_exclude_first_orders_by_default(tallied):
    baskets_pdf = to_indexed_pandas(baskets.complete_baskets(tallied), "order_id")
    assert list(baskets_pdf.index) == [2, 3, 4, 6, 9, 10]
    third_order = baskets_pdf.loc[
        3, ["order_size", "veg", "reordered", "organic", "popular"]
    ]
    assert list(third_order) == pytest.approx([3, 2 / 3, 1 / 3, 1 / 3, 1 / 3])
    assert (
        baskets.complete_baskets(
            tallied, BasketSettings(keep_first_orders=True)
        ).count()
        == 9
    )


def test_habits_use_prior_orders_and_affinities_use_all_lines(tallied):
    columns = [
        "n_orders",
        "order_size_mean",
        "order_size_std",
        ORDER_GAP_COLUMN,
        "reordered",
        "organic",
        "veg",
        "n_dow_1",
    ]
    expected = [
        [2, 2, math.sqrt(2), 109 / 6, 1 / 2, 3 / 4, 5 / 8, 2],
        [1, 1, math.nan, 0, 1 / 2, 0, 1, 0],
        [1, 1, math.nan, 3.5, 1 / 3, 1 / 3, 0, 0],
    ]
    np.testing.assert_allclose(
        to_indexed_pandas(shoppers.shopper_features(tallied), "user_id")[columns],
        expected,
    )


def test_history_only_excludes_target_order(tallied):
    profiles_pdf = to_indexed_pandas(
        shoppers.shopper_features(tallied, history_only=True), "user_id"
    )
    expected = [[12.25, 1 / 3, 2 / 3], [0, 1 / 2, 1], [3, 0, 0]]
    np.testing.assert_allclose(
        profiles_pdf[[ORDER_GAP_COLUMN, "reordered", "veg"]], expected
    )


def test_only_users_with_a_train_order_get_a_label(tallied):
    labelled_df = baskets.complete_baskets(tallied).withColumn(
        "label", F.col("order_id") * 10
    )
    profiles_df = shoppers.build_training_profiles(
        shoppers.shopper_features(tallied), labelled_df
    )
    assert collect_sorted_tuples(profiles_df, "user_id", "label") == [(1, 40), (3, 100)]


def test_summary_validates_aggregate_names_and_picks_smallest_tied_mode(tallied):
    labelled_df = baskets.complete_baskets(tallied).withColumn("label", F.lit(1))
    summary_df = order_types.summarize_clusters(
        labelled_df, {"order_dow": "mode", "order_size": "max"}
    )
    assert collect_sorted_tuples(summary_df) == [(1, 1, 3)]
    with pytest.raises(ValueError, match="eval"):
        order_types.summarize_clusters(labelled_df, {"order_size": "eval"})


def test_rows_with_a_missing_value_are_dropped(spark):
    values = np.random.default_rng(0).random((10, 4))
    values[1, 3] = values[4, 1] = np.nan
    df, _ = make_points_df(spark, values)
    assert df.where(all_finite(df.schema)).count() == 8


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df, feature_columns = make_points_df(spark, np.array([[1, 0.1], [3, 0.1]] * 21))
    scaling = Scaling.fit(df.repartition(7), feature_columns)
    assert set(
        collect_sorted_tuples(scaling.apply(df).select(F.round("x0", 12), "x1"))
    ) == {(-1, 0), (1, 0)}


def test_all_feature_tables_come_from_one_fit(spark, small_dir, output):
    version = features.generate_features(SalesTables.read(spark, small_dir), output)
    labelled_pdf = to_indexed_pandas(version.read("baskets"), "order_id")
    profiles_pdf = to_indexed_pandas(version.read("shoppers"), "user_id")

    expected = sql_to_pandas(small_dir, "shopper_profiles", "user_id")[
        list(SHOPPER_FEATURES)
    ]
    np.testing.assert_allclose(profiles_pdf[list(SHOPPER_FEATURES)], expected)
    targets_pdf = labelled_pdf[labelled_pdf.eval_set == "train"].sort_values(
        ["order_number", "order_id"]
    )
    assert profiles_pdf.label.equals(
        targets_pdf.groupby("user_id").label.first()[profiles_pdf.index]
    )
    np.testing.assert_allclose(
        to_indexed_pandas(version.read("order_types"), "label").veg,
        labelled_pdf.groupby("label").veg.mean(),
    )
    loadings, _ = brute_force.factor_analysis(
        brute_force.standardize(expected.fillna(0).to_numpy()), 4
    )
    np.testing.assert_allclose(
        to_loading_matrix(version.read("factors"), SHOPPER_FEATURES),
        loadings,
        atol=1e-6,
    )

    report = version.read("report").first()
    assert report.cluster_sizes == list(labelled_pdf.label.value_counts().sort_index())
    assert report.n_baskets + report.n_dropped == len(
        sql_to_pandas(small_dir, "basket_features", "order_id")
    )
    assert report.calinski_harabasz > 1


def test_rerun_replaces_features_and_unknown_method_falls_back_to_kmeans(
    spark, awkward_dir, output, caplog
):
    sales = SalesTables.read(spark, awkward_dir)
    initial_settings = FeatureSettings(
        clustering=ClusterSettings(k=2, covariance_type="diag", standardize=False)
    )
    features.generate_features(sales, output, initial_settings)
    with caplog.at_level(logging.WARNING):
        features.generate_features(
            sales,
            output,
            replace(initial_settings, clustering=ClusterSettings(method="spectral")),
        )
    assert "using k-means" in caplog.text
    assert collect_sorted_tuples(
        VersionedStore(spark, output).read("order_types"), "label"
    ) == list(zip(range(1, 9)))
