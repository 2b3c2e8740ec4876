"""Test that each query expressible in SQL matches its reference statement on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketlens.plans import (
    audits,
    baskets,
    catalogue,
    factors,
    inputs,
    order_types,
    scoring,
    shoppers,
)
from basketlens.plans.sql import load_statement
from tests.support import assert_matches_sql

QUERY_BY_STATEMENT = {
    "dataset_census": audits.dataset_census,
    "foreign_key_audit": audits.foreign_key_audit,
    "broken_order_rules": audits.validate_orders,
    "reorder_flag_audit": audits.reorder_flag_audit,
    "orders_with_size": baskets.orders_with_size,
    "enriched_lines": baskets.enriched_lines,
    "basket_features": baskets.basket_features,
    "complete_baskets": baskets.complete_baskets,
    "basket_null_counts": baskets.basket_null_counts,
    "preview_lines": baskets.preview_lines,
    "order_size_histogram": baskets.order_size_histogram,
    "product_features": catalogue.product_features,
    "top_products_per_department": catalogue.top_products_per_department,
    "top_products_grid": catalogue.top_products_grid,
    "aisle_category_flags": catalogue.aisle_category_flags,
    "grocery_department_flag": catalogue.grocery_department_flag,
    "top_aisles": catalogue.top_aisles,
    "aisle_department_check": catalogue.aisle_department_check,
    "column_cardinality": catalogue.column_cardinality,
    "department_cardinality": catalogue.department_cardinality,
    "organic_share": catalogue.organic_share,
    "feature_correlations": factors.feature_correlations,
    "shopper_benchmarks": factors.shopper_benchmarks,
    "scaled_baskets": inputs.scaled_baskets,
    "scaled_profiles": inputs.scaled_profiles,
    "assigned_order_types": order_types.assign_order_types,
    "cluster_means": order_types.cluster_means,
    "centroid_contrast": order_types.centroid_contrast,
    "order_type_traffic": order_types.order_type_traffic,
    "order_type_transitions": order_types.order_type_transitions,
    "order_type_summary": order_types.publish_order_types,
    "label_descriptions": order_types.apply_descriptions,
    "next_order_label": order_types.next_order_label,
    "order_type_report": order_types.order_type_report,
    "panel_predictions": scoring.predict_panel,
    "classification_metrics": scoring.classification_metrics,
    "confusion_matrix": scoring.confusion_matrix,
    "upload_verdicts": scoring.validate_uploads,
    "upload_predictions": scoring.predict_uploads,
    "upload_forecast": scoring.forecast_uploads,
    "expected_category_demand": scoring.expected_category_demand,
    "scenario_features": scoring.scenario_features,
    "scenario_predictions": scoring.scenario_predictions,
    "shopper_features": shoppers.shopper_features,
    "shopper_affinities": shoppers.shopper_affinities,
    "shopper_affinities_history_only": shoppers.shopper_affinities_history_only,
    "shopper_order_habits": shoppers.shopper_order_habits,
    "shopper_profiles": shoppers.shopper_profiles,
    "product_suggestions": shoppers.discover_products,
    "running_affinities": shoppers.merge_latest_orders,
}
LARGE_JOIN_STATEMENTS = [
    "enriched_lines",
    "basket_features",
    "broken_order_rules",
    "reorder_flag_audit",
    "shopper_benchmarks",
    "upload_forecast",
]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def started(spark, request):
    """Yield the data directory and a future per selected query, run concurrently as each one leaves cores idle."""
    data_dir = request.getfixturevalue(request.param)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "started" in item.fixturenames
    ]

    def run_query(name):
        return QUERY_BY_STATEMENT[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }


@pytest.mark.parametrize("name", LARGE_JOIN_STATEMENTS)
def test_query_matches_sql_when_salting_instead_of_broadcasting(
    spark, awkward_dir, tiny_limits, name
):
    assert_matches_sql(QUERY_BY_STATEMENT[name](spark, awkward_dir), awkward_dir, name)
