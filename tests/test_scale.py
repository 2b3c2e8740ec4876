"""Test the properties that jobs need to scale to very large tables: efficient query plans and balanced tasks."""

import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlens.learning import blocks
from basketlens.learning.blocks import FeatureBlocks
from basketlens.operators import joins
from basketlens.operators.order_types import summarize_clusters
from basketlens.plans import audits, baskets, catalogue, factors, order_types, shoppers
from basketlens.plans.inputs import load_labelled_baskets
from basketlens.settings import FeatureSettings
from basketlens.sources import scratch
from tests.support import collect_sorted_tuples, make_points_df

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, with_options):
    """Return a function that captures the physical plan, with auto-broadcast disabled to simulate large tables."""
    with_options(NO_AUTO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        audits.foreign_key_audit,
        audits.reorder_flag_audit,
        baskets.enriched_lines,
        catalogue.approx_shopper_reach,
        factors.shopper_benchmarks,
        order_types.order_type_transitions,
        shoppers.shopper_features,
    ],
)
def test_relational_queries_use_only_jvm_operators_and_equi_joins(
    spark, small_dir, plan_of, query
):
    with mock.patch.object(
        scratch, "write_and_read", side_effect=scratch.write_and_read
    ) as write_spy:
        result_df = query(spark, small_dir)
    for df in (result_df, *(call.args[0] for call in write_spy.mock_calls)):
        assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan_of(df))


def test_shopper_features_aggregate_lines_before_shuffle_and_prune_columns(
    spark, small_dir, plan_of
):
    plan_nodes = plan_of(shoppers.shopper_features(spark, small_dir)).splitlines()
    assert not any(
        "add_to_cart_order" in node or "SinglePartition" in node for node in plan_nodes
    )
    scan_indices = [
        index for index, node in enumerate(plan_nodes) if "order_products_prior" in node
    ]
    assert len(scan_indices) == 2
    for scan_index in scan_indices:
        consumer = next(
            node
            for node in reversed(plan_nodes[:scan_index])
            if re.search("Exchange|Aggregate", node)
        )
        assert "partial_count" in consumer


def test_order_type_summary_scans_baskets_once(spark, small_dir, plan_of):
    summary_df = summarize_clusters(
        load_labelled_baskets(spark, small_dir), FeatureSettings().summary
    )
    assert plan_of(summary_df).count("FileScan") == 1


def test_top_products_apply_group_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(catalogue.top_products_per_department(spark, small_dir)),
    )


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows are exact duplicates on one hot key, and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 > 1 THEN id % 900 END AS key"
    return spark.range(0, 6_000, 1, 24).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS payload"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(800).selectExpr("int(id) AS key", "repeat('x', 100) AS name")


def test_broadcast_size_estimate_includes_string_columns(
    facts, dimension, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50_000)
    assert "BroadcastHashJoin" in plan_of(
        joins.join_dimension(facts, dimension.drop("name"), ["key"])
    )
    assert "BroadcastHashJoin" not in plan_of(
        joins.join_dimension(facts, dimension, ["key"])
    )


def test_only_hot_keys_are_salted(facts, dimension):
    salted_df, replicated_df, join_keys = joins.salt_hot_keys(
        facts, dimension, ["key"], rows_per_part=100
    )
    assert salted_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 500
    assert collect_sorted_tuples(
        replicated_df.groupBy("key").count().filter("count > 1")
    ) == [(7, 20)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, tiny_limits, how):
    assert collect_sorted_tuples(
        joins.salted_join(facts, dimension, ["key"], how)
    ) == collect_sorted_tuples(facts.join(dimension, "key", how))


def test_feature_blocks_survive_cache_eviction(spark):
    df, feature_columns = make_points_df(spark, np.arange(9_000.0).reshape(-1, 2))
    with FeatureBlocks(df, "order_id", feature_columns) as feature_blocks:
        sum_before = feature_blocks.sum([lambda block: (block.rows.sum(),)])
        spark.catalog.clearCache()
        assert (
            feature_blocks.sum([lambda block: (block.rows.sum(),)])
            == sum_before
            == [(sum(range(9_000)),)]
        )


def test_worker_receives_large_partition_in_small_arrow_batches(spark):
    feature_columns = [f"x{axis}" for axis in range(12)]
    df = spark.range(0, 200_003, 1, 1).selectExpr(
        *(f"id AS {column}" for column in feature_columns)
    )

    def measure_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    assert (
        blocks._pack_blocks(df, feature_columns, [])
        .mapInArrow(measure_batch_sizes, "size long")
        .agg(F.max("size"))
        .first()[0]
        < 6_000_000
    )
    assert blocks.reduce_blocks(
        df, feature_columns, [], lambda block: block.rows.sum(), np.add
    ) == 12 * sum(range(200_003))


@pytest.mark.parametrize("waves, extra_parts", [(1, 1), (2, 0)])
def test_large_table_task_count_is_multiple_of_core_count(
    spark, monkeypatch, waves, extra_parts
):
    monkeypatch.setattr(blocks, "_SPREAD_BELOW_ROWS_PER_CORE", 0)
    monkeypatch.setattr(blocks, "BALANCE_FROM_ROWS_PER_CORE", 0)
    n_cores = spark.sparkContext.defaultParallelism
    with FeatureBlocks(
        spark.range(0, 9_000, 1, waves * n_cores + extra_parts), "id", ["id"]
    ) as feature_blocks:
        assert feature_blocks._n_tasks == waves * n_cores
        assert feature_blocks.sum([lambda block: (block.rows.sum(),)]) == [
            (sum(range(9_000)),)
        ]
