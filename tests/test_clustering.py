"""Test k-means, mixture models and their metrics against reference implementations and synthetic clusters."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from basketlens.functions import matrices
from basketlens.learning import blocks
from basketlens.learning.blocks import FeatureBlocks
from tests.support import make_points_df, sql_to_pandas


def load_scaled_basket_matrix(data_dir):
    return sql_to_pandas(data_dir, "scaled_baskets", "order_id").to_numpy()


def load_assigned_labels(data_dir):
    return sql_to_pandas(data_dir, "assigned_order_types", "order_id").label.to_numpy()


def assert_labels_ordered_by_size_desc(labels, k):
    sizes = np.bincount(labels)[1:]
    assert len(sizes) == k and sizes.min() > 0
    assert list(sizes) == sorted(sizes, reverse=True)


def test_argmax_uses_ordered_summation_only_for_near_ties():
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(500, 12))
    weights = rng.normal(size=12)
    rows[:40] += rows[:40, ::-1].copy()
    weights = np.stack([weights, weights[::-1]])
    with mock.patch.object(
        matrices, "row_products", side_effect=matrices.row_products
    ) as row_products_spy:
        argmax_indices = matrices.argmax_row_products(
            rows, weights, np.abs(rows).max(axis=1)
        )
    assert [len(call.args[0]) for call in row_products_spy.mock_calls] == [40]
    assert np.array_equal(
        argmax_indices, matrices.row_products(rows, weights).argmax(axis=1)
    )


def test_partial_sums_merge_in_stages_when_there_are_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 10)
    monkeypatch.setattr(blocks, "_SPREAD_BELOW_ROWS_PER_CORE", 0)
    points = np.random.default_rng(2).normal(size=(500, 2))
    df, feature_columns = make_points_df(spark, points)
    with FeatureBlocks(
        df.repartition(9), "order_id", feature_columns
    ) as feature_blocks:
        [(n_rows, total)] = feature_blocks.sum(
            [lambda block: (len(block.rows), block.rows.sum(axis=0))]
        )
    assert n_rows == 500
    np.testing.assert_allclose(total, points.sum(axis=0))
