"""Test random forest splits, invariance to task size, and sub-forests."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.learning import tuning
from basketlens.settings import ForestSettings
from tests.support import make_points_df

UNPRUNED_TREE_SETTINGS = ForestSettings(n_trees=1, max_depth=None, min_leaf_rows=1)


def gini_purity(targets, weights):
    class_weights = np.bincount(targets, weights)
    return (class_weights**2).sum() / class_weights.sum()


@pytest.fixture
def chessboard(spark):
    """XOR data that is not linearly separable; a third of the rows duplicate one point, with mixed classes."""
    points = np.vstack(
        [np.random.default_rng(10).uniform(-1, 1, (1_600, 4)), np.full((800, 4), 0.5)]
    )
    df, feature_columns = make_points_df(spark, points, "user_id")
    target = F.expr("IF(user_id >= 2300, 0, int(x0 * x1 > 0))")
    return df.withColumns({"target": target, "weight": F.lit(1.0)}), feature_columns


@pytest.fixture
def noisy(spark):
    """Data with many features and barely separable classes, so any change to the trees changes the predictions."""
    df, feature_columns = make_points_df(
        spark, np.random.default_rng(11).random((900, 20)), "user_id"
    )
    target = F.expr("int(x0 + x1 + user_id % 7 / 4) % 3")
    return (
        df.withColumns(
            {"target": target, "label": target, "weight": F.expr("x2 + 0.5")}
        ),
        feature_columns,
    )


def test_random_search_samples_distinct_settings_from_grid():
    candidates = tuning.sample_forest_settings(50, seed=903)
    assert len(set(candidates)) == 50 and candidates == tuning.sample_forest_settings(
        50, seed=903
    )
    assert all(
        getattr(settings, name) in values
        for settings in candidates
        for name, values in tuning.FOREST_GRID.items()
    )
