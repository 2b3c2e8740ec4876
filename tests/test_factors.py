"""Test PCA, factor analysis and nearest neighbours against reference implementations and synthetic data."""

import numpy as np
import pytest

from basketlens.learning import factors
from basketlens.operators import neighbours, ranks
from basketlens.plans import factors as plans
from basketlens.schema import SHOPPER_FEATURES
from basketlens.settings import FactorSettings
from basketlens.sources.small import create_small_dataframe
from basketlens.sources.tables import read_table
from basketlens.sources.weights import load_latest_loadings
from tests import brute_force
from tests.support import (
    collect_sorted_tuples,
    to_indexed_pandas,
    make_points_df,
    sql_to_pandas,
)


def load_scaled_profile_matrix(data_dir):
    return sql_to_pandas(data_dir, "scaled_profiles", "user_id")[
        list(SHOPPER_FEATURES)
    ].to_numpy()


def to_loadings_matrix(loadings_pdf, index):
    return loadings_pdf.pivot(index=index, columns="feature", values="loading")[
        list(SHOPPER_FEATURES)
    ].to_numpy()


def compute_moments(spark, points):
    return factors.Moments.of(*make_points_df(spark, points))


def test_known_loadings_after_two_iterations(spark):
    points = np.array([[1, 2, 3, 4, 5], [-2, -1, 0, 1, 2], [9, 2, 6, -4, 0]], float).T
    loadings, _ = factors.fit_factor_analysis(
        compute_moments(spark, brute_force.standardize(points)), 2, max_iterations=2
    )
    np.testing.assert_allclose(
        loadings, [[0.90141, 0.90141, -0.78011], [0, 0, 0]], atol=1e-5
    )


def test_recovers_synthetic_factor_with_zero_loading_for_constant_feature(spark):
    rng = np.random.default_rng(4)
    true_loadings = np.array([0.9, -0.8, 0.6, 0.3, 0])
    points = np.outer(rng.normal(size=6_000), true_loadings) + rng.normal(
        size=(6_000, 5)
    ) * [0.4, 0.6, 0.8, 1, 0]
    [loadings], _ = factors.fit_factor_analysis(compute_moments(spark, points), 1)
    np.testing.assert_allclose(loadings, true_loadings, atol=0.04)
    assert loadings[-1] == 0


def test_factor_settings_control_columns_and_stopping_criteria(spark):
    rows = zip([1, 2, 3, 4, 5], [-2, -1, 0, 1, 2], [9, 2, 6, -4, 0], [0, 7, 7, 1, 3])
    profiles_df = create_small_dataframe(
        spark, rows, "veg int, meat int, fish int, dairy int"
    )

    def fit_first_factor(**overrides):
        settings = FactorSettings(
            n_factors=2, columns=("veg", "meat", "fish"), **overrides
        )
        return dict(
            collect_sorted_tuples(
                factors.fit_factor_loadings(profiles_df, settings).where("factor = 1"),
                "feature",
                "loading",
            )
        )

    converged = fit_first_factor()
    early_stopped = fit_first_factor(max_iterations=2)
    assert early_stopped == pytest.approx(
        {"veg": 0.90141, "meat": 0.90141, "fish": -0.78011}, abs=1e-5
    )
    assert fit_first_factor(tolerance=1e6) == early_stopped and converged[
        "veg"
    ] == pytest.approx(1, abs=1e-3)


def test_factor_loadings_match_reference(spark, any_dir):
    expected, _ = brute_force.factor_analysis(load_scaled_profile_matrix(any_dir), 4)
    loadings = to_loadings_matrix(
        plans.factor_loadings(spark, any_dir).toPandas(), "factor"
    )
    np.testing.assert_allclose(loadings, expected, atol=1e-7)


def test_principal_components_reconstruct_covariance(spark, any_dir):
    profiles = load_scaled_profile_matrix(any_dir)
    result = plans.pca_components(spark, any_dir).toPandas()
    components = to_loadings_matrix(result, "component")
    component_stats = result.groupby("component").first()
    assert len(components) == np.linalg.matrix_rank(profiles) < len(SHOPPER_FEATURES)
    assert (
        component_stats.variance.is_monotonic_decreasing
        and component_stats.variance_share.sum() == pytest.approx(1)
    )
    assert (components.max(axis=1) == np.abs(components).max(axis=1)).all()
    np.testing.assert_allclose(
        components @ components.T, np.eye(len(components)), atol=1e-9
    )
    np.testing.assert_allclose(
        components.T * component_stats.variance.to_numpy() @ components,
        np.cov(profiles.T),
        atol=1e-9,
    )


def held_out_score(rows, method, n_components):
    scores = []
    for test_indices in np.array_split(np.arange(len(rows)), 5):
        train_rows = np.delete(rows, test_indices, axis=0)
        centred = rows[test_indices] - train_rows.mean(axis=0)
        if method == "factor":
            loadings, noise = brute_force.factor_analysis(
                train_rows, n_components, 2_500
            )
            _, std_devs, components = np.linalg.svd(
                np.vstack([loadings, np.diag(np.sqrt(noise))])
            )
            scores.append(
                brute_force.log_density(
                    centred @ components.T, 0, np.diag(std_devs**2)
                ).mean()
            )
        else:
            _, singular_values, components = np.linalg.svd(
                train_rows - train_rows.mean(axis=0), full_matrices=False
            )
            variances = singular_values**2 / (len(train_rows) - 1)
            variances[n_components:] = variances[n_components:].mean()
            scores.append(
                brute_force.log_density(
                    centred @ components.T, 0, np.diag(variances.clip(1e-12))
                ).mean()
            )
    return np.mean(scores)


def test_held_out_likelihoods_match_reference(spark, data_dir):
    profiles = load_scaled_profile_matrix(data_dir)
    result = to_indexed_pandas(
        plans.component_cv(spark, data_dir), ["method", "n_components"]
    )
    assert len(result) == 24 and np.isfinite(result.score).all()
    for candidate in [
        ("pca", 0),
        ("pca", 21),
        ("pca", 49),
        ("factor", 0),
        ("factor", 4),
        ("factor", 49),
    ]:
        assert result.score[candidate] == pytest.approx(
            held_out_score(profiles, *candidate), rel=1e-7
        )


@pytest.mark.parametrize("n_rows", [3, 10, 23])
def test_contiguous_folds_assign_remainder_to_first_folds(spark, n_rows):
    keys_df = create_small_dataframe(
        spark, [(key**3 - 50,) for key in reversed(range(n_rows))], "key long"
    )
    folds = [
        fold
        for _, fold in collect_sorted_tuples(
            ranks.assign_contiguous_folds(keys_df, "key", 5)
        )
    ]
    assert folds == [
        fold
        for fold, indices in enumerate(np.array_split(range(n_rows), 5))
        for _ in indices
    ]


def test_percent_ranks_are_exact_across_range_partitions(spark, with_options):
    values = np.random.default_rng(6).integers(0, 150, (900, 2)).astype(float)
    values[::3, 0] = 7
    df, feature_columns = make_points_df(spark, values)
    with_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = to_indexed_pandas(
        ranks.compute_percent_ranks(df, "order_id", feature_columns), "order_id"
    )
    np.testing.assert_allclose(result, (values[:, None] > values).mean(axis=1))


def test_factor_scores_match_minimum_norm_least_squares(spark, any_dir):
    loadings = load_latest_loadings(read_table(spark, any_dir, "model_weights"))
    expected = np.linalg.lstsq(loadings.T, load_scaled_profile_matrix(any_dir).T)[0].T
    np.testing.assert_allclose(
        to_indexed_pandas(plans.shopper_factor_scores(spark, any_dir), "user_id"),
        expected,
        atol=1e-9,
    )


def assert_nearest_neighbours(result, ids, points, k=5):
    distances = brute_force.pairwise_distances(points, points)
    np.fill_diagonal(distances, np.inf)
    nearest = distances.argsort(axis=1, kind="stable")[:, : min(k, len(ids) - 1)]
    assert list(result.neighbour_id) == list(ids[nearest].ravel())
    np.testing.assert_allclose(
        result.distance,
        np.take_along_axis(distances, nearest, axis=1).ravel(),
        atol=1e-12,
    )


def test_similar_shoppers_are_exact_nearest_neighbours(spark, any_dir):
    scores = to_indexed_pandas(plans.shopper_factor_scores(spark, any_dir), "user_id")
    result = to_indexed_pandas(
        plans.similar_shoppers(spark, any_dir), ["user_id", "neighbour_rank"]
    )
    assert_nearest_neighbours(result, scores.index.to_numpy(), scores.to_numpy())


def _make_point_clouds():
    rng = np.random.default_rng(7)
    return {
        "with copies and an outlier": np.vstack(
            [rng.normal(size=(700, 3)), np.zeros((350, 3)), [[80, 0, 0]]]
        ),
        "on a lattice with a constant axis": rng.integers(0, 12, (500, 3))
        * np.array([1.0, 0.0, 1.0]),
        "too few": rng.normal(size=(3, 3)),
    }


@pytest.mark.parametrize("shape", _make_point_clouds())
def test_neighbours_are_exact_across_tile_boundaries(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "_SEARCHES_PER_TASK", 30)
    points = _make_point_clouds()[shape]
    df, feature_columns = make_points_df(spark, points)
    neighbours_df = neighbours.find_nearest_neighbours(
        df, "order_id", feature_columns, 5, points_per_tile=12
    )
    assert_nearest_neighbours(
        to_indexed_pandas(neighbours_df, ["order_id", "neighbour_rank"]),
        np.arange(len(points)),
        points,
    )
