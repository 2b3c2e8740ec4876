"""Correlation, dimensionality reduction, similarity and ranking queries on the panel's shopper profiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from basketlens.learning import factors
from basketlens.operators import ranks, scoring
from basketlens.operators.neighbours import find_nearest_neighbours
from basketlens.plans.inputs import (
    return_empty_on_no_rows,
    get_output_store,
    scaled_profiles,
    load_trainable_profiles,
)
from basketlens.schema import AFFINITY_COLUMNS, FACTORS, SHOPPER_FEATURES
from basketlens.sources.scratch import materialize
from basketlens.sources.small import create_small_dataframe
from basketlens.sources.tables import read_table
from basketlens.sources.weights import load_latest_loadings

N_CV_FOLDS = 5
N_NEIGHBOURS = 5
BENCHMARK_FEATURES = ("order_size_mean", *AFFINITY_COLUMNS)
# Both methods are evaluated on a coarse grid; factor analysis also covers every component count below 10.
_COARSE_COMPONENT_GRID = range(0, len(SHOPPER_FEATURES), 7)
CV_CANDIDATES = (
    *(("pca", n) for n in _COARSE_COMPONENT_GRID),
    *(("factor", n) for n in sorted({*_COARSE_COMPONENT_GRID, *range(10)})),
)

_CORRELATIONS_SCHEMA = "feature_a string, feature_b string, correlation double"
_COMPONENTS_SCHEMA = "component int, feature string, loading double, variance double, variance_share double"


def _compute_profile_moments(spark: SparkSession, data_dir: str) -> factors.Moments:
    return factors.Moments.of(
        load_trainable_profiles(spark, data_dir), SHOPPER_FEATURES
    )


@return_empty_on_no_rows(_CORRELATIONS_SCHEMA)
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of the shopper features."""
    matrix_entries = np.ndenumerate(
        _compute_profile_moments(spark, data_dir).correlations()
    )
    rows = [
        (SHOPPER_FEATURES[i], SHOPPER_FEATURES[j], correlation)
        for (i, j), correlation in matrix_entries
    ]
    return create_small_dataframe(spark, rows, _CORRELATIONS_SCHEMA)


def factor_loadings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a four-factor model to the 51 features and write its loadings."""
    loadings = factors.fit_factor_loadings(load_trainable_profiles(spark, data_dir))
    return get_output_store(spark, output).replace("factors", loadings)


@return_empty_on_no_rows(_COMPONENTS_SCHEMA)
def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal components of the standardized profiles with their explained variance."""
    variances, components = factors.fit_pca(
        _compute_profile_moments(spark, data_dir).standardized()
    )
    variance_shares = variances / max(variances.sum(), factors.VARIANCE_FLOOR)
    rows = [
        (
            component_idx + 1,
            SHOPPER_FEATURES[feature_idx],
            loading,
            variances[component_idx],
            variance_shares[component_idx],
        )
        for (component_idx, feature_idx), loading in np.ndenumerate(
            components[variances >= factors.MIN_COMPONENT_VARIANCE]
        )
    ]
    return create_small_dataframe(spark, rows, _COMPONENTS_SCHEMA)


@return_empty_on_no_rows("method string, n_components int, score double")
def component_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate component and factor counts by held-out likelihood, using five-fold cross-validation."""
    profiles_with_fold = ranks.assign_contiguous_folds(
        load_trainable_profiles(spark, data_dir), "user_id", N_CV_FOLDS
    )
    fold_moments = factors.Moments.by_fold(
        profiles_with_fold, SHOPPER_FEATURES, N_CV_FOLDS
    )
    return factors.cross_validate(spark, fold_moments, CV_CANDIDATES)


def shopper_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each shopper on the four saved factors: habit, frequency, health and time of day."""
    loadings = load_latest_loadings(read_table(spark, data_dir, "model_weights"))
    return scoring.compute_factor_scores(scaled_profiles(spark, data_dir), loadings)


def similar_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shopper's five exact nearest neighbours in the four-factor space, excluding self-matches."""
    return find_nearest_neighbours(
        shopper_factor_scores(spark, data_dir), "user_id", FACTORS, N_NEIGHBOURS
    )


def shopper_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shopper's percent rank per benchmark feature: the fraction of shoppers with a lower value."""
    profiles = materialize(
        load_trainable_profiles(spark, data_dir).select("user_id", *BENCHMARK_FEATURES)
    )
    return ranks.compute_percent_ranks(profiles, "user_id", BENCHMARK_FEATURES)
