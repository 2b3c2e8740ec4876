"""Correlations, principal components and factor analysis of the shopper features.

All three depend on the rows only through their mean and covariance, so one pass over the table is
enough, even for cross-validation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.learning.blocks import Block, EmptyTrainingSetError, reduce_blocks
from basketlens.settings import FactorSettings
from basketlens.sources.small import collect_at_most, create_small_dataframe

# The features are linearly dependent, so some variances would otherwise reach 0.
VARIANCE_FLOOR = 1e-12
# Principal components with less variance than this reflect those linear dependencies and aren't reported.
MIN_COMPONENT_VARIANCE = 1e-9
MAX_ITERATIONS_IN_VALIDATION = 2_500
# A standard deviation this small relative to the mean is treated as rounding error on a constant feature.
_CONSTANT_THRESHOLD = 1e-12


@dataclass(frozen=True)
class Moments:
    """The count, mean and covariance of a dataset, stored as the R factor of the QR decomposition of [1, rows].

    R factors are mergeable like sums (Demmel et al., 2012), but stay accurate in zero-variance
    directions, where sums of squares lose precision.
    """

    root: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> Moments:
        """Compute the moments of the feature columns, which must not contain missing values."""
        return cls(
            reduce_blocks(
                df,
                features,
                [],
                lambda block: _qr_r_factor(block.affine.T),
                _qr_r_factor,
            )
        )

    @classmethod
    def by_fold(
        cls, df: DataFrame, features: Sequence[str], n_folds: int
    ) -> list[Moments]:
        """Compute the moments of each zero-based ``fold``. Empty folds are omitted."""

        def factorize(block: Block) -> list[np.ndarray]:
            return [
                _qr_r_factor(block.affine.T[block.extras["fold"] == fold])
                for fold in range(n_folds)
            ]

        merged = reduce_blocks(
            df,
            features,
            ["fold"],
            factorize,
            lambda left, right: list(map(_qr_r_factor, left, right)),
        )
        return [cls(r_factor) for r_factor in merged if len(r_factor)]

    @classmethod
    def pooled(cls, parts: Iterable[Moments]) -> Moments:
        return cls(_qr_r_factor(*(part.root for part in parts)))

    @property
    def n_rows(self) -> int:
        return round(np.square(self.root[:, 0]).sum())

    @property
    def mean(self) -> np.ndarray:
        return self.root[0, 1:] / self.root[0, 0]

    def spread(self, ddof: int = 0) -> np.ndarray:
        """Return a square matrix S such that S'S is the covariance matrix."""
        centred = self.root[1:, 1:] / math.sqrt(max(self.n_rows - ddof, 1))
        return np.pad(centred, [(0, centred.shape[1] - len(centred)), (0, 0)])

    def covariance(self) -> np.ndarray:
        cov_root = self.spread()
        return cov_root.T @ cov_root

    def standardized(self, by: Moments | None = None) -> Moments:
        """Return the moments after standardizing the rows with ``by``, which defaults to their own moments."""
        by = by or self
        stddevs = np.sqrt(np.diag(by.covariance()))
        has_variance = stddevs > _CONSTANT_THRESHOLD * np.abs(by.mean)
        scaled = self.residuals(by.mean) / np.where(has_variance, stddevs, np.inf)
        return Moments(np.column_stack([self.root[:, 0], scaled]))

    def residuals(self, centre: np.ndarray) -> np.ndarray:
        """Return a small matrix with the same Gram matrix as the rows minus ``centre``."""
        return self.root[:, 1:] - np.outer(self.root[:, 0], centre)

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with 0 wherever either feature is constant."""
        covariance = self.standardized().covariance()
        np.fill_diagonal(covariance, np.diag(covariance) > 0)
        return covariance.clip(-1, 1)


def fit_pca(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained sample variances in descending order, and the principal axes as rows."""
    variances, axes = _eigendecompose(moments.spread(ddof=1))
    return variances, _normalize_signs(axes)


def fit_factor_analysis(
    moments: Moments,
    n_factors: int,
    max_iterations: int = FactorSettings.max_iterations,
    tolerance: float = FactorSettings.tolerance,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unrotated maximum-likelihood loadings, one row per factor, and each feature's noise variance.

    Implements the eigenvalue iteration in chapter 21 of Barber, Bayesian Reasoning and Machine Learning.
    """
    cov_root = moments.spread()
    variances = np.diag(moments.covariance())
    noise = np.ones(len(variances))
    prev_log_likelihood = -math.inf
    for _ in range(max_iterations):
        scale = np.sqrt(noise)
        eigenvalues, axes = _eigendecompose(cov_root / scale)
        leading = eigenvalues[:n_factors].clip(min=VARIANCE_FLOOR)
        trailing = eigenvalues[n_factors:]
        loadings = (
            np.sqrt((leading - 1).clip(min=0))[:, None] * axes[:n_factors] * scale
        )
        log_likelihood = (
            -moments.n_rows
            / 2
            * (np.log(leading).sum() + trailing.sum() + np.log(noise).sum())
        )
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        # Variance minus squared loadings, computed as a sum to avoid catastrophic cancellation near the floor.
        unexplained = noise * (
            np.concatenate([leading.clip(max=1), trailing]) @ np.square(axes)
        )
        noise = unexplained.clip(min=VARIANCE_FLOOR)
        prev_log_likelihood = log_likelihood
    return _normalize_signs(loadings * (variances > 0)), noise


def fit_factor_loadings(
    df: DataFrame, settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Return the ``loading`` of each standardized ``feature`` on each ``factor``, numbered from 1, strongest first."""
    features = settings.columns
    try:
        moments = Moments.of(df, features).standardized()
        loadings, _ = fit_factor_analysis(
            moments, settings.n_factors, settings.max_iterations, settings.tolerance
        )
    except EmptyTrainingSetError:
        loadings = np.zeros((0, len(features)))
    rows = [
        (factor + 1, features[feature], value)
        for (factor, feature), value in np.ndenumerate(loadings)
    ]
    return create_small_dataframe(
        df.sparkSession, rows, "factor int, feature string, loading double"
    )


def to_loading_matrix(loadings: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Collect a DataFrame of factor loadings into a matrix with one row per factor and one column per feature."""
    rows = collect_at_most(loadings, len(features) ** 2, "factor loadings")
    matrix = np.zeros((max((row.factor for row in rows), default=0), len(features)))
    for row in rows:
        matrix[row.factor - 1, features.index(row.feature)] = row.loading
    return matrix


def cross_validate(
    spark: SparkSession, folds: Sequence[Moments], candidates: Sequence[tuple[str, int]]
) -> DataFrame:
    """Return the mean held-out ``score`` of each (method, n_components) pair; the method is 'pca' or 'factor'.

    The features are standardized once, over all folds. The fits need only the folds' moments, but are
    slow enough to be worth distributing across the cluster.
    """
    pooled = Moments.pooled(folds)
    folds = [fold.standardized(by=pooled) for fold in folds]

    def score_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [_held_out_score(folds, **trial) for trial in batch.to_pylist()]
            yield batch.append_column("score", pa.array(scores, pa.float64()))

    pairs = product(candidates, range(len(folds)))
    trials = [
        (trial, *candidate, fold) for trial, (candidate, fold) in enumerate(pairs)
    ]
    return (
        create_small_dataframe(
            spark, trials, "trial int, method string, n_components int, fold int"
        )
        .repartitionById(
            min(len(trials), 4 * spark.sparkContext.defaultParallelism), "trial"
        )
        .drop("trial")
        .mapInArrow(
            score_trials, "method string, n_components int, fold int, score double"
        )
        .groupBy("method", "n_components")
        .agg(F.avg("score").alias("score"))
    )


def _held_out_score(
    folds: Sequence[Moments], method: str, n_components: int, fold: int
) -> float | None:
    """Return one fold's mean log-likelihood under a Gaussian fitted to the other folds."""
    if len(folds) < 2:
        return None
    held_out = folds[fold]
    training = Moments.pooled(other for other in folds if other is not held_out)
    variances, axes = {"pca": _fit_pca_gaussian, "factor": _fit_factor_gaussian}[
        method
    ](training, n_components)
    mse_per_axis = (
        np.square(held_out.residuals(training.mean) @ axes.T).sum(axis=0)
        / held_out.n_rows
    )
    return -0.5 * (np.log(2 * math.pi * variances) + mse_per_axis / variances).sum()


def _fit_pca_gaussian(
    moments: Moments, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit probabilistic PCA (Tipping and Bishop, 1999) and return the variances and their orthogonal axes."""
    variances, axes = fit_pca(moments)
    if n_components < len(variances):
        variances[n_components:] = variances[n_components:].mean()
    return variances.clip(min=VARIANCE_FLOOR), axes


def _fit_factor_gaussian(
    moments: Moments, n_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    loadings, noise = fit_factor_analysis(
        moments, n_factors, MAX_ITERATIONS_IN_VALIDATION
    )
    return _eigendecompose(np.vstack([loadings, np.diag(np.sqrt(noise))]))


def _qr_r_factor(*parts: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack(parts), mode="r")


def _eigendecompose(cov_root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of S'S in descending order and its eigenvectors as rows, where S is ``cov_root``.

    Forming S'S would lose so much precision in the small eigenvalues that rounding error would decide when
    factor analysis stops, so this uses the SVD of S instead.
    """
    try:
        _, singular_values, axes = np.linalg.svd(cov_root, full_matrices=False)
    except np.linalg.LinAlgError:
        # LAPACK can fail to converge on tightly clustered values. Retry with the rows reversed, which is equivalent.
        _, singular_values, axes = np.linalg.svd(cov_root[::-1], full_matrices=False)
    return np.square(singular_values), axes


def _normalize_signs(rows: np.ndarray) -> np.ndarray:
    """Flip each row's sign so that its largest-magnitude entry is positive. Ties go to the first entry."""
    max_abs_idx = np.abs(rows).round(12).argmax(axis=1, keepdims=True)
    flipped = np.where(np.take_along_axis(rows, max_abs_idx, axis=1) < 0, -rows, rows)
    return np.where(flipped == 0, 0.0, flipped)
