"""Classifier hyperparameter tuning by cross-validation on the training set."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.learning.blocks import FeatureBlocks, Fit, Kernel, fit_jointly
from basketlens.learning.classifiers import TrainingSet
from basketlens.learning.forest import Forest, grown_together
from basketlens.learning.linear import KnownCurvature, Objective, log_loss
from basketlens.operators.splits import stratified_folds
from basketlens.session import run_concurrently
from basketlens.settings import ForestSettings
from basketlens.sources.scratch import temporary_table

# Candidate regularization parameters (C) for logistic regression, and the grid for the randomized forest search.
C_CANDIDATES = tuple(np.logspace(-4, 4, 10).tolist())
FOREST_GRID = {
    "n_trees": [int(count) for count in np.linspace(50, 1000, 10)],
    "max_depth": [*range(10, 111, 10), None],
    "min_split_rows": [2, 5, 10],
    "min_leaf_rows": [1, 2, 4],
    "bootstrap": [True, False],
}


def cross_validate_logistic(
    training: TrainingSet, seed: int, n_folds: int = 5
) -> list[float]:
    """Return the mean held-out accuracy for each value in ``C_CANDIDATES``.

    All folds share each pass over the data, and each C is warm-started from the previous fit's coefficients and
    curvature. The first is warm-started from a single fit on all rows, which is close to every fold's optimum.
    """
    shape = (len(training.labels), len(training.features))

    def fit_regularization_path(
        fold: int, coefficients: np.ndarray
    ) -> Fit[list[Kernel]]:
        curvature, scorers = KnownCurvature(), []
        for c in C_CANDIDATES:
            objective = Objective(log_loss, *shape, c, held_out_fold=fold)
            coefficients = yield from objective.minimize(coefficients, curvature)
            scorers.append(partial(objective.count_held_out_hits, coefficients))
        return scorers

    folds_df = stratified_folds(training.rows, n_folds, seed)
    with FeatureBlocks(
        folds_df, "user_id", training.features, ["target", "weight", "fold"]
    ) as data:
        [initial] = fit_jointly(
            data,
            [
                Objective(log_loss, *shape, C_CANDIDATES[0]).minimize(
                    known=KnownCurvature()
                )
            ],
        )
        scorers_by_fold = fit_jointly(
            data, [fit_regularization_path(fold, initial) for fold in range(n_folds)]
        )
        counts = data.sum([scorer for scorers in scorers_by_fold for scorer in scorers])
    n_correct, fold_sizes = np.array(counts).T.reshape(2, n_folds, len(C_CANDIDATES))
    return np.mean(
        n_correct / np.maximum(fold_sizes, 1), axis=0, where=fold_sizes > 0
    ).tolist()


def sample_forest_settings(
    n_candidates: int, seed: int, base: ForestSettings = ForestSettings()
) -> list[ForestSettings]:
    """Sample settings uniformly from the grid without replacement. Fields not in the grid come from ``base``."""
    grid = [
        replace(base, **dict(zip(FOREST_GRID, values)))
        for values in product(*FOREST_GRID.values())
    ]
    return [
        grid[index]
        for index in np.random.default_rng(seed).choice(
            len(grid), n_candidates, replace=False
        )
    ]


def cross_validate_forests(
    training: TrainingSet,
    candidates: Sequence[ForestSettings],
    seed: int,
    n_folds: int = 3,
) -> list[float]:
    """Return each candidate's mean held-out accuracy.

    A forest with fewer trees, a lower depth or a larger minimum split size is a pruned version of a larger
    one. Each fold therefore trains one superset forest for all candidates that differ only in those settings,
    and evaluates them on it. Superset forests that differ only in minimum leaf size are trained jointly.
    """
    grouped_candidates = defaultdict(lambda: defaultdict(list))
    for candidate in candidates:
        group_key = replace(
            candidate, n_trees=1, max_depth=None, min_split_rows=2, min_leaf_rows=1
        )
        grouped_candidates[group_key][candidate.min_leaf_rows].append(candidate)

    with temporary_table(stratified_folds(training.rows, n_folds, seed)) as folds_df:

        def evaluate_fold(
            groups: list[list[ForestSettings]], fold: int
        ) -> dict[ForestSettings, float]:
            train_df = folds_df.filter(F.col("fold") != fold)
            held_out_df = folds_df.filter(F.col("fold") == fold)
            supersets = [_superset_settings(variants) for variants in groups]
            with grown_together(
                train_df, training.features, len(training.labels), supersets, seed
            ) as forests:
                return dict(
                    item
                    for pair in zip(forests, groups)
                    for item in _evaluate_variants(*pair, held_out_df)
                )

        trials = [
            partial(evaluate_fold, list(groups.values()), fold)
            for fold in range(n_folds)
            for groups in grouped_candidates.values()
        ]
        # A second trial uses the cores left idle between steps of the first. More would only keep more trees on disk.
        results = run_concurrently(folds_df.sparkSession, trials, at_once=2)
    return [
        float(np.mean([scores[candidate] for scores in results if candidate in scores]))
        for candidate in candidates
    ]


def _evaluate_variants(
    forest: Forest, variants: Sequence[ForestSettings], df: DataFrame
) -> list[tuple[ForestSettings, float]]:
    """Return (variant, accuracy) pairs, or an empty list if ``df`` has no rows."""
    accuracy_exprs = [
        F.expr(f"avg(int(choices[{index}] = target))") for index in range(len(variants))
    ]
    accuracies = forest.choose_by_each(df, variants).agg(*accuracy_exprs).first()
    return [
        (variant, accuracy)
        for variant, accuracy in zip(variants, accuracies)
        if accuracy is not None
    ]


def _superset_settings(variants: Sequence[ForestSettings]) -> ForestSettings:
    """Return the settings of the smallest forest that contains all variants."""
    depths = [variant.max_depth for variant in variants]
    return replace(
        variants[0],
        n_trees=max(variant.n_trees for variant in variants),
        max_depth=None if None in depths else max(depths),
        min_split_rows=min(variant.min_split_rows for variant in variants),
    )
