"""Settings for the feature and training jobs, with support for TOML overrides."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any

from basketlens.schema import (
    BASKET_FEATURES,
    ORDER_GAP_COLUMN,
    SHARE_COLUMNS,
    SHOPPER_FEATURES,
    SIZE_CLASSES,
)

SEED = 903


def _default_summary() -> dict[str, str]:
    timing_and_size_columns = (
        "order_dow",
        "order_hour_of_day",
        ORDER_GAP_COLUMN,
        "order_size",
    )
    return dict.fromkeys(SHARE_COLUMNS, "mean") | dict.fromkeys(
        timing_and_size_columns, "mode"
    )


def _validate_columns(columns: Sequence[str], allowed_columns: Sequence[str]) -> None:
    if not columns or len(set(columns) & set(allowed_columns)) < len(columns):
        raise ValueError(
            f"columns needs different names out of {', '.join(allowed_columns)}, not {list(columns)}"
        )


@dataclass(frozen=True)
class BasketSettings:
    """Settings for aggregating order lines into baskets.

    ``size_limits`` holds the inclusive upper bound of each size class. First orders have a null
    ``days_since_prior_order``, so they count as incomplete unless ``keep_first_orders`` is set.
    """

    popular_per_department: int = 7
    size_limits: tuple[int, ...] = (5, 10, 20, 10_000)
    keep_first_orders: bool = False

    def __post_init__(self) -> None:
        limits = list(self.size_limits)
        if len(limits) != len(SIZE_CLASSES) or limits != sorted(set(limits)):
            raise ValueError(
                f"size_limits needs one rising limit for each of {SIZE_CLASSES}, not {limits}"
            )


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop an iterative fit after ``max_iterations``, or once the change per iteration is below ``tolerance``."""

    max_iterations: int
    tolerance: float

    def __post_init__(self) -> None:
        if self.max_iterations < 1 or self.tolerance < 0:
            raise ValueError(
                f"A fit needs at least one iteration and a tolerance of at least 0, not {self}"
            )


# Tolerance is the fraction of reassigned rows for k-means, and the gain in mean log-likelihood for a Gaussian mixture.
KMEANS_STOPPING = StoppingCriteria(max_iterations=300, tolerance=0.002)
MIXTURE_STOPPING = StoppingCriteria(max_iterations=100, tolerance=0.001)


@dataclass(frozen=True)
class ClusterSettings:
    """Settings for clustering baskets into order types on the numeric ``columns``.

    ``k`` defaults to 6 for 'gmm' and 8 for 'kmeans'. ``max_iterations`` and ``tolerance`` also have
    method-specific defaults.
    """

    method: str = "gmm"
    k: int | None = None
    covariance_type: str = "full"
    columns: tuple[str, ...] = BASKET_FEATURES
    standardize: bool = True
    seed: int = SEED
    max_iterations: int | None = None
    tolerance: float | None = None

    def __post_init__(self) -> None:
        _validate_columns(
            self.columns,
            (
                *BASKET_FEATURES,
                "order_number",
                "order_dow",
                "order_hour_of_day",
                ORDER_GAP_COLUMN,
            ),
        )

    @property
    def n_types(self) -> int:
        return self.k or (6 if self.method == "gmm" else 8)

    @property
    def stopping(self) -> StoppingCriteria:
        overrides = {"max_iterations": self.max_iterations, "tolerance": self.tolerance}
        defaults = MIXTURE_STOPPING if self.method == "gmm" else KMEANS_STOPPING
        return replace(
            defaults,
            **{name: value for name, value in overrides.items() if value is not None},
        )


@dataclass(frozen=True)
class FactorSettings:
    """Settings for factor analysis of the shopper ``columns``. ``tolerance`` applies to the gain in total log-likelihood."""

    n_factors: int = 4
    columns: tuple[str, ...] = SHOPPER_FEATURES
    max_iterations: int = 1_000
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        _validate_columns(self.columns, SHOPPER_FEATURES)


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for the feature job.

    ``summary`` maps each column to the aggregate function that summarizes it per order type. ``history_only``
    excludes the target order from the shoppers' affinities.
    """

    baskets: BasketSettings = BasketSettings()
    clustering: ClusterSettings = ClusterSettings()
    summary: Mapping[str, str] = field(default_factory=_default_summary)
    history_only: bool = False
    factors: FactorSettings = FactorSettings()

    def __post_init__(self) -> None:
        if (
            self.baskets.keep_first_orders
            and ORDER_GAP_COLUMN in self.clustering.columns
        ):
            raise ValueError(
                f"First orders have no {ORDER_GAP_COLUMN}, so they can't be kept and clustered by it"
            )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``max_depth=None`` grows each tree until no node can be split, and ``features_per_split=None`` uses
    the square root of the feature count. The trees are trained on at most ``max_training_rows`` labelled rows,
    which bounds task memory and model size. All rows are scored.
    """

    n_trees: int = 683
    max_depth: int | None = 30
    min_split_rows: int = 2
    min_leaf_rows: int = 2
    bootstrap: bool = False
    features_per_split: int | None = None
    max_training_rows: int = 250_000


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree hyperparameters."""

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for the training job.

    ``c`` is the inverse regularization strength of the two linear model families. They stop after ``max_passes``,
    or when a step's expected improvement relative to the objective is below ``tolerance``. A label column with
    more than ``max_labels`` distinct values is treated as an error, since model size grows with the label count.
    """

    family: str = "linear_svc"
    test_share: float = 0.25
    seed: int = SEED
    standardize: bool = True
    balance_classes: bool = True
    save_split: bool = False
    c: float = 1.0
    fit_intercept: bool = True
    max_passes: int = 200
    tolerance: float = 1e-7
    max_labels: int = 1_000
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()

    def __post_init__(self) -> None:
        if not 0 <= self.test_share < 1:
            raise ValueError(
                f"test_share must be at least 0 and below 1, not {self.test_share}"
            )
        if self.c <= 0:
            raise ValueError(f"c must be positive, not {self.c}")


@dataclass(frozen=True)
class Settings:
    """Top-level settings that a TOML file can override."""

    features: FeatureSettings = field(default_factory=FeatureSettings)
    training: TrainingSettings = TrainingSettings()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Override the defaults with a TOML document whose tables mirror the classes above."""
        return _apply_overrides(cls(), tomllib.loads(text))


def parse_clustering_runs(text: str) -> dict[str, ClusterSettings]:
    """Parse named clustering runs from a TOML document with one ``ClusterSettings`` table per run."""
    return {
        name: _apply_overrides(ClusterSettings(), overrides)
        for name, overrides in tomllib.loads(text).items()
    }


def _apply_overrides(defaults: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = sorted(
        overrides.keys() - {setting.name for setting in fields(defaults)}
    )
    if unknown_keys:
        raise ValueError(
            f"{type(defaults).__name__} has no setting named {', '.join(unknown_keys)}"
        )
    changes = {}
    for name, value in overrides.items():
        if is_dataclass(getattr(defaults, name)):
            changes[name] = _apply_overrides(getattr(defaults, name), value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **changes)
