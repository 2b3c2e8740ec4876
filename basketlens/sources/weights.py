"""Store and load model weights as rows of (kind, revision, component, feature, weight)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.numeric import is_finite
from basketlens.schema import BASKET_FEATURES, FACTORS, SHOPPER_FEATURES, TABLE_SCHEMAS
from basketlens.sources.small import collect_at_most, create_small_dataframe

# Saved models are collected into driver memory. This Spark config limits how many components are loaded at once.
MAX_COMPONENTS_CONF_KEY = "spark.basketlens.maxSavedComponents"
_DEFAULT_MAX_COMPONENTS = "100000"

FEATURES_BY_KIND = {
    "centroids": BASKET_FEATURES,
    "classifier": (*SHOPPER_FEATURES, "intercept"),
    "factors": SHOPPER_FEATURES,
}


@dataclass(frozen=True)
class ModelRevision:
    """A saved model revision. ``matrix`` has one row per component and one column per feature of the model kind."""

    kind: str
    number: int
    components: tuple[int, ...]
    matrix: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (self.kind, self.number, component, feature, weight)
            for component, weights in zip(self.components, self.matrix.tolist())
            for feature, weight in zip(FEATURES_BY_KIND[self.kind], weights)
        ]
        return create_small_dataframe(spark, rows, TABLE_SCHEMAS["model_weights"])


def load_revisions(weights_df: DataFrame, kind: str) -> list[ModelRevision]:
    """Load all revisions of a model kind, oldest first.

    Missing and non-finite weights default to 0, and features that the kind doesn't use are ignored.
    """
    features = FEATURES_BY_KIND[kind]
    is_valid = F.col("feature").isin(*features) & is_finite("weight")
    components_df = (
        weights_df.filter(F.col("kind") == kind)
        .groupBy("revision", "component")
        .agg(
            F.collect_set(F.when(is_valid, F.struct("feature", "weight"))).alias(
                "weights"
            )
        )
    )
    limit = int(
        weights_df.sparkSession.conf.get(
            MAX_COMPONENTS_CONF_KEY, _DEFAULT_MAX_COMPONENTS
        )
    )
    rows = sorted(
        collect_at_most(
            components_df,
            limit,
            f"components of kind {kind!r}; raise {MAX_COMPONENTS_CONF_KEY}",
        )
    )
    revisions = []
    for number, revision_rows in groupby(rows, key=lambda row: row.revision):
        weights_by_component = {
            row.component: dict(row.weights) for row in revision_rows
        }
        matrix = np.array(
            [
                [weights.get(feature, 0.0) for feature in features]
                for weights in weights_by_component.values()
            ]
        )
        revisions.append(
            ModelRevision(kind, number, tuple(weights_by_component), matrix)
        )
    return revisions


def load_latest_revision(weights_df: DataFrame, kind: str) -> ModelRevision:
    """Load the latest revision of a model kind, or an empty revision 0 if none exists."""
    max_revision = (
        weights_df.filter(F.col("kind") == kind).agg(F.max("revision")).scalar()
    )
    revisions = load_revisions(
        weights_df.filter(F.col("revision") == max_revision), kind
    )
    return (
        revisions[0]
        if revisions
        else ModelRevision(kind, 0, (), np.zeros((0, len(FEATURES_BY_KIND[kind]))))
    )


def load_latest_loadings(
    weights_df: DataFrame, factors: Sequence[str] = FACTORS
) -> np.ndarray:
    """Load the latest loadings for ``factors``, which map to components 1, 2, ... Missing components are all zeros."""
    revision = load_latest_revision(weights_df, "factors")
    loadings_by_component = dict(zip(revision.components, revision.matrix))
    zero_loadings = np.zeros(len(SHOPPER_FEATURES))
    return np.array(
        [
            loadings_by_component.get(component, zero_loadings)
            for component in range(1, len(factors) + 1)
        ]
    )
