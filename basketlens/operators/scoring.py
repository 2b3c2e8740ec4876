"""Score standardized profiles with saved classifiers and factor loadings. No function here causes a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.linear import LinearMap, argmax_option
from basketlens.functions.numeric import STANDARD_RANGE, array_to_columns
from basketlens.schema import FACTORS, SHOPPER_FEATURES
from basketlens.sources.weights import ModelRevision

# Takes standardized profiles and replaces their feature columns with a prediction.
Predictor = Callable[[DataFrame], DataFrame]


def build_score_map(classifier: ModelRevision) -> LinearMap:
    """Build the linear map from the 51 features to one score per label."""
    return LinearMap(
        SHOPPER_FEATURES, classifier.matrix[:, :-1], classifier.matrix[:, -1]
    )


def classify(profiles: DataFrame, classifier: ModelRevision) -> DataFrame:
    """Replace the 51 features with a ``prediction`` and its ``score``; ties go to the lowest label.

    Returns no rows if the classifier is empty.
    """
    passthrough_columns = [
        name for name in profiles.columns if name not in SHOPPER_FEATURES
    ]
    scored_df = profiles.select(
        *passthrough_columns, build_score_map(classifier).outputs().alias("scores")
    )
    prediction = argmax_option(F.col("scores"), classifier.components)
    result_df = scored_df.select(
        *passthrough_columns,
        prediction.alias("prediction"),
        F.array_max("scores").alias("score"),
    )
    return result_df if classifier.components else result_df.limit(0)


def classify_by_revision(
    profiles: DataFrame, classifiers: Sequence[ModelRevision]
) -> DataFrame:
    """Return each profile's ``label`` with the ``prediction`` of every model ``revision``, in a single scan."""
    weights = np.vstack(
        [
            np.zeros((0, len(SHOPPER_FEATURES) + 1)),
            *(model.matrix for model in classifiers),
        ]
    )
    prediction_structs, start = [], 1
    for model in classifiers:
        model_scores = F.slice("scores", start, len(model.components))
        prediction_structs.append(
            F.struct(F.lit(model.number), argmax_option(model_scores, model.components))
        )
        start += len(model.components)
    scores = LinearMap(SHOPPER_FEATURES, weights[:, :-1], weights[:, -1]).outputs()
    predictions = F.array(*prediction_structs).cast(
        "array<struct<revision: int, prediction: int>>"
    )
    return profiles.select("label", scores.alias("scores")).select(
        "label", F.inline(predictions)
    )


def make_predictor(classifier: ModelRevision) -> Predictor:
    """Wrap a saved classifier as a ``Predictor`` for the forecast jobs."""
    return lambda profiles: classify(profiles, classifier)


def is_out_of_range() -> Column:
    """Return true where any feature is outside the range expected of standardized values."""
    return (
        F.expr(f"greatest({', '.join(f'abs({name})' for name in SHOPPER_FEATURES)})")
        > STANDARD_RANGE
    )


def compute_factor_scores(profiles: DataFrame, loadings: np.ndarray) -> DataFrame:
    """Compute each shopper's least-squares factor scores, using the minimum-norm solution if it isn't unique."""
    projection = LinearMap(
        SHOPPER_FEATURES, np.linalg.pinv(loadings, rtol=None).T, np.zeros(len(FACTORS))
    )
    scored_df = profiles.select("user_id", projection.outputs().alias("scores"))
    return scored_df.select("user_id", *array_to_columns("scores", FACTORS))
