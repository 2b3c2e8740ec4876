"""What-if scenarios: derive a full shopper profile from four factor settings and four diet flags."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.linear import LinearMap, argmax_option
from basketlens.functions.numeric import array_to_columns
from basketlens.operators.joins import join_dimension
from basketlens.operators.scoring import Predictor, build_score_map
from basketlens.schema import DIET_COLUMNS, FACTORS, SHOPPER_FEATURES
from basketlens.sources.weights import ModelRevision

# Input units per standard deviation of each factor.
UNITS_PER_DEVIATION = {"habit": 100, "frequency": 1, "health": 100, "time_of_day": 100}
# Offsets that each diet flag adds to the standardized features.
DIET_SHIFTS = {
    "diet_veg": {"veg": 2, "meat": -2, "fish": -2},
    "diet_gf": {"gluten": -2},
    "diet_xlac": {"dairy": -2},
    "diet_meat": {"meat": 2, "fish": 2, "snack": -2},
}
_INPUTS = (*FACTORS, *DIET_COLUMNS)


def _encode_requests(requests: DataFrame) -> DataFrame:
    """Convert factor settings to standard deviations and diet flags to 0 or 1. Nulls become 0."""
    return requests.withColumns(
        {
            name: F.expr(
                f"zeroifnull(double({name})) / {UNITS_PER_DEVIATION.get(name, 1)}"
            )
            for name in _INPUTS
        }
    )


def _build_feature_map(loadings: np.ndarray) -> LinearMap:
    if len(loadings) != len(FACTORS):
        raise ValueError(
            f"Scenarios need loadings for the factors {FACTORS}, but there are {len(loadings)} factors"
        )
    shifts = [
        [DIET_SHIFTS[diet].get(feature, 0) for feature in SHOPPER_FEATURES]
        for diet in DIET_COLUMNS
    ]
    return LinearMap(
        _INPUTS, np.vstack([loadings, shifts]).T, np.zeros(len(SHOPPER_FEATURES))
    )


def scenario_features(requests: DataFrame, loadings: np.ndarray) -> DataFrame:
    """Build each scenario's 51 standardized features, deduplicating requests before the rows are widened."""
    scenarios = _encode_requests(requests.select("scenario_id", *_INPUTS).distinct())
    features_df = scenarios.select(
        "scenario_id", _build_feature_map(loadings).outputs().alias("features")
    )
    return features_df.select(
        "scenario_id", *array_to_columns("features", SHOPPER_FEATURES)
    )


def predict_scenario_labels(
    requests: DataFrame, loadings: np.ndarray, classifier: ModelRevision
) -> DataFrame:
    """Replace each request's input columns with its predicted ``label``. Supports streaming DataFrames.

    Feature expansion and scoring are both linear, so they compose into eight weights per label and the
    51 features are never computed.
    """
    return (
        _encode_requests(requests.filter(F.lit(bool(classifier.components))))
        .withColumn(
            "scores",
            _build_feature_map(loadings).then(build_score_map(classifier)).outputs(),
        )
        .withColumn("label", argmax_option(F.col("scores"), classifier.components))
        .drop("scores", *_INPUTS)
    )


def predict(
    requests: DataFrame, loadings: np.ndarray, predictor: Predictor
) -> DataFrame:
    """Predict each scenario's ``label`` from its 51 features, using any model family."""
    predictions = predictor(scenario_features(requests, loadings))
    return predictions.selectExpr("scenario_id", "prediction AS label")


def join_reports(labelled_scenarios: DataFrame, reports: DataFrame) -> DataFrame:
    """Left join scenarios to reports on ``label``. Unmatched scenarios get null report columns."""
    return join_dimension(labelled_scenarios, reports, ["label"]).select(
        "scenario_id", *reports.columns
    )
