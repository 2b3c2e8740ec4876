"""Queries that apply the saved classifiers to the panel, uploaded files and what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.jobs import forecast, training
from basketlens.jobs.serving import ServingTable
from basketlens.learning.factors import Moments, fit_factor_analysis
from basketlens.operators import (
    descriptions,
    evaluation,
    order_types,
    scenarios,
    scoring,
    uploads,
)
from basketlens.plans.inputs import (
    return_empty_on_no_rows,
    resolve_output_folder,
    get_output_store,
    load_panel,
    load_latest_model,
    scaled_profiles,
    load_labelled_baskets,
    load_trainable_profiles,
)
from basketlens.plans.order_types import order_type_report
from basketlens.schema import FACTORS, SHOPPER_FEATURES
from basketlens.sources.scratch import materialize
from basketlens.sources.tables import read_table
from basketlens.sources.weights import load_revisions, load_latest_loadings


def predict_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all trainable panel profiles with the latest saved classifier."""
    profiles = scaled_profiles(spark, data_dir).withColumn(
        "out_of_range", scoring.is_out_of_range()
    )
    predictions = scoring.classify(
        profiles, load_latest_model(spark, data_dir, "classifier")
    )
    return predictions.select("user_id", "label", "prediction", "score", "out_of_range")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved classifier on the labelled panel in a single scan."""
    revisions = load_revisions(
        read_table(spark, data_dir, "model_weights"), "classifier"
    )
    predictions = scoring.classify_by_revision(
        scaled_profiles(spark, data_dir), revisions
    )
    return evaluation.classification_metrics(predictions, ["revision"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of true vs. predicted order types for the latest saved classifier."""
    return evaluation.confusion_matrix(predict_panel(spark, data_dir))


def validate_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each upload's file type, columns and values, and quarantine the rejected files."""
    version = forecast.check_uploads(
        read_table(spark, data_dir, "profile_uploads"),
        resolve_output_folder(spark, output),
    )
    return version.read("verdicts").select("upload_id", "status", "n_rows")


def predict_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the next order type of every shopper in the accepted uploads."""
    files = read_table(spark, data_dir, "profile_uploads")
    classifier = load_latest_model(spark, data_dir, "classifier")
    with get_output_store(spark, output).new_version() as version:
        return forecast.score_uploads(
            files, scoring.make_predictor(classifier), version
        ).drop("uploaded_at")


def forecast_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the batch forecast and return expected order counts per accepted upload and order type, with descriptions."""
    files = read_table(spark, data_dir, "profile_uploads")
    classifier = load_latest_model(spark, data_dir, "classifier")
    latest_edits = descriptions.get_latest_edits(
        read_table(spark, data_dir, "description_edits")
    )
    version = forecast.forecast_uploads(
        files,
        scoring.make_predictor(classifier),
        latest_edits,
        resolve_output_folder(spark, output),
    )
    return version.read("forecast")


def forecast_profile_files(
    spark: SparkSession, data_dir: str, path: str, output: str | None = None
) -> DataFrame:
    """Run the forecast on the CSV file or folder of CSV files at ``path``, using the latest saved classifier."""
    predictor = scoring.make_predictor(load_latest_model(spark, data_dir, "classifier"))
    latest_edits = materialize(
        descriptions.get_latest_edits(read_table(spark, data_dir, "description_edits"))
    )
    return forecast.forecast_profile_files(
        path, predictor, latest_edits, resolve_output_folder(spark, output)
    ).read("forecast")


def expected_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's order lines per food category from its order type forecast."""
    category_means = materialize(
        order_types.mean_lines_per_category(load_labelled_baskets(spark, data_dir))
    )
    return uploads.estimate_category_demand(
        predict_uploads(spark, data_dir), category_means
    )


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each scenario request's factor values and diet flags into the 51 standardized features."""
    loadings = load_latest_loadings(read_table(spark, data_dir, "model_weights"))
    return scenarios.scenario_features(
        read_table(spark, data_dir, "scenario_requests"), loadings
    )


def scenario_predictions(
    spark: SparkSession, data_dir: str, serving: str | None = None
) -> DataFrame:
    """Predict each scenario's order type and join that type's report from the serving table.

    ``serving`` is the folder of an existing serving table. If omitted, a table is first built from all baskets.
    """
    requests = read_table(spark, data_dir, "scenario_requests")
    loadings = load_latest_loadings(read_table(spark, data_dir, "model_weights"))
    predictions = scenarios.predict_scenario_labels(
        requests, loadings, load_latest_model(spark, data_dir, "classifier")
    )
    distinct_predictions = predictions.select("scenario_id", "label").distinct()
    reports = (
        order_types.format_report(ServingTable(spark, serving).read())
        if serving
        else order_type_report(spark, data_dir)
    )
    return scenarios.join_reports(distinct_predictions, reports)


@return_empty_on_no_rows("upload_id long, label int, n_shoppers long, total long")
def trained_upload_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the default model on the panel and use it, instead of the saved weights, to forecast the uploads."""
    output_folder = resolve_output_folder(spark, output)
    model = training.train(load_panel(spark, data_dir), output_folder).model
    files = read_table(spark, data_dir, "profile_uploads")
    with get_output_store(spark, f"{output_folder}/uploads").new_version() as version:
        predictions = forecast.score_uploads(files, model.predict_standardized, version)
        return version.write(
            "forecast",
            uploads.count_labels(predictions, "upload_id", model.labels).drop(
                "n_uploads"
            ),
        )


@return_empty_on_no_rows("scenario_id long, label int")
def trained_scenario_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the factors and the default model on the panel, then use them to predict each scenario's order type."""
    model = training.train(
        load_panel(spark, data_dir), resolve_output_folder(spark, output)
    ).model
    moments = Moments.of(load_trainable_profiles(spark, data_dir), SHOPPER_FEATURES)
    loadings, _ = fit_factor_analysis(moments.standardized(), len(FACTORS))
    return scenarios.predict(
        read_table(spark, data_dir, "scenario_requests"),
        loadings,
        model.predict_standardized,
    )
