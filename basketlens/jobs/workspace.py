"""A shared root directory for all job outputs, so that each job can locate its upstream results."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from basketlens.jobs import forecast, training
from basketlens.jobs.serving import ServingTable
from basketlens.learning.classifiers import NextOrderModel
from basketlens.learning.factors import to_loading_matrix
from basketlens.operators import order_types, scenarios
from basketlens.schema import SHOPPER_FEATURES
from basketlens.settings import Settings
from basketlens.sources.store import VersionedStore, Version


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    root: str
    settings: Settings = field(default_factory=Settings)

    def store(self, name: str) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.root}/{name}")

    @property
    def features(self) -> VersionedStore:
        return self.store("features")

    @property
    def serving(self) -> ServingTable:
        return ServingTable(self.spark, f"{self.root}/serving")

    @property
    def labels(self) -> range:
        return range(1, self.settings.features.clustering.n_types + 1)

    def newest_model(self) -> NextOrderModel:
        return training.newest_model(self.spark, self.root)

    def forecast_uploads(self, files: DataFrame) -> Version:
        """Forecast uploaded profile files with the latest model and the serving table's descriptions."""
        predict = self.newest_model().predict_standardized
        output_path = self.store("uploads").root
        return forecast.forecast_uploads(
            files, predict, self.serving.read(), output_path, self.labels
        )

    def forecast_files(self, path: str) -> Version:
        """Like ``forecast_uploads``, but read the profiles from a CSV file or a directory of CSV files."""
        predict = self.newest_model().predict_standardized
        output_path = self.store("profile_files").root
        return forecast.forecast_profile_files(
            path, predict, self.serving.read(), output_path, self.labels
        )

    def answer_scenarios(self, requests: DataFrame) -> DataFrame:
        """Predict each what-if request's order type with the latest model and factors, and save it with its report."""
        loadings = to_loading_matrix(self.features.read("factors"), SHOPPER_FEATURES)
        predictions = scenarios.predict(
            requests, loadings, self.newest_model().predict_standardized
        )
        results = scenarios.join_reports(
            predictions, order_types.format_report(self.serving.read())
        )
        return self.store("scenarios").replace("answers", results)
