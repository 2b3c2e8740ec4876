"""Resumable end-to-end pipeline from raw files to a next-order forecast."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from hashlib import sha256
from itertools import takewhile
from operator import eq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.jobs import features, forecast, ingest, training
from basketlens.jobs.workspace import Workspace
from basketlens.operators.profiling import union_named_tables
from basketlens.sources.files import fingerprint_files, fingerprint_table
from basketlens.sources.small import create_small_dataframe

logger = logging.getLogger(__name__)

STAGES = ("load", "features", "publish", "train", "forecast")


@dataclass(frozen=True)
class ForecastPipeline:
    """A five-stage pipeline in which each stage reads upstream outputs from a shared workspace.

    A stage is marked complete only after it commits its output. That record is valid only for the files,
    taxonomy and settings the stage depended on.
    """

    workspace: Workspace
    delivery: str
    taxonomy: DataFrame

    def run(self, stage: str | None = None) -> list[str]:
        """Run all pending stages, or only ``stage`` even if it is complete. Returns the stages that ran."""
        digests = self._input_digests()
        completed_stages = self._finished_for(digests)
        if stage is not None and stage not in STAGES[: len(completed_stages) + 1]:
            raise ValueError(
                f"Can't run {stage!r}: the stages are {STAGES}, of which {completed_stages} are finished"
            )
        pending_stages = (
            list(STAGES[len(completed_stages) :]) if stage is None else [stage]
        )
        stage_funcs = dict(
            zip(
                STAGES,
                (
                    self._load,
                    self._features,
                    self._publish,
                    self._train,
                    self._forecast,
                ),
            )
        )
        for name in pending_stages:
            logger.info("Starting stage %r", name)
            with self.workspace.store("progress").new_version(
                " ".join(digests[: STAGES.index(name) + 1])
            ):
                stage_funcs[name]()
        return pending_stages

    def finished_stages(self) -> tuple[str, ...]:
        """Return the stages up to the most recently run, stopping at the first whose inputs changed.

        Rerunning a stage therefore invalidates all downstream stages. Changed files restart the pipeline
        from the first stage, and changed settings restart it from the stage that uses them.
        """
        return self._finished_for(self._input_digests())

    def summary(self) -> DataFrame:
        """Count baskets, labelled shoppers and expected orders per order type, with overall totals."""
        tables = {
            "baskets": self.workspace.features.read("baskets"),
            "labelled": self.workspace.features.read("shoppers"),
            "expected": self.workspace.store("forecast").read("predictions"),
        }
        per_label = [
            F.struct(
                F.lit(label).alias("label"),
                *(
                    F.expr(
                        f"count_if(source = '{name}' AND label = {label}) AS n_{name}"
                    )
                    for name in tables
                ),
            )
            for label in self.workspace.labels
        ]
        totals = [
            F.expr(f"count_if(source = '{name}') AS total_{name}") for name in tables
        ]
        labels = union_named_tables(
            {name: table.select("label") for name, table in tables.items()}, "source"
        )
        counts = labels.agg(F.array(*per_label).alias("per_label"), *totals)
        return counts.select(F.inline("per_label"), *counts.columns[1:])

    def _input_digests(self) -> list[str]:
        """Return a digest of each stage's external inputs."""
        settings = self.workspace.settings
        inputs = {
            "load": fingerprint_files(self.workspace.spark, self.delivery),
            "features": (fingerprint_table(self.taxonomy), settings.features),
            "train": settings.training,
        }
        return [
            f"{stage}-{sha256(repr(inputs.get(stage)).encode()).hexdigest()[:16]}"
            for stage in STAGES
        ]

    def _finished_for(self, digests: list[str]) -> tuple[str, ...]:
        progress_store = self.workspace.store("progress")
        stored_digests = (
            [] if progress_store.is_empty() else progress_store.latest().tag.split()
        )
        return STAGES[: sum(takewhile(bool, map(eq, stored_digests, digests)))]

    def _load(self) -> None:
        ingest.load_delivery(
            self.workspace.spark, self.delivery, self.workspace.store("raw").root
        )

    def _features(self) -> None:
        sales = ingest.load_sales(self.workspace.store("raw").latest(), self.taxonomy)
        features.generate_features(
            sales, self.workspace.features.root, self.workspace.settings.features
        )

    def _publish(self) -> None:
        self.workspace.serving.publish(self.workspace.features.read("order_types"))

    def _train(self) -> None:
        if self._can_learn():
            profiles = self.workspace.features.read("shoppers")
            training.train(
                profiles, self.workspace.root, self.workspace.settings.training
            )

    def _forecast(self) -> None:
        forecast_store = self.workspace.store("forecast")
        if not self._can_learn():
            # Don't fall back to a model from an earlier delivery: it was trained on different order types.
            logger.warning(
                "There was no labelled shopper to learn from, so no orders are forecast"
            )
            forecast_store.replace(
                "predictions",
                create_small_dataframe(
                    forecast_store.spark, [], "user_id long, label int"
                ),
            )
            return
        profiles = self.workspace.features.read("profiles")
        orders = self.workspace.store("raw").read("grocery_orders")
        forecast.forecast_next_orders(
            profiles, orders, self.workspace.newest_model(), forecast_store.root
        )

    def _can_learn(self) -> bool:
        return training.has_training_rows(
            self.workspace.features.read("shoppers"), self.workspace.settings.training
        )
