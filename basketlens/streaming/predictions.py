"""Streaming forecasts for profile uploads and predictions for what-if scenario requests."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.jobs.forecast import score_uploads
from basketlens.operators import scenarios, uploads
from basketlens.operators.scoring import Predictor
from basketlens.schema import ORDER_TYPE_LABELS
from basketlens.sources.store import VersionedStore
from basketlens.sources.weights import ModelRevision
from basketlens.streaming.runner import make_idempotent_batch_writer, start

_SCENARIO_PREDICTIONS_SCHEMA = "scenario_id long, request_date date, label int"


def start_upload_forecast_stream(
    uploads_df: DataFrame,
    predictor: Predictor,
    output_path: str,
    trigger_interval: str | None = None,
    labels: Sequence[int] = ORDER_TYPE_LABELS,
) -> StreamingQuery:
    """Start a stream that maintains forecast order counts per upload date and order type.

    Each micro-batch atomically commits its rejected uploads, its predictions and the updated daily totals.
    """
    store = VersionedStore(uploads_df.sparkSession, output_path)

    def commit_batch(batch_df: DataFrame, tag: str) -> None:
        with store.new_version(tag) as version:
            scored_df = score_uploads(batch_df, predictor, version).withColumn(
                "upload_date", F.to_date("uploaded_at")
            )
            daily_counts_df = uploads.count_labels(
                scored_df, "upload_date", labels
            ).drop("total")
            if not store.is_empty():
                daily_counts_df = daily_counts_df.unionByName(store.read("forecast"))
            sum_exprs = [
                F.sum(name).alias(name) for name in ("n_shoppers", "n_uploads")
            ]
            version.write(
                "forecast",
                daily_counts_df.groupBy("upload_date", "label").agg(*sum_exprs),
            )

    return start(
        store.spark,
        uploads_df.writeStream.foreachBatch(
            make_idempotent_batch_writer(store, commit_batch)
        ),
        output_path,
        trigger_interval,
    )


def read_upload_forecast(spark: SparkSession, output_path: str) -> DataFrame:
    return VersionedStore(spark, output_path).read("forecast")


def read_rejected_uploads(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the rejected uploads from all micro-batches, with their rejection reasons."""
    return spark.read.parquet(
        *(
            version.path("refused")
            for version in VersionedStore(spark, output_path).versions()
        )
    )


def answer_scenarios(
    requests_df: DataFrame,
    loadings: np.ndarray,
    classifier: ModelRevision,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends one prediction per scenario, dropping duplicate requests however late they arrive."""
    predictions_df = (
        scenarios.predict_scenario_labels(requests_df, loadings, classifier)
        .select("scenario_id", F.to_date("requested_at").alias("request_date"), "label")
        .mapInArrow(_deduplicate_batches, _SCENARIO_PREDICTIONS_SCHEMA)
        .dropDuplicates(["scenario_id"])
    )
    writer = predictions_df.writeStream.format("parquet").option(
        "path", f"{output_path}/answers"
    )
    return start(requests_df.sparkSession, writer, output_path, trigger_interval)


def read_scenario_predictions(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(_SCENARIO_PREDICTIONS_SCHEMA).parquet(
        f"{output_path}/answers"
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch so retries aren't all shuffled. Streaming deduplication has no map-side step."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
