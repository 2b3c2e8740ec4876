"""Next-order forecasts for uploaded profile files and for the grocer's own shoppers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.text import description_or_placeholder
from basketlens.learning.classifiers import NextOrderModel
from basketlens.operators import shoppers, uploads
from basketlens.operators.joins import join_dimension
from basketlens.operators.scoring import Predictor
from basketlens.schema import ORDER_TYPE_LABELS
from basketlens.sources.profile_files import read_profile_files
from basketlens.sources.scratch import scratch_tables
from basketlens.sources.store import VersionedStore, Version

logger = logging.getLogger(__name__)


def check_uploads(uploads_df: DataFrame, output_path: str) -> Version:
    """Validate uploads, committing all results to ``verdicts`` and rejections to ``refused``.

    The results include any missing columns.
    """
    with VersionedStore(uploads_df.sparkSession, output_path).new_version() as version:
        validation_results = version.write(
            "verdicts",
            uploads.summarize_upload_validation(uploads.parse_uploads(uploads_df)),
        )
        version.write("refused", uploads.filter_rejected_uploads(validation_results))
    return version


def score_uploads(
    uploads_df: DataFrame, predictor: Predictor, version: Version
) -> DataFrame:
    """Write and return ``predictions`` for valid uploads, and write rejected uploads to ``refused``.

    ``version`` must be open for writing.
    """
    with scratch_tables(uploads_df.sparkSession) as materialize:
        parsed = materialize(uploads.parse_uploads(uploads_df))
        version.write(
            "refused",
            uploads.summarize_upload_validation(
                parsed.filter(F.col("fault").isNotNull())
            ),
        )
        predictions = version.write(
            "predictions", uploads.predict(parsed, predictor, materialize)
        )
    if n_rescaled := predictions.filter("rescaled AND row_no = 1").count():
        logger.warning(
            "%d uploads weren't standardized and had to be rescaled by their own values",
            n_rescaled,
        )
    return predictions


def forecast_uploads(
    uploads_df: DataFrame,
    predictor: Predictor,
    descriptions: DataFrame,
    output_path: str,
    labels: Sequence[int] = ORDER_TYPE_LABELS,
) -> Version:
    """Score the uploads and commit a ``forecast`` of expected orders per upload and order type, with descriptions.

    ``descriptions`` must have ``label`` and ``description`` columns, like the serving table.
    """
    with VersionedStore(uploads_df.sparkSession, output_path).new_version() as version:
        counts = uploads.count_labels(
            score_uploads(uploads_df, predictor, version), "upload_id", labels
        )
        forecast_df = join_dimension(
            counts, descriptions.select("label", "description"), ["label"]
        )
        description = description_or_placeholder(F.col("description")).alias(
            "description"
        )
        version.write(
            "forecast",
            forecast_df.select(
                "upload_id", "label", "n_shoppers", "total", description
            ),
        )
    return version


def forecast_profile_files(
    input_path: str,
    predictor: Predictor,
    descriptions: DataFrame,
    output_path: str,
    labels: Sequence[int] = ORDER_TYPE_LABELS,
) -> Version:
    """Forecast orders for a CSV file of any size, or a directory of them, applying the upload rules to each.

    Commits ``forecast``, with one row per file and label, and ``refused``, with the rejected files and their
    missing columns. A rejected file gets zero counts and doesn't block the other files.
    """
    spark = descriptions.sparkSession
    file_names, lines = read_profile_files(spark, input_path)
    with scratch_tables(spark) as materialize, VersionedStore(
        spark, output_path
    ).new_version() as version:
        parts = materialize(uploads.validate_part_headers(file_names, lines))
        parsed = materialize(uploads.parse_parts(lines, parts).drop("user_ref"))
        validation_results = materialize(
            uploads.summarize_file_validation(parts, parsed)
        )
        version.write(
            "refused",
            uploads.filter_rejected_uploads(validation_results).drop("rescaled"),
        )

        valid_lines = join_dimension(
            parsed,
            materialize(uploads.compute_file_scaling_stats(parsed, validation_results)),
            ["file_name"],
            "inner",
        )
        counts = (
            uploads.predict_line_labels(valid_lines, ["file_name"], predictor)
            .groupBy("file_name", "label")
            .count()
        )
        dense_counts = validation_results.withColumn(
            "label", F.explode(F.lit(list(labels)))
        ).join(counts, ["file_name", "label"], "left")
        forecast_df = join_dimension(
            dense_counts, descriptions.select("label", "description"), ["label"]
        ).select(
            "file_name",
            "label",
            "status",
            "rescaled",
            F.zeroifnull("count").alias("n_shoppers"),
            F.zeroifnull(F.sum("count").over(Window.partitionBy("file_name"))).alias(
                "total"
            ),
            description_or_placeholder(F.col("description")).alias("description"),
        )
        version.write("forecast", forecast_df)
        n_rejected = uploads.filter_rejected_uploads(validation_results).count()
        n_rescaled = validation_results.filter("rescaled").count()
    if n_rejected:
        logger.warning(
            "%d files were refused; see %s", n_rejected, version.path("refused")
        )
    if n_rescaled:
        logger.warning(
            "%d files weren't standardized and had to be rescaled by their own values",
            n_rescaled,
        )
    return version


def forecast_next_orders(
    profiles: DataFrame, orders: DataFrame, model: NextOrderModel, output_path: str
) -> DataFrame:
    """Commit ``predictions`` for users whose next order is in the 'test' set and has no order lines yet."""
    test_users = orders.filter("eval_set = 'test'").select("user_id").distinct()
    predictions = model.predict(
        shoppers.filter_scorable_profiles(profiles.join(test_users, "user_id"))
    )
    labels = predictions.selectExpr("user_id", "prediction AS label")
    return VersionedStore(profiles.sparkSession, output_path).replace(
        "predictions", labels
    )
