"""The serving table: one row per order type, which applications look up to explain a prediction."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.jobs.ingest import read_description_files
from basketlens.operators import descriptions, order_types
from basketlens.sources.csv_files import read_csv, write_csv
from basketlens.sources.store import VersionedStore, Version
from basketlens.sources.weights import load_latest_revision

logger = logging.getLogger(__name__)


class ServingTable:
    """Versioned table of each order type's summary, ``description`` and the ``edit_id`` that set the description."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = VersionedStore(spark, root)

    def publish(self, summary: DataFrame) -> None:
        """Create or overwrite the table, staging the rows in a CSV file that is kept as a human-readable copy.

        Descriptions are reset to null, because reclustering changes what the labels mean.
        """
        null_columns = {
            "description": F.lit(None).cast("string"),
            "edit_id": F.lit(None).cast("long"),
        }
        with self.store.new_version() as version:
            csv_path = version.path("order_types.csv")
            write_csv(summary.repartition(1).sortWithinPartitions("label"), csv_path)
            version.write(
                "order_types",
                read_csv(version.spark, csv_path, summary.schema).withColumns(
                    null_columns
                ),
            )

    def describe(
        self, edits: DataFrame, labels: Sequence[int] | None = None
    ) -> DataFrame:
        """Apply the edits from all valid files in one commit, and return the rejected files with their reasons.

        ``labels`` lists the labels a file may reference and defaults to those in the table.
        """
        if labels is None:
            labels = [row.label for row in self.read().select("label").collect()]
        updated_df = descriptions.apply_edits(
            self.read(), descriptions.get_latest_edits(edits, labels)
        )
        with self.store.new_version() as version:
            version.write("order_types", updated_df)
            return _report_rejected_files(
                descriptions.find_rejected_files(edits, labels), version
            )

    def read(self, label: int | None = None) -> DataFrame:
        """Read the order types, optionally filtered to a single label."""
        df = self.store.read("order_types")
        return df if label is None else df.filter(F.col("label") == label)


def migrate_descriptions(
    baskets: DataFrame,
    weights: DataFrame,
    description_files: Sequence[str],
    output_path: str,
) -> DataFrame:
    """Match each order type in the latest centroid revision to one in the previous revision and copy its description.

    ``baskets`` holds the stored complete baskets, and the CSV files describe the old labels. The new labels
    overwrite the ``order_types`` table under ``output_path``, and rejected files are written to
    ``refused_files``. With fewer than two revisions, no labels are produced.
    """
    spark = baskets.sparkSession
    latest = load_latest_revision(weights, "centroids")
    previous = load_latest_revision(
        weights.filter(F.col("revision") < latest.number), "centroids"
    )
    edits = read_description_files(spark, description_files)
    texts = descriptions.get_latest_edits(edits, previous.components).selectExpr(
        "label AS old_label", "description"
    )
    old_df = (
        order_types.assign_clusters(baskets, previous)
        .withColumnRenamed("label", "old_label")
        .drop("distance")
    )
    matched_df = order_types.match_previous_labels(
        order_types.assign_clusters(old_df, latest)
    )
    with VersionedStore(spark, output_path).new_version() as version:
        _report_rejected_files(
            descriptions.find_rejected_files(edits, previous.components), version
        )
        migrated_df = matched_df.join(texts, "old_label", "left").select(
            *matched_df.columns, "description"
        )
        return version.write("order_types", migrated_df)


def _report_rejected_files(rejected_files: DataFrame, version: Version) -> DataFrame:
    rejected_df = version.write("refused_files", rejected_files)
    if n_rejected := rejected_df.count():
        logger.warning(
            "%d description files were refused; see %s",
            n_rejected,
            version.path("refused_files"),
        )
    return rejected_df
