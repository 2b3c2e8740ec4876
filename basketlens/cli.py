"""Run the jobs from a shell or a scheduler.

All commands share one workspace directory, and each reads the output that earlier commands committed there.
"""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from basketlens.jobs import export, features, ingest, training, trials
from basketlens.jobs.end_to_end import STAGES, ForecastPipeline
from basketlens.jobs.workspace import Workspace
from basketlens.session import build_session
from basketlens.settings import Settings, parse_clustering_runs
from basketlens.sources.jdbc import OrderTypeDatabase
from basketlens.sources.tables import SalesTables, read_table


def _run_pipeline(
    workspace: Workspace, options: argparse.Namespace
) -> DataFrame | None:
    """Run the pipeline from raw CSV files to a forecast, resuming after the last completed stage."""
    taxonomy = ingest.read_taxonomy(workspace.spark, options.taxonomy)
    pipeline = ForecastPipeline(workspace, options.delivery, taxonomy)
    pipeline.run(options.stage)
    return pipeline.summary() if pipeline.finished_stages() == STAGES else None


def _features(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Build baskets, order types, shopper profiles and factors from Parquet tables, and publish the order types."""
    sales = SalesTables.read(workspace.spark, options.tables)
    feature_version = features.generate_features(
        sales, workspace.features.root, workspace.settings.features
    )
    workspace.serving.publish(feature_version.read("order_types"))
    return feature_version.read("report")


def _restore_features(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Import externally generated shopper and factor CSV files."""
    restored_version = ingest.restore_feature_files(
        workspace.spark, options.shoppers, options.factors, workspace.features.root
    )
    return ingest.profile_restored_features(restored_version)


def _export_features(workspace: Workspace, options: argparse.Namespace) -> None:
    """Export the feature tables as CSV files to a new directory."""
    export.write_feature_files(workspace.features.latest(), options.folder)


def _publish(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Overwrite the serving table with an externally generated CSV summary of order types."""
    summary = ingest.read_order_types(
        workspace.spark, options.file, workspace.settings.features.summary
    )
    workspace.serving.publish(summary)
    return workspace.serving.read()


def _update_descriptions(
    workspace: Workspace, options: argparse.Namespace
) -> DataFrame:
    """Atomically update order type descriptions from a CSV file of labels and descriptions with a header row."""
    edits = ingest.read_description_files(workspace.spark, [options.file])
    if rejection := workspace.serving.describe(edits).first():
        raise SystemExit(
            f"{options.file} was refused: {rejection.reason} in record {rejection.edit_id}"
        )
    return workspace.serving.read().select("label", "description")


def _copy_to_database(workspace: Workspace, options: argparse.Namespace) -> None:
    """Copy the serving table into a SQL database."""
    properties = (
        tomllib.loads(Path(options.properties).read_text())
        if options.properties
        else {}
    )
    OrderTypeDatabase(options.url, properties=properties).write(
        workspace.serving.read().drop("edit_id")
    )


def _train(workspace: Workspace, options: argparse.Namespace) -> None:
    """Train, evaluate and save a next-order model on the workspace's shopper profiles."""
    training.train(
        workspace.features.read("shoppers"), workspace.root, workspace.settings.training
    )


def _forecast(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Forecast orders for every uploaded profile file using the latest model."""
    uploads_df = read_table(workspace.spark, options.tables, "profile_uploads")
    return workspace.forecast_uploads(uploads_df).read("forecast")


def _forecast_files(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Forecast orders for CSV profile files of any size using the latest model."""
    return workspace.forecast_files(options.path).read("forecast")


def _run_clustering_experiments(
    workspace: Workspace, options: argparse.Namespace
) -> DataFrame:
    """Cluster the baskets with alternative settings, and report each run's agreement with the current order types."""
    runs = parse_clustering_runs(Path(options.runs).read_text())
    labelled_baskets = workspace.features.read("baskets")
    return trials.compare_clusterings(
        labelled_baskets, runs, workspace.store("trials").root
    ).read("report")


def _predict_scenarios(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Predict the order type for every what-if request using the latest model and factors."""
    return workspace.answer_scenarios(
        read_table(workspace.spark, options.tables, "scenario_requests")
    )


_TABLES_ARGUMENT = {"tables": "folder of <table>.parquet"}
_COMMANDS = {
    "run": (
        _run_pipeline,
        {
            "delivery": "folder of the six raw CSV files",
            "taxonomy": "YAML or JSON file that lists the aisle names of each food category",
            "--stage": f"run only this one of {', '.join(STAGES)}",
        },
    ),
    "features": (_features, _TABLES_ARGUMENT),
    "restore": (
        _restore_features,
        {"shoppers": "CSV of shopper profiles", "factors": "CSV of factor loadings"},
    ),
    "export": (_export_features, {"folder": "where to write the files"}),
    "publish": (_publish, {"file": "CSV of order types"}),
    "describe": (_update_descriptions, {"file": "CSV of descriptions"}),
    "copy-to-database": (
        _copy_to_database,
        {
            "url": "JDBC URL",
            "--properties": "TOML file of connection properties, such as user and password",
        },
    ),
    "train": (_train, {}),
    "forecast": (_forecast, _TABLES_ARGUMENT),
    "forecast-files": (
        _forecast_files,
        {"path": "CSV file of shopper profiles, or a folder of such files"},
    ),
    "what-if": (_predict_scenarios, _TABLES_ARGUMENT),
    "try-clusterings": (
        _run_clustering_experiments,
        {"runs": "TOML file with a table of clustering settings per run"},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketlens", description=__doc__)
    parser.add_argument("workspace", help="folder or URI that holds all outputs")
    parser.add_argument(
        "--settings", help="TOML file that overrides the default settings"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument, help_text in arguments.items():
            subparser.add_argument(argument, help=help_text)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    settings = (
        Settings.from_toml(Path(options.settings).read_text())
        if options.settings
        else Settings()
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketlens").setLevel(logging.INFO)
    try:
        result = options.action(
            Workspace(build_session(), options.workspace, settings), options
        )
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error
    if result is not None:
        result.show(truncate=60)
