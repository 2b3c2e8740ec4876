"""End-to-end CLI tests that run commands in sequence in one workspace, as an operator would."""

import json

import pytest

from basketlens.cli import main
from basketlens.jobs.workspace import Workspace
from basketlens.plans import scoring
from basketlens.settings import Settings
from basketlens.sources.tables import read_table
from tests.support import collect_sorted_tuples, sql_to_pandas, write_raw_csv_files

SETTINGS_TOML = """
[features.clustering]
method = "kmeans"
k = 3

[features.baskets]
size_limits = [2, 4, 7, 500]

[training]
family = "random_forest"
forest.n_trees = 5
"""


def test_settings_override_only_specified_keys():
    settings = Settings.from_toml(SETTINGS_TOML)
    assert settings.features.baskets.size_limits == (2, 4, 7, 500)
    assert (settings.training.forest.n_trees, settings.training.forest.max_depth) == (
        5,
        30,
    )


@pytest.mark.parametrize(
    "text",
    [
        "training.famly = 'logistic'",
        "training.test_share = 1.5",
        "features.baskets.size_limits = [5, 3]",
        "features.clustering.columns = ['veg', 'eval_set']",
        "features.factors.columns = []",
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)


def test_cli_workflow_end_to_end(spark, small_dir, tmp_path, output):
    settings_path = tmp_path / "settings.toml"
    descriptions_path = tmp_path / "descriptions.csv"
    settings_path.write_text(SETTINGS_TOML)
    workspace = Workspace(spark, output)

    def run_cli(*args):
        main(["--settings", str(settings_path), output, *map(str, args)])

    run_cli("features", small_dir)
    descriptions_path.write_text("label,desc\n1,lost\n4,no such type\n")
    with pytest.raises(SystemExit, match="unknown_label in record 2"):
        run_cli("describe", descriptions_path)
    descriptions_path.write_text('label,desc\n1,draft\n2,"quick, small"\n1,weekly\n')
    run_cli("describe", descriptions_path)
    run_cli("train")
    run_cli("forecast", small_dir)
    run_cli("what-if", small_dir)

    expected_descriptions = {
        (1, "weekly"),
        (2, "quick, small"),
        (3, "No description available yet"),
    }
    forecast_df = workspace.store("uploads").read("forecast")
    assert (
        set(collect_sorted_tuples(forecast_df, "label", "description"))
        == expected_descriptions
    )
    assert forecast_df.toPandas().n_shoppers.sum() == len(
        sql_to_pandas(small_dir, "upload_predictions", "upload_id")
    )
    answers = collect_sorted_tuples(
        workspace.store("scenarios").read("answers"), "label", "description"
    )
    assert len(answers) == len(
        sql_to_pandas(small_dir, "scenario_answers", "scenario_id")
    )
    assert set(answers) == expected_descriptions

    predictions_df = scoring.scenario_predictions(
        spark, small_dir, serving=workspace.serving.store.root
    )
    assert (
        set(collect_sorted_tuples(predictions_df.dropna(), "label", "description"))
        == expected_descriptions
    )

    (tmp_path / "runs.toml").write_text("same = { method = 'kmeans', k = 3 }")
    run_cli("try-clusterings", tmp_path / "runs.toml")
    assert collect_sorted_tuples(
        workspace.store("trials").read("report"), "run_name", "agreement"
    ) == [("same", pytest.approx(1))]

    original_version = workspace.features.latest()
    run_cli("export", tmp_path / "files")
    run_cli("forecast-files", tmp_path / "files" / "shoppers.csv")
    totals = collect_sorted_tuples(
        workspace.store("profile_files").read("forecast"), "status", "total"
    )
    assert totals == [("accepted", original_version.read("shoppers").count())] * 3
    run_cli(
        "restore",
        tmp_path / "files" / "shoppers.csv",
        tmp_path / "files" / "factors.csv",
    )
    restored_version = workspace.features.latest()
    assert restored_version.number > original_version.number
    for name in ("shoppers", "factors"):
        assert collect_sorted_tuples(
            restored_version.read(name)
        ) == collect_sorted_tuples(original_version.read(name))
    run_cli("publish", tmp_path / "files" / "order_types.csv")
    assert collect_sorted_tuples(workspace.serving.read()) == [
        (*row, None, None)
        for row in collect_sorted_tuples(original_version.read("order_types"))
    ]


def test_stage_option_runs_only_that_stage(spark, small_dir, tmp_path, output):
    taxonomy_path = tmp_path / "taxonomy.json"
    taxonomy_path.write_text(
        json.dumps(dict(read_table(spark, small_dir, "aisle_categories").collect()))
    )
    main(
        [
            output,
            "run",
            write_raw_csv_files(spark, small_dir, tmp_path),
            str(taxonomy_path),
            "--stage",
            "load",
        ]
    )
    workspace = Workspace(spark, output)
    assert workspace.store("raw").versions() and not workspace.features.versions()
