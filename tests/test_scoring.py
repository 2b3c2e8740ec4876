"""Test that a trained model scores uploads and scenarios the same as its weights do when saved to a table."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from basketlens.plans import factors, scoring
from basketlens.plans.inputs import load_panel
from basketlens.plans.sql import load_statement
from basketlens.schema import TABLE_SCHEMAS
from tests.support import table


def make_data_dir_with_weights(data_dir, target_dir, weights_df):
    for name in TABLE_SCHEMAS:
        shutil.copyfile(f"{data_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    pq.write_table(weights_df.toArrow(), target_dir / "model_weights.parquet")
    return str(target_dir)


@pytest.mark.parametrize(
    "query",
    [
        scoring.predict_panel,
        scoring.classification_metrics,
        scoring.predict_uploads,
        scoring.scenario_predictions,
    ],
)
def test_returns_no_predictions_without_saved_models(
    spark, awkward_dir, tmp_path, query
):
    assert query(
        spark,
        make_data_dir_with_weights(
            awkward_dir, tmp_path, table(spark, "model_weights", [])
        ),
    ).isEmpty()
