"""Test that each stream matches its batch result despite restarts, replays and late or duplicate rows."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketlens.operators.scoring import make_predictor
from basketlens.plans.inputs import load_latest_model
from basketlens.sources.tables import CatalogueTables, read_table
from basketlens.sources.weights import load_latest_loadings
from basketlens.streaming import predictions, sales
from basketlens.streaming.runner import read_folder_stream
from tests.support import collect_sorted_tuples, assert_matches_sql, sql_to_pandas

ORDER_LINE_TABLES = ("order_products_prior", "order_products_train")


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, output):
    """Return a function that streams tables as three files of randomly ordered rows.

    It simulates a crash after the second batch is written by deleting that batch's checkpoint commit.
    """

    def run_stream(table_names, start_query):
        rows = pa.concat_tables(
            pq.read_table(f"{awkward_dir}/{name}.parquet") for name in table_names
        )
        shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for file_index in range(3):
            pq.write_table(
                rows.take(shuffled_indices[file_index::3]),
                input_dir / f"{file_index}.parquet",
            )
            if file_index:
                start_query(
                    read_folder_stream(
                        spark, str(input_dir), table_names[0], files_per_batch=1
                    )
                ).awaitTermination()
            if file_index == 1:
                for commit_file in Path(output, "checkpoint", "commits").glob("*1*"):
                    commit_file.unlink()

    return run_stream


def test_popular_products(spark, awkward_dir, output, feed):
    products_df = read_table(spark, awkward_dir, "products")
    feed(
        ORDER_LINE_TABLES,
        lambda lines_df: sales.start_popular_products_stream(
            lines_df, products_df, output
        ),
    )
    assert_matches_sql(
        sales.read_popular_products(spark, output), awkward_dir, "popular_products"
    )


@pytest.mark.parametrize("large_catalogue", [False, True])
def test_basket_composition(spark, awkward_dir, output, feed, request, large_catalogue):
    if large_catalogue:
        request.getfixturevalue("tiny_limits")
    feed(
        ORDER_LINE_TABLES,
        lambda lines_df: sales.start_baskets_stream(
            lines_df, CatalogueTables.read(spark, awkward_dir), output
        ),
    )
    assert_matches_sql(
        sales.read_baskets(spark, output), awkward_dir, "basket_composition"
    )


def test_upload_forecast_is_independent_of_session_time_zone(
    spark, awkward_dir, output, feed, with_options
):
    with_options({"spark.sql.session.timeZone": "Pacific/Auckland"})
    classifier = make_predictor(load_latest_model(spark, awkward_dir, "classifier"))
    feed(
        ["profile_uploads"],
        lambda uploads_df: predictions.start_upload_forecast_stream(
            uploads_df, classifier, output
        ),
    )
    assert_matches_sql(
        predictions.read_upload_forecast(spark, output),
        awkward_dir,
        "daily_upload_forecast",
    )

    expected_status = sql_to_pandas(awkward_dir, "upload_verdicts", "upload_id").status
    rejected_uploads = collect_sorted_tuples(
        predictions.read_rejected_uploads(spark, output), "upload_id", "status"
    )
    assert rejected_uploads == list(
        expected_status[expected_status != "accepted"].items()
    )


def test_scenario_predictions_are_written_exactly_once(
    spark, awkward_dir, output, feed
):
    loadings = load_latest_loadings(read_table(spark, awkward_dir, "model_weights"))
    classifier = load_latest_model(spark, awkward_dir, "classifier")
    feed(
        ["scenario_requests"],
        lambda requests_df: predictions.answer_scenarios(
            requests_df, loadings, classifier, output
        ),
    )
    assert_matches_sql(
        predictions.read_scenario_predictions(spark, output),
        awkward_dir,
        "scenario_answers",
    )
