"""Test job outputs, including after reruns and interruptions."""

import logging
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from basketlens.functions.text import format_percentage, format_time_of_week
from basketlens.jobs import forecast
from basketlens.jobs.affinities import AffinityTable
from basketlens.jobs.end_to_end import STAGES
from basketlens.jobs.quarantine import quarantine_orders
from basketlens.jobs.serving import ServingTable
from basketlens.plans import scoring, shoppers
from basketlens.sources.files import StoragePath
from basketlens.sources.small import create_small_dataframe
from basketlens.sources.store import VersionedStore
from basketlens.sources.tables import SalesTables, read_table
from tests.support import (
    collect_sorted_tuples,
    assert_matches_sql,
    sql_to_pandas,
    table,
)


def simulate_crash_before_commit():
    return mock.patch.object(StoragePath, "create", side_effect=KeyboardInterrupt)


def test_description_edits_update_only_targeted_fields(spark, output):
    serving = ServingTable(spark, output)
    summary_df = create_small_dataframe(
        spark, [(1, 1 / 3), (2, 0.5), (3, 0.0)], "label int, veg double"
    )
    serving.publish(summary_df)
    serving.publish(summary_df)
    serving.describe(
        table(spark, "description_edits", [(1, 1, 1, "greens"), (2, 1, 2, "mixed")])
    )
    new_edits_df = table(
        spark,
        "description_edits",
        [(3, 2, 2, None), (4, 3, 1, "lost"), (5, 3, 9, "unknown")],
    )
    with pytest.raises(KeyboardInterrupt), simulate_crash_before_commit():
        serving.describe(new_edits_df)
    assert collect_sorted_tuples(serving.read(label=2)) == [(2, 0.5, "mixed", 2)]
    for _ in range(2):
        assert collect_sorted_tuples(serving.describe(new_edits_df)) == [
            (3, 5, "unknown_label")
        ]
        assert collect_sorted_tuples(serving.read()) == [
            (1, 1 / 3, "greens", 1),
            (2, 0.5, None, 3),
            (3, 0, None, None),
        ]


def test_formats_percentage_and_time_of_week(spark):
    expected = [
        (-0.0001, -1, "0.0%", None),
        (0.0625, 0, "6.2%", "9:00 on Sunday"),
        (0.1875, 6, "18.8%", "9:00 on Saturday"),
        (1.0, 7, "100.0%", None),
    ]
    input_df = create_small_dataframe(
        spark, [row[:2] for row in expected], "share double, weekday int"
    )
    formatted_df = input_df.select(
        "*",
        format_percentage(F.col("share")),
        format_time_of_week(F.col("weekday"), F.lit(9)),
    )
    assert collect_sorted_tuples(formatted_df) == expected


def test_interrupted_merge_is_retryable_and_idempotent(spark, awkward_dir, output):
    sales = SalesTables.read(spark, awkward_dir)
    affinities = AffinityTable(spark, output)
    first_batch, second_batch = (
        replace(sales, lines=read_table(spark, awkward_dir, f"order_products_{name}"))
        for name in ("prior", "train")
    )
    affinities.merge("march", first_batch)
    rows_before = collect_sorted_tuples(affinities.read())
    with pytest.raises(KeyboardInterrupt), simulate_crash_before_commit():
        affinities.merge("april", second_batch)
    assert collect_sorted_tuples(affinities.read()) == rows_before
    assert affinities.merge("april", second_batch)
    assert not affinities.merge("april", second_batch) and not affinities.merge(
        "march", first_batch
    )
    assert_matches_sql(affinities.read(), awkward_dir, "running_affinities")


def test_each_batch_of_the_same_tables_is_merged_once(
    spark, awkward_dir, small_dir, output
):
    def merge_and_count_lines(data_dir):
        return (
            shoppers.merge_latest_orders(spark, data_dir, output)
            .agg(F.sum("n_lines"))
            .first()[0]
        )

    first_count, second_count = (
        sql_to_pandas(data_dir, "running_affinities", "user_id").n_lines.sum()
        for data_dir in (awkward_dir, small_dir)
    )
    assert [
        merge_and_count_lines(awkward_dir),
        merge_and_count_lines(small_dir),
        merge_and_count_lines(awkward_dir),
    ] == [first_count, first_count + second_count, first_count + second_count]


def test_every_order_is_either_valid_or_quarantined(spark, awkward_dir, output):
    orders_df = read_table(spark, awkward_dir, "grocery_orders")
    quarantine_orders(orders_df, output)
    valid_ids, quarantined_ids = (
        collect_sorted_tuples(
            VersionedStore(spark, output).read(f"orders/verdict={verdict}"), "order_id"
        )
        for verdict in ("sound", "offending")
    )
    assert sorted(valid_ids + quarantined_ids) == collect_sorted_tuples(
        orders_df, "order_id"
    )
    assert quarantined_ids == list(
        zip(sql_to_pandas(awkward_dir, "broken_order_rules", "order_id").index.unique())
    )


def test_rejected_uploads_report_missing_columns(spark, awkward_dir, output):
    version = forecast.check_uploads(
        read_table(spark, awkward_dir, "profile_uploads"), output
    )
    incomplete_df = version.read("refused").where(
        "status = 'bad_columns' AND size(missing_columns) > 0"
    )
    assert collect_sorted_tuples(incomplete_df, "missing_columns") == [(["n_dow_0"],)]


def test_forecast_quarantines_rejected_uploads_and_warns_if_unstandardized(
    spark, awkward_dir, output, caplog
):
    with caplog.at_level(logging.WARNING):
        scoring.forecast_uploads(spark, awkward_dir, output)
    status = sql_to_pandas(awkward_dir, "upload_verdicts", "upload_id").status
    rejected_rows = collect_sorted_tuples(
        VersionedStore(spark, output).read("refused"), "upload_id", "status"
    )
    assert rejected_rows == list(status[status != "accepted"].items())
    assert "5 uploads weren't standardized" in caplog.text
