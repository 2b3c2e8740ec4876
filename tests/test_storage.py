"""Tests for versioned storage, keyed tables, temporary tables and saved model weights."""

import os
import shutil
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from basketlens.sources import scratch
from basketlens.sources import store as store_module
from basketlens.sources.files import StoragePath, ManagedFolder
from basketlens.sources.jdbc import OrderTypeDatabase
from basketlens.sources.small import collect_at_most, create_small_dataframe
from basketlens.sources.store import VersionedStore
from basketlens.sources.upserts import KeyedTable
from basketlens.sources.weights import (
    MAX_COMPONENTS_CONF_KEY,
    load_revisions,
    load_latest_revision,
)
from basketlens.streaming.runner import make_idempotent_batch_writer
from tests.support import collect_sorted_tuples, table


def test_read_returns_only_latest_committed_version(spark, output):
    store = VersionedStore(spark, output)
    with pytest.raises(FileNotFoundError):
        store.latest()
    store.replace("numbers", spark.range(1))
    store.replace("numbers", spark.range(2), tag="2025/03=a b")
    with pytest.raises(KeyboardInterrupt), store.new_version("stopped") as version:
        version.write("numbers", spark.range(3))
        raise KeyboardInterrupt
    assert store.read("numbers").count() == 2
    assert store.has_applied("2025/03=a b") and not store.has_applied("stopped")
    assert store.versions()[0].read("numbers").count() == 1


def test_commit_fails_on_concurrent_write_conflict(spark, output):
    store = VersionedStore(spark, output)
    with pytest.raises(RuntimeError, match="Another run"), store.new_version("slow"):
        store.replace("numbers", spark.range(1), tag="fast")
    assert [version.tag for version in store.versions()] == ["fast"]


def test_upsert_keeps_latest_row_without_rewriting_base_layer(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "GRACE_COMMITS", 1)
    previous_run_table = KeyedTable(VersionedStore(spark, output), "key")
    expected = dict.fromkeys(range(3), "first")
    previous_run_table.upsert(
        create_small_dataframe(spark, expected.items(), "key int, value string"),
        tag="first",
    )
    keyed_table = KeyedTable(VersionedStore(spark, output), "key")
    small_batches = [
        {step: "new", 0: f"changed {step}", step // 2 + 1: None} for step in range(5)
    ]
    for step, changes in enumerate(
        [dict.fromkeys(range(2, 100), "bulk"), *small_batches, {}]
    ):
        keyed_table.upsert(
            create_small_dataframe(spark, changes.items(), "key int, value string"),
            tag=str(step),
        )
        expected |= changes
        assert collect_sorted_tuples(keyed_table.read()) == sorted(expected.items())
        layers = keyed_table.layers(keyed_table.store.latest())
        assert (
            layers[0] == {"version": 2, "table": "folded", "n_rows": 100}
            and len(layers) <= 3
        )
    assert [
        version.number
        for version in keyed_table.store.versions()
        if version.has("changes")
    ] == [1, 2, 7, 8]


def test_file_calls_per_batch_do_not_grow_with_commit_history(spark, tmp_path):
    def count_calls_per_batch(n_prior_commits):
        root = tmp_path / str(n_prior_commits)
        KeyedTable(VersionedStore(spark, str(root)), "id").upsert(
            spark.range(100), "first"
        )
        for number in range(2, n_prior_commits + 1):
            shutil.copyfile(
                root / "_commits" / "000001", root / "_commits" / f"{number:06d}"
            )
        store = VersionedStore(spark, str(root))
        sink = make_idempotent_batch_writer(store, KeyedTable(store, "id").upsert)
        call_counts = []
        for batch_id in range(2):
            with mock.patch.object(
                StoragePath, "__init__", autospec=True, side_effect=StoragePath.__init__
            ) as spy:
                sink(spark.range(3), batch_id)
            call_counts.append(spy.call_count)
        assert store.latest().number == n_prior_commits + 2
        return call_counts

    (_, baseline_calls), (restart_calls, steady_state_calls) = count_calls_per_batch(
        1
    ), count_calls_per_batch(10_000)
    assert steady_state_calls == baseline_calls and restart_calls < baseline_calls + 30


def test_temporary_table_is_written_to_checkpoint_folder_and_cleaned_up(spark):
    with scratch.temporary_table(spark.range(3)) as temp_df:
        file_path = temp_df.inputFiles()[0].removeprefix("file:")
        assert scratch.get_checkpoint_folder(spark).removeprefix(
            "file:"
        ) in file_path and os.path.exists(file_path)
    assert not os.path.exists(file_path)


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(cluster_session)


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 4 things"):
        collect_at_most(spark.range(5), 4, "things")


def test_latest_revision_includes_components_without_valid_weights(spark):
    rows = [
        ("centroids", 1, 1, "reordered", 9.0),
        ("centroids", 2, 8, "organic", 2.0),
        ("centroids", 2, 8, "reordered", float("nan")),
        ("centroids", 2, 3, "unheard of", 1.0),
        ("classifier", 5, 1, "reordered", 1.0),
    ]
    latest_revision = load_latest_revision(
        table(spark, "model_weights", rows), "centroids"
    )
    assert (latest_revision.number, latest_revision.components) == (2, (3, 8))
    assert latest_revision.matrix.tolist() == [[0] * 12, [0, 2] + [0] * 10]


def test_load_revisions_enforces_max_components_config(spark):
    session = spark.newSession()
    weights_df = table(
        session,
        "model_weights",
        [("centroids", revision, 1, "veg", 1.0) for revision in range(3)],
    )
    assert len(load_revisions(weights_df, "centroids")) == 3
    session.conf.set(MAX_COMPONENTS_CONF_KEY, "2")
    with pytest.raises(ValueError, match=MAX_COMPONENTS_CONF_KEY):
        load_revisions(weights_df, "centroids")


def test_jdbc_overwrite_truncates_table_instead_of_dropping_it(spark):
    # The URL and user are dummy values; no database connection is made.
    database = OrderTypeDatabase(
        "jdbc:example://nowhere/shop", properties={"user": "nobody"}
    )
    order_types_df = create_small_dataframe(
        spark, [(1, "greens"), (2, None)], "label int, description string"
    )
    with mock.patch.object(DataFrameWriter, "jdbc", autospec=True) as mock_write:
        database.write(order_types_df)
        database.write(order_types_df, append=True)
    assert [call.args[2:4] for call in mock_write.mock_calls] == [
        ("ordertypes", "overwrite"),
        ("ordertypes", "append"),
    ]
    assert (
        mock_write.call_args.args[4].items()
        >= {"truncate": "true", "user": "nobody"}.items()
    )
    with mock.patch.object(
        DataFrameReader, "jdbc", autospec=True, return_value=order_types_df
    ):
        assert collect_sorted_tuples(database.read(spark, label=1)) == [(1, "greens")]
