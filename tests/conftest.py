"""Shared fixtures: a local Spark session and the sample data directories under TEST_DATA_DIR."""

import os

import pytest

from basketlens.operators import joins
from basketlens.session import build_session
from tests.awkward_tables import generate_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_limits(monkeypatch):
    """Disable broadcast joins and lower the hot-key threshold so small tables exercise the large-table code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)


@pytest.fixture
def with_options(spark):
    """Override Spark config options for one test and restore them on teardown."""
    original_conf = {}

    def set_options(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        spark.conf.set(name, value)
