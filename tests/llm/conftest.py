"""Fixtures for the text operator tests. All texts are synthetic."""

import re

import pytest

from basketlens.sources import scratch
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, with_colliding_columns


@pytest.fixture
def odd_docs(spark):
    """Return documents with null ids and texts, empty and very long texts, duplicate rows and ids, and colliding column names."""
    return with_colliding_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture
def built_in_only(monkeypatch, capsys):
    """Return a function that asserts a query plan has no Python UDFs, Cartesian products or nested loop joins.

    The same check runs on every intermediate DataFrame written to scratch storage.
    """
    original_write = scratch.write_and_read

    def check_plan(df):
        df.explain()
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
        )
        return df

    monkeypatch.setattr(
        scratch, "write_and_read", lambda df, path: original_write(check_plan(df), path)
    )
    return check_plan
