"""Helpers for building small DataFrames and comparing Spark results with DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from basketlens.jobs.ingest import DELIVERY_FILES
from basketlens.plans.sql import load_statement
from basketlens.schema import TABLE_SCHEMAS
from basketlens.sources.csv_files import write_csv
from basketlens.sources.small import create_small_dataframe
from basketlens.sources.tables import read_table


def table(spark, name, rows):
    """Create a DataFrame from rows using the schema of the named input table."""
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS[name])


def collect_sorted_tuples(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and floating-point error."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        arrow_table.sort_by([(name, "ascending") for name in exact_columns])
        for arrow_table in (actual, expected)
    )
    for name in actual.column_names:
        if name in exact_columns:
            assert actual[name].equals(expected[name]), name
        else:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )


def assert_matches_sql(df, data_dir, statement_name):
    assert_same_rows(df.toArrow(), run_sql(data_dir, load_statement(statement_name)))


def sql_to_pandas(data_dir, statement_name, key):
    """Run the named SQL statement and return a pandas DataFrame indexed and sorted by key."""
    return (
        run_sql(data_dir, load_statement(statement_name))
        .to_pandas()
        .set_index(key)
        .sort_index()
    )


def to_indexed_pandas(df, key):
    return df.toPandas().set_index(key).sort_index()


def make_points_df(spark, points, key="order_id"):
    """Convert a matrix to a DataFrame with a key column. Return the DataFrame and its feature column names."""
    feature_columns = [f"x{axis}" for axis in range(points.shape[1])]
    schema = ", ".join(
        [f"{key} long", *(f"{column} double" for column in feature_columns)]
    )
    return (
        create_small_dataframe(
            spark,
            [(row_id, *row) for row_id, row in enumerate(points.tolist())],
            schema,
        ),
        feature_columns,
    )


def write_raw_csv_files(spark, data_dir, output_dir):
    """Write the raw tables as CSV files for ingestion and return their directory."""
    for table_name, file_name in DELIVERY_FILES.items():
        write_csv(
            read_table(spark, data_dir, table_name),
            f"{output_dir}/delivery/{file_name}",
        )
    return f"{output_dir}/delivery"
