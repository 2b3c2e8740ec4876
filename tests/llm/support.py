"""Helpers for building test corpora and reading the sample data. All texts defined here are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from basketlens.sources.small import create_small_dataframe

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "bin count features fingerprint fold hash host item keep key label lines log_weight n_salts node path "
    "piece position probability range removed row salt spans stack start sure term unwanted_id value words"
).split()


def random_text(seed, n_words, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


LONG_TEXT = "\n".join(random_text(line, 12) for line in range(15_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\n"),
    (4, LONG_TEXT),
    (5, "The same row twice"),
    (5, "The same row twice"),
    (6, "One id, first text"),
    (6, "One id, second text"),
    (-7, "Straße İstanbul 🌶\x00\ufeff"),
    (None, "A row without an id"),
]
# Expected texts after dropping null ids and deduplicating EDGE_CASE_ROWS by doc_id.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_documents_df(spark, rows):
    return create_small_dataframe(
        spark,
        rows.items() if isinstance(rows, dict) else rows,
        "doc_id long, text string",
    )


def with_colliding_columns(df):
    return df.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES})


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_sample_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }


def collect_by_doc_id(df, *columns):
    """Map each doc_id to its column value, or to a tuple for multiple columns. Assert that doc_id is unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
