"""Corpus table access and the document id handling shared by all operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.expressions import uniform_from_key
from basketlens.operators.joins import broadcast_if_small
from basketlens.sources.scratch import materialize


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, where ``name`` is documents, labels, pages, conversations or benchmark."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping all columns.

    Rows with a null id are dropped because nothing can reference them. Among rows that share an id,
    the one with the lexicographically greatest text is kept. The ids are checked first, so the texts
    are shuffled only if there are duplicates.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    return (
        docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), F.struct("text")).alias("row"))
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving the column order."""
    excluded_ids = excluded_docs.select(F.col("doc_id").alias("unwanted_id"))
    return docs.join(
        broadcast_if_small(excluded_ids),
        docs["doc_id"] == excluded_ids["unwanted_id"],
        "left_anti",
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``labels`` by a hash of their unique ``doc_id``, and join their ``text``.

    The limit makes the sample small enough to broadcast, which avoids shuffling the corpus.
    """
    sample_key = uniform_from_key(F.col("doc_id"), seed)
    # Pre-filter so that the final sort handles a row count on the order of the limit.
    fraction = (2 * max_rows + 100) / max(labels.count(), 1)
    sampled_labels = materialize(
        labels.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
