"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages but
the last preserve their input columns, including any extra ones. Every stage drops rows with a null
``doc_id`` and deduplicates by ``doc_id``; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import decontamination, line_dedup, packing, quality, simhash
from basketlens.llm.corpus import read_corpus_table, unique_column_name
from basketlens.llm.queries import checksummed_pieces
from basketlens.sources.scratch import scratch_tables


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that importance resampling rejects. Null and empty texts have a neutral weight."""
    return quality.drop_rejected(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier chunks and update ``n_chars``. Drop a document only if this leaves it blank."""
    removed_col = unique_column_name(docs, "removed")
    deduped_df = line_dedup.remove_duplicate_chunks(docs, removed_as=removed_col)
    deduped_df = deduped_df.filter(
        (F.size(removed_col) == 0) | F.col("text").rlike(r"\S")
    ).drop(removed_col)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each SimHash cluster. Null, empty and blank texts form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token IDs and position in a packed sequence. Null text is treated as empty."""
    return packing.pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output to Parquet between stages."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    # Packing materializes its own pieces, so the intermediate tables can be deleted once it returns.
    with scratch_tables(spark) as materialize_fn:
        for _, stage in filter_stages:
            docs = materialize_fn(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
