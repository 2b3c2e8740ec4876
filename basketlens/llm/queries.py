"""Queries that apply the operators to corpus tables. Each takes a SparkSession and the corpus root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (
    decontamination,
    language_id,
    line_dedup,
    packing,
    quality,
    simhash,
    toxicity,
)
from basketlens.llm.corpus import read_corpus_table
from basketlens.llm.tokens import tokenize_into_pieces, tokenizer_path
from basketlens.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from basketlens.sources.small import create_small_dataframe

# Static URL filter rules as (host, path, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict. Hosts are not reduced to their bare form."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_corpus_table(spark, root, "pages"), rules, bare_hosts=False
    )


def quality_selection(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's importance weight and selection flag, targeting the documents labelled high quality."""
    return quality.resample(
        read_corpus_table(spark, root, "documents"),
        read_corpus_table(spark, root, "labels"),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Remove all but the first occurrence of each text chunk and report the lines removed from each document."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    deduplicated = line_dedup.remove_duplicate_chunks(docs, removed_as="removed_lines")
    return deduplicated.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, root, "documents")
    )
    return groups.withColumn(
        "fingerprint",
        F.lpad(F.lower(F.hex("fingerprint")), simhash.FINGERPRINT_BITS // 4, "0"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each document for spam and then toxicity with a classifier chain. Low-quality labels count as spam."""
    docs = read_corpus_table(spark, root, "documents")
    labels = read_corpus_table(spark, root, "labels").withColumn(
        "spam", 1 - F.col("quality")
    )
    scored = toxicity.classify(
        docs, toxicity.fit_classifier_chain(docs, labels, ["spam", "toxic"])
    )
    return scored.select("doc_id", "is_toxic", "p_toxic", "is_spam", "p_spam")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = read_corpus_table(spark, root, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, root, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Return each piece's position in the packed training sequences, with a checksum in place of its token ids."""
    return packing.pack_pieces(
        checksummed_pieces(read_corpus_table(spark, root, "documents")).drop("ids")
    )


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces no longer than one sequence, each with its token ``ids`` and their CRC-32."""
    tokenizer_file = tokenizer_path(TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT, packing.PackingSettings.capacity
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
