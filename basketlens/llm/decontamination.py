"""Detect benchmark contamination in training documents by searching a positional index for benchmark n-grams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.corpus import deduplicate_documents, exclude_documents
from basketlens.llm.phrase_index import (
    document_lengths,
    find_phrases,
    build_postings,
    words,
)
from basketlens.operators.joins import join_dimension
from basketlens.sources.scratch import materialize, scratch_tables


@dataclass(frozen=True)
class ContaminationSettings:
    # N-gram size in words. A shorter benchmark item is treated as a single n-gram.
    window_words: int = 13
    # A document is contaminated if exact matches cover at least 1 / words_per_hit of its words.
    words_per_hit: int = 20
    # Maximum distance of a word from its expected position in a near match. Near matches don't count as hits.
    slop: int = 2


@dataclass(frozen=True)
class OverlapResult:
    """The result of searching documents for benchmark n-grams."""

    # doc_id and n_words of every document.
    lengths: DataFrame
    # phrase_id, doc_id, start, length and distance of every exact or near n-gram match.
    matches: DataFrame
    # phrase_id and item_id: maps each distinct n-gram to the benchmark items that contain it.
    sources: DataFrame


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return doc_id, n_words, n_hit, ``items``, ``near_items`` and a ``contaminated`` flag for each document.

    ``n_hit`` counts the words covered by an exact match of an n-gram from ``benchmark`` (item_id, text).
    ``items`` lists the items with an exact match and ``near_items`` those with only near matches, as
    sorted strings. Null texts have no words and never match. An item with a null id counts towards
    ``n_hit`` but isn't listed, and a duplicate id is listed once. Document ids are handled as in
    ``deduplicate_documents``, and extra columns are ignored.
    """
    return _score_overlap(
        find_overlap(deduplicate_documents(docs), benchmark, settings), settings
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return the documents that ``detect_contamination`` does not flag, preserving all columns."""
    docs = deduplicate_documents(docs)
    scores = _score_overlap(find_overlap(docs, benchmark, settings), settings)
    return exclude_documents(
        docs, materialize(scores.filter("contaminated").select("doc_id"))
    )


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> OverlapResult:
    """Index the documents and search once for each distinct benchmark n-gram. Document ids must be unique."""
    items = benchmark.select(
        F.col("item_id").cast("string"), words("text").alias("words")
    ).filter("size(words) > 0")
    last_start = F.greatest(F.size("words") - settings.window_words + 1, F.lit(1))
    ngrams = items.withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start))
    ).select(
        "item_id",
        F.slice("words", F.col("start"), settings.window_words).alias("terms"),
    )
    with scratch_tables(docs.sparkSession) as store:
        phrases = store(
            ngrams.select("terms")
            .distinct()
            .withColumn("phrase_id", F.monotonically_increasing_id())
        )
        sources = materialize(
            join_dimension(ngrams, phrases, ["terms"])
            .select("phrase_id", "item_id")
            .distinct()
        )
        vocabulary = store(phrases.select(F.explode("terms").alias("term")).distinct())
        index = store(build_postings(docs, vocabulary))
        return OverlapResult(
            materialize(document_lengths(index)),
            find_phrases(index, phrases, settings.slop),
            sources,
        )


def _score_overlap(
    overlap: OverlapResult, settings: ContaminationSettings
) -> DataFrame:
    end = F.col("start") + F.col("length")
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_hit = F.greatest(
        end - F.greatest("start", F.max(end).over(preceding_rows)), F.lit(0)
    )
    exact_matches = overlap.matches.filter("distance = 0").withColumn(
        "newly_hit", newly_hit
    )
    hit_counts = exact_matches.groupBy("doc_id").agg(F.sum("newly_hit").alias("n_hit"))

    best_matches = overlap.matches.groupBy("doc_id", "phrase_id").agg(
        F.min("distance").alias("distance")
    )
    items = join_dimension(
        best_matches, overlap.sources, ["phrase_id"], "inner"
    ).groupBy("doc_id")
    items = items.agg(
        F.collect_set(F.when(F.col("distance") == 0, F.col("item_id"))).alias("exact"),
        F.collect_set("item_id").alias("matched"),
    )

    def sort_or_empty(ids: Column) -> Column:
        return F.coalesce(F.sort_array(ids), F.array().cast("array<string>"))

    n_hit = F.zeroifnull("n_hit")
    return (
        overlap.lengths.join(hit_counts, "doc_id", "left")
        .join(items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            sort_or_empty(F.col("exact")).alias("items"),
            sort_or_empty(F.array_except("matched", "exact")).alias("near_items"),
            ((n_hit > 0) & (n_hit * settings.words_per_hit >= F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )
