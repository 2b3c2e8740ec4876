"""A positional inverted index with phrase and proximity search, in built-in functions only.

The index is sharded by document: each file lists the postings of its own documents, term by term. So
building it shuffles nothing, and no frequent word gathers in one place. A search starts from the
postings of each phrase's rarest word, intersects them with those of the next rarest, and reads the
long lists of common words only for the few documents that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.expressions import ascii_lower, null_to_empty
from basketlens.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_dimension,
)
from basketlens.sources.scratch import materialize, scratch_tables

# Digits, ASCII letters and everything beyond ASCII.
_WORD_PATTERN = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"
# No word is empty, so the empty term can mark the end of a document. Its position is the number of words.
END_TERM = ""
# Postings are joined by blocks of this many positions, which splits up very long documents.
_POSITION_BLOCK_SIZE = 64


def words(text: Column | str) -> Column:
    """The words of a text, with A to Z lower-cased. Null has none."""
    return F.transform(_extract_cased_words(text), lambda word: ascii_lower(word))


def _extract_cased_words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(_WORD_PATTERN), 0)


def build_postings(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """The rows of the index, ready to be stored: ``term``, doc_id and ``position`` from 0. Ids must be unique.

    Given the distinct terms that will be searched for as ``vocabulary``, the postings of other terms
    are left out if that can be done without a shuffle.
    """
    ended = F.concat(_extract_cased_words("text"), F.array(F.lit(END_TERM)))
    found = docs.select("doc_id", F.posexplode(ended).alias("position", "word"))
    found = found.select(ascii_lower(F.col("word")).alias("term"), "doc_id", "position")
    if vocabulary is not None:
        end = docs.sparkSession.range(1).select(F.lit(END_TERM).alias("term"))
        found = _filter_postings(found, vocabulary.unionByName(end))
    # Sorting by a hash brings each term's postings together at the speed of a radix sort.
    return found.sortWithinPartitions(F.hash("term"))


def document_lengths(index: DataFrame) -> DataFrame:
    """doc_id and ``n_words`` of every indexed document."""
    return index.filter(F.col("term") == END_TERM).select(
        "doc_id", F.col("position").cast("long").alias("n_words")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """All matches of the ``phrases`` (phrase_id, terms): phrase_id, doc_id, ``start``, ``length`` and ``distance``.

    A phrase is laid over a document so that its rarest word fits, the first one if several are as rare.
    It matches if each other word stands within ``slop`` positions of its place. ``distance`` is how far
    the farthest is off, so 0 means the exact phrase. A phrase without terms matches nowhere.
    """
    with scratch_tables(index.sparkSession) as store:
        slots = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        frequencies = store(index.groupBy("term").count())
        rarest_first = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        slots = store(
            join_dimension(slots, frequencies, ["term"]).withColumn(
                "rarity", F.row_number().over(rarest_first)
            )
        )
        place = ["phrase_id", "offset", "term"]

        anchored = join_dimension(
            index, slots.filter("rarity = 1").select(*place), ["term"], "inner"
        )
        candidates = anchored.selectExpr(
            "phrase_id", "doc_id", "position - offset AS start"
        )

        seconds = slots.filter("rarity = least(2, length)").select(*place)
        lists = _filter_postings(index, seconds.select("term"))
        candidates = store(
            _join_nearby_postings(candidates, seconds, lists, slop, "left_semi").select(
                candidates.columns
            )
        )

        lists = index.join(
            broadcast_if_small(store(candidates.select("doc_id").distinct())),
            "doc_id",
            "left_semi",
        )
        match = [*candidates.columns, "length"]
        return materialize(
            _join_nearby_postings(
                candidates, slots.select(*place, "length"), lists, slop, "inner"
            )
            .groupBy(*match, "offset")
            .agg(F.min(F.abs(F.col("position") - F.col("expected"))).alias("distance"))
            .groupBy(*match)
            .agg(F.max("distance").alias("distance"), F.count("*").alias("n_found"))
            .filter("n_found = length")
            .drop("n_found")
        )


def _filter_postings(index: DataFrame, terms: DataFrame) -> DataFrame:
    """The postings of the terms, or all postings if there are too many terms to broadcast."""
    return (
        index.join(F.broadcast(terms), "term", "left_semi")
        if fits_broadcast(terms)
        else index
    )


def _join_nearby_postings(
    candidates: DataFrame, slots: DataFrame, lists: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join the places where the candidates expect the slots' terms to the postings near them."""
    reach = F.expr(
        f"sequence((expected - {slop}) DIV {_POSITION_BLOCK_SIZE}, (expected + {slop}) DIV {_POSITION_BLOCK_SIZE})"
    )
    probes = join_dimension(candidates, slots, ["phrase_id"], "inner").withColumn(
        "expected", F.expr("start + offset")
    )
    posted = lists.selectExpr(
        "doc_id AS in_doc",
        "term AS of_term",
        f"position DIV {_POSITION_BLOCK_SIZE} AS in_block",
        "position",
    )
    near = f"doc_id = in_doc AND term = of_term AND block = in_block AND abs(position - expected) <= {slop}"
    return probes.withColumn("block", F.explode(reach)).join(posted, F.expr(near), how)
