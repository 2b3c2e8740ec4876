"""Deduplicate runs of lines across the corpus, keeping the first occurrence of each.

Texts are split by content-defined chunking, using a rolling hash over a window of line hashes. Chunk
boundaries fall at local minima of the hash, and wherever a window isn't followed by the same window
throughout the corpus, which marks the start or end of a shared passage. Neither rule depends on a passage's
position in its document, so all copies are chunked identically from first line to last. Only chunks with
duplicate hashes are re-read, and they are compared byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.corpus import deduplicate_documents, unique_column_name
from basketlens.llm.expressions import let
from basketlens.operators.joins import broadcast_if_small, salted_join
from basketlens.sources.scratch import materialize, scratch_tables


@dataclass(frozen=True)
class ChunkSettings:
    # Rolling hash window size in non-blank lines. Adjacent chunks overlap by window - 1 lines.
    window: int = 2
    # A local minimum is the lowest rolling hash within this many windows on either side.
    reach: int = 1
    # Shorter passages, such as closing brackets, repeat by chance and are never removed.
    min_passage_bytes: int = 40
    # Lines at least this long are treated as unwrapped paragraphs and also form their own chunk. None disables this.
    paragraph_bytes: int | None = 200


def remove_duplicate_chunks(
    docs: DataFrame,
    settings: ChunkSettings = ChunkSettings(),
    removed_as: str | None = None,
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence and preserving all other columns.

    Occurrences are ordered by document id, then by line number, so every distinct line is kept at least
    once. Lines are split on LF, and blank lines are removed only inside a chunk. A null text stays null,
    and a text with all lines removed becomes empty. ``removed_as`` names a column to add or replace with
    the zero-based numbers of the removed lines. Ids are handled as in ``deduplicate_documents``.
    """
    docs = deduplicate_documents(docs)
    removed_col = unique_column_name(docs, "removed")
    duplicates = materialize(
        _find_duplicate_lines(docs.select("doc_id", "text"), settings)
    )
    joined = docs.join(
        broadcast_if_small(duplicates).toDF("doc_id", removed_col), "doc_id", "left"
    )
    deduplicated_text = let(
        _split_lines(), lambda lines: _remove_lines(lines, F.col(removed_col))
    )
    columns = {name: docs[f"`{name}`"] for name in docs.columns}
    columns["text"] = F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
        deduplicated_text
    )
    if removed_as:
        columns[removed_as] = F.coalesce(removed_col, F.array().cast("array<int>"))
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def find_candidate_chunks(
    docs: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Return doc_id, zero-based first_line and n_lines for each chunk with duplicate hashes. Ids must be unique."""
    with scratch_tables(docs.sparkSession) as store:
        windows = store(
            docs.select(
                "doc_id",
                F.inline(
                    let(_split_lines(), lambda lines: _hash_windows(lines, settings))
                ),
            )
        )
        # Checksum each window's positions: B always follows A if B's ``places`` equals A's ``next_places``.
        occurrences = windows.groupBy("hash").agg(
            F.expr("count(*) > 1 AS repeats"),
            F.expr("bit_xor(hash(doc_id, step)) AS places"),
            F.expr("bit_xor(hash(doc_id, step + 1)) AS next_places"),
        )
        duplicate_hashes = store(occurrences.filter("repeats").drop("repeats"))
        return materialize(
            _merge_windows(
                salted_join(windows, duplicate_hashes, ["hash"], "inner"), settings
            )
        )


def line_hash(line: Column) -> Column:
    return F.xxhash64(line)


def chunk_hash(content: Column) -> Column:
    return F.xxhash64(content)


def _find_duplicate_lines(docs: DataFrame, settings: ChunkSettings) -> DataFrame:
    """Return the line numbers (``lines``) of chunks that duplicate an earlier chunk, for each affected document."""
    chunk_keys = ["doc_id", "first_line", "n_lines"]
    candidates = find_candidate_chunks(docs, settings)
    spans_by_doc = materialize(
        candidates.groupBy("doc_id").agg(
            F.collect_list(F.struct(*chunk_keys[1:])).alias("spans")
        )
    )

    def with_content(lines: Column) -> Column:
        return F.transform(
            "spans", lambda span: span.withField("content", _chunk_text(lines, span))
        )

    chunk_texts = docs.join(broadcast_if_small(spans_by_doc), "doc_id")
    chunk_texts = chunk_texts.select(
        "doc_id", F.inline(let(_split_lines(), with_content))
    )
    # Grouping by content compares bytes exactly. Partial aggregation leaves one row per task for a frequent chunk.
    originals = chunk_texts.groupBy(chunk_hash(F.col("content")), "content").agg(
        F.min(F.struct(*chunk_keys)).alias("first")
    )
    duplicates = candidates.join(originals.select("first.*"), chunk_keys, "left_anti")
    line_numbers = F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    return duplicates.groupBy("doc_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(line_numbers)))).alias(
            "lines"
        )
    )


def _hash_windows(lines: Column, settings: ChunkSettings) -> Column:
    """Compute the rolling hash at each ``step`` of a text, plus the hash of each paragraph with a null ``step``."""

    def build_line_metadata(line: Column, line_number: Column) -> Column:
        metadata = F.struct(
            line_number.alias("number"),
            line_hash(line).alias("hash"),
            F.octet_length(line).alias("n_bytes"),
        )
        return F.when(F.btrim(line, F.lit(" \t\r")) != "", metadata)

    def build_window(step: Column, window_lines: list[Column]) -> Column:
        rotated_hashes = (
            _rotate_left(line["hash"], lag)
            for lag, line in enumerate(reversed(window_lines))
        )
        first, last = window_lines[0], window_lines[-1]
        return F.struct(
            step.alias("step"),
            F.xxhash64(
                reduce(lambda a, b: a.bitwiseXOR(b), rotated_hashes),
                last["number"] - first["number"],
            ).alias("hash"),
            first["number"].alias("first_line"),
            last["number"].alias("last_line"),
            (sum(line["n_bytes"] + 1 for line in window_lines) - 1).alias("n_bytes"),
            (last["n_bytes"] + 1).alias("new_bytes"),
        )

    def build_all_windows(non_blank_lines: Column) -> Column:
        def build_window_at(_: Column, step: Column) -> Column:
            return build_window(
                step,
                [non_blank_lines[step + offset] for offset in range(settings.window)],
            )

        last_lines = F.slice(non_blank_lines, settings.window, F.size(non_blank_lines))
        long_lines = F.filter(
            non_blank_lines,
            lambda line: line["n_bytes"] >= F.lit(settings.paragraph_bytes),
        )
        paragraphs = F.transform(
            long_lines, lambda line: build_window(F.lit(None).cast("int"), [line])
        )
        return F.concat(F.transform(last_lines, build_window_at), paragraphs)

    return let(
        F.array_compact(F.transform(lines, build_line_metadata)), build_all_windows
    )


def _merge_windows(duplicate_windows: DataFrame, settings: ChunkSettings) -> DataFrame:
    """Merge windows into chunks. Adjacent windows form a ``passage``, and those that always co-occur form a ``run``."""
    doc_order = Window.partitionBy("doc_id").orderBy("step", "first_line")

    def assign_group_id(is_group_start: Column) -> Column:
        return F.count_if(is_group_start).over(
            doc_order.rowsBetween(Window.unboundedPreceding, 0)
        )

    is_adjacent = F.coalesce(
        F.lag("step").over(doc_order) + 1 == F.col("step"), F.lit(False)
    )
    always_follows = is_adjacent & (
        F.lag("next_places").over(doc_order) == F.col("places")
    )
    passage_bytes = F.expr("sum(IF(adjoins, new_bytes, n_bytes))").over(
        Window.partitionBy("doc_id", "passage")
    )
    local_min_frame = (
        Window.partitionBy("doc_id", "run")
        .orderBy("step")
        .rowsBetween(-settings.reach, settings.reach)
    )
    return (
        duplicate_windows.withColumns(
            {"adjoins": is_adjacent, "always_follows": always_follows}
        )
        .withColumns(
            {
                "passage": assign_group_id(~F.col("adjoins")),
                "run": assign_group_id(~F.col("always_follows")),
            }
        )
        .withColumns(
            {
                "passage_bytes": passage_bytes,
                "lowest": F.min("hash").over(local_min_frame),
            }
        )
        .filter(F.col("passage_bytes") >= settings.min_passage_bytes)
        .withColumn(
            "chunk", assign_group_id(F.expr("NOT always_follows OR hash = lowest"))
        )
        .groupBy("doc_id", "chunk")
        .agg(
            F.expr("min(first_line) AS first_line"),
            F.expr("max(last_line) - min(first_line) + 1 AS n_lines"),
        )
        .drop("chunk")
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _chunk_text(lines: Column, span: Column) -> Column:
    line_numbers = F.sequence(
        span["first_line"], span["first_line"] + span["n_lines"] - 1
    )
    return _concat_lines(lines, line_numbers)


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    return _concat_lines(
        lines, F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
    )


def _concat_lines(lines: Column, line_numbers: Column) -> Column:
    return F.array_join(
        F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
