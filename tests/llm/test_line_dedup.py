"""Tests for content-defined chunking and chunk deduplication, checked against a sequential reference implementation."""

import random
from collections import Counter
from itertools import chain, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from basketlens.llm import line_dedup, queries
from basketlens.llm.line_dedup import (
    ChunkSettings,
    find_candidate_chunks,
    remove_duplicate_chunks,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read_sample_texts,
)
from tests.support import collect_sorted_tuples


def lines(seed, n_lines):
    return [random_text(f"{seed} {line}", 6) for line in range(n_lines)]


def reference_line_dedup(texts):
    """Remove previously seen paragraphs and line pairs, returning (cleaned text, removed line numbers) per doc_id."""
    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in sorted(texts.items())}
    nonblank_indices = {
        doc_id: [i for i, line in enumerate(doc_lines) if line.strip()]
        for doc_id, doc_lines in lines_by_doc.items()
    }
    pair_counts = Counter(
        tuple(doc_lines[a : b + 1])
        for doc_id, doc_lines in lines_by_doc.items()
        for a, b in pairwise(nonblank_indices[doc_id])
    )
    seen, cleaned = set(), {}
    for doc_id, doc_lines in lines_by_doc.items():
        spans, removed = [
            (i, i)
            for i in nonblank_indices[doc_id]
            if len(doc_lines[i].encode()) >= 200
        ], set()
        for is_duplicate, pairs in groupby(
            pairwise(nonblank_indices[doc_id]),
            lambda pair: pair_counts[tuple(doc_lines[pair[0] : pair[1] + 1])] > 1,
        ):
            pairs = list(pairs)
            if (
                is_duplicate
                and len("\n".join(doc_lines[i] for i in set(chain(*pairs))).encode())
                >= 40
            ):
                spans += pairs
        for first, last in spans:
            content = tuple(doc_lines[first : last + 1])
            removed |= set(range(first, last + 1)) if content in seen else set()
            seen.add(content)
        cleaned[doc_id] = (
            "\n".join(line for i, line in enumerate(doc_lines) if i not in removed),
            sorted(removed),
        )
    return cleaned


@pytest.mark.parametrize(
    "settings",
    [ChunkSettings(), ChunkSettings(window=3, reach=2, paragraph_bytes=None)],
)
def test_chunks_cover_passage_and_are_shift_invariant(spark, settings):
    texts = {
        shift: "\n".join(lines(shift, shift) + lines("shared", 60))
        for shift in range(6)
    }
    spans = collect_sorted_tuples(
        find_candidate_chunks(make_documents_df(spark, texts), settings),
        "doc_id",
        "first_line",
        "n_lines",
    )
    [chunks] = {
        tuple(
            (first - shift, n_lines)
            for doc_id, first, n_lines in spans
            if doc_id == shift
        )
        for shift in texts
    }
    assert {
        line for first, n_lines in chunks for line in range(first, first + n_lines)
    } == set(range(60))
    assert (
        min(n_lines for _, n_lines in chunks) >= settings.window
        and 6 < len(chunks) < 30
    )


def test_removes_entire_duplicate_passage_for_any_line_wrapping(spark):
    texts, expected = {}, {}
    for case, (n_lines, line_break) in enumerate(
        product([2, 3, 4, 6, 10, 60], ["\n", "\n\n", "\r\n\r\n"])
    ):
        passage = line_break.join(
            random_text(f"passage {case} {line}", 60 // n_lines)
            for line in range(n_lines)
        )
        first_lines, later_lines = (
            lines(f"{case} {name}", 4) for name in ("first", "later")
        )
        # The first document has an exact duplicate, so the lines around its passage are duplicated too.
        texts[3 * case] = texts[3 * case + 1] = "\n".join(
            [*first_lines[:1], passage, *first_lines[1:]]
        )
        texts[3 * case + 2] = "\n".join([*later_lines[:3], passage, *later_lines[3:]])
        expected |= {
            3 * case: texts[3 * case],
            3 * case + 1: "",
            3 * case + 2: "\n".join(later_lines),
        }
    assert (
        collect_by_doc_id(
            remove_duplicate_chunks(make_documents_df(spark, texts)), "text"
        )
        == expected
    )


def test_keeps_isolated_duplicate_line_and_closing_braces(spark):
    shared_line = random_text("common", 12)
    texts = {
        doc_id: f"{random_text(doc_id, 9)}\n\n{shared_line}\n\n{random_text(doc_id + 9, 9)}\n  }}\n}}"
        for doc_id in range(3)
    }
    assert (
        collect_by_doc_id(
            remove_duplicate_chunks(make_documents_df(spark, texts)), "text"
        )
        == texts
    )


def test_removes_passages_from_later_documents_and_keeps_common_short_lines(spark):
    passage = lines("passage", 30)
    paragraph = random_text("paragraph", 51)
    base_lines = {
        doc_id: [*lines(doc_id, 3), "Read more", *lines(-doc_id, 3)]
        for doc_id in range(1, 5)
    }
    texts = {
        1: "\n".join([*base_lines[1], *passage, paragraph]),
        2: "\n".join([*passage, *base_lines[2]]),
        3: "\n".join([*base_lines[3][:2], paragraph, *base_lines[3][2:]]),
        4: "\n".join(base_lines[4]),
        5: "\n".join(base_lines[4]),
    }
    cleaned = collect_by_doc_id(
        remove_duplicate_chunks(make_documents_df(spark, texts)), "text"
    )
    assert [cleaned[doc_id] for doc_id in (1, 3, 4, 5)] == [
        texts[1],
        "\n".join(base_lines[3]),
        texts[4],
        "",
    ]
    assert cleaned[2] == "\n".join(base_lines[2])


def test_hash_collisions_do_not_remove_distinct_content(
    spark, monkeypatch, tiny_limits
):
    rng = random.Random(2)
    blocks = [lines(block, 1 + block % 9) for block in range(40)] + [
        [random_text(0, 60)],
        [""],
    ]
    texts = {
        doc_id: "\n".join(line for block in rng.choices(blocks, k=5) for line in block)
        for doc_id in range(90)
    }
    texts |= dict.fromkeys(range(90, 135), texts[0])
    expected = reference_line_dedup(texts)
    monkeypatch.setattr(
        line_dedup, "chunk_hash", lambda content: F.pmod(F.xxhash64(content), 3)
    )
    cleaned_df = remove_duplicate_chunks(
        make_documents_df(spark, texts), removed_as="gone"
    )
    assert collect_by_doc_id(cleaned_df, "text", "gone") == expected

    monkeypatch.setattr(line_dedup, "line_hash", line_dedup.chunk_hash)
    removed_by_doc = collect_by_doc_id(
        remove_duplicate_chunks(make_documents_df(spark, texts), removed_as="gone"),
        "gone",
    )
    assert all(
        set(removed_by_doc[doc_id]) <= set(expected_removed)
        for doc_id, (_, expected_removed) in expected.items()
    )
    assert removed_by_doc[90] == expected[90][1]


def test_query_preserves_every_distinct_line(spark, data_dir):
    texts = read_sample_texts(data_dir)
    cleaned = collect_by_doc_id(
        queries.deduplicated_lines(spark, data_dir), "text", "removed_lines"
    )
    assert (
        cleaned == reference_line_dedup(texts)
        and sum(bool(removed) for _, removed in cleaned.values()) > 50
    )
    remaining_text = "\n".join(text for text, _ in cleaned.values())
    assert set(remaining_text.split("\n")) >= set("\n".join(texts.values()).split("\n"))


def test_edge_case_rows(spark, odd_docs, no_docs):
    docs_df = odd_docs.unionByName(
        make_documents_df(spark, {9: LONG_TEXT}), allowMissingColumns=True
    )
    cleaned_df = remove_duplicate_chunks(docs_df)
    assert cleaned_df.columns == docs_df.columns
    unchanged = {doc_id: (text, "extra") for doc_id, text in EDGE_CASE_TEXTS.items()}
    assert collect_by_doc_id(cleaned_df, "text", "removed") == unchanged | {
        9: ("", None)
    }
    assert remove_duplicate_chunks(no_docs).isEmpty()
